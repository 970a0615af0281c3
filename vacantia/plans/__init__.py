"""Batch jobs.

Each job is a function of DataFrames. Its ``<name>_query(spark, data_dir)`` wrapper runs it on
the tables in a folder, and ``sql/<name>.sql`` holds the equivalent DuckDB query.
"""
