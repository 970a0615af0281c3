"""Test that approximate results stay within their stated error bounds."""

import bisect

from pyspark.sql.functions import expr

from tests.helpers import database, make_df, make_posting, collect_tuples
from vacantia.operators.profiling import approx_cardinality
from vacantia.plans import sketches, skills
from vacantia.statements import expand_includes


def run_exact_query(data_dir, sql):
    return database(data_dir).sql(expand_includes(sql)).fetchall()


def assert_counts_close(approx_rows, exact_rows):
    """Assert that (*key, row count, distinct count) rows match, allowing error in distinct counts."""
    actual, expected = (
        {row[:-2]: row[-2:] for row in rows} for rows in (approx_rows, exact_rows)
    )
    assert actual.keys() == expected.keys()
    for key, (row_count, distinct_count) in expected.items():
        assert actual[key][0] == row_count
        assert abs(actual[key][1] - distinct_count) <= max(
            0.05 * distinct_count, 2
        ), key


def test_column_cardinality(spark, data_dir):
    actual = collect_tuples(sketches.approx_column_cardinality_query(spark, data_dir))
    sql = "SELECT column_name, count(*), count(DISTINCT [value]) FROM {{raw_values}} GROUP BY 1"
    assert_counts_close(actual, run_exact_query(data_dir, sql))


def test_null_empty_and_long_strings_count_as_distinct_values(spark):
    values = [None, "", " ", "a", "A", "x" * 40_000 + "a", "x" * 40_000 + "b"]
    df = make_df(spark, "text string", [(value,) for value in values * 3])
    assert collect_tuples(approx_cardinality(df)) == [("text", 21, 7)]
    assert collect_tuples(approx_cardinality(df.limit(0))) == [("text", 0, 0)]


def test_distinct_jobs_per_month_year_and_overall(spark, data_dir):
    actual = collect_tuples(sketches.approx_distinct_jobs_query(spark, data_dir))
    sql = """
        SELECT agency, period, count(*), count(DISTINCT job_id)
        FROM (SELECT *, unnest([left(posting_date::TEXT, 7), posting_year::TEXT, 'all']) AS period
              FROM {{prepared postings}} WHERE job_id IS NOT NULL AND posting_date IS NOT NULL)
        GROUP BY ALL"""
    assert_counts_close(actual, run_exact_query(data_dir, sql))


def test_salary_quantiles(spark, data_dir):
    salaries = dict(
        run_exact_query(
            data_dir, "SELECT agency, list(pay ORDER BY pay) FROM {{paid}} GROUP BY 1"
        )
    )
    actual = collect_tuples(sketches.approx_salary_quantiles_query(spark, data_dir))
    assert len(actual) == len(salaries)
    for agency, count, *estimates in actual:
        assert count == len(salaries[agency]) and estimates == sorted(estimates)
        for percentile, estimate in zip(sketches.PERCENTILES, estimates):
            assert estimate in salaries[agency]
            assert (
                bisect.bisect_left(salaries[agency], estimate)
                <= (percentile + 1) / 100 * count + 1
            )
            assert (
                bisect.bisect_right(salaries[agency], estimate)
                >= (percentile - 1) / 100 * count - 1
            )


def test_finds_frequent_skills_when_cardinality_exceeds_sketch_capacity(spark):
    skill_sql = """CASE WHEN id % 3 = 0 THEN 'common' WHEN id % 450 = 1 THEN 'just enough'
                    WHEN id % 1200 = 2 THEN 'too rare' ELSE 'one-off ' || id END"""
    postings_df = spark.range(180_000, numPartitions=5).select(
        expr(skill_sql).alias("preferred_skills")
    )
    actual = {
        skill: counts
        for skill, *counts in collect_tuples(
            sketches.approx_frequent_skills(postings_df)
        )
    }
    assert actual.keys() == {"common", "just enough"}
    for name, mentions in {"common": 60_000, "just enough": 400}.items():
        assert abs(actual[name][0] - mentions) <= 90 and actual[name][1] == 180_000


def test_similar_jobs_include_both_salaries(spark):
    def make_job(job_id, agency, skill_names, salary=None):
        return make_posting(
            salary,
            job_id=job_id,
            agency=agency,
            preferred_skills=skill_names.replace(" ", ","),
        )

    rows = [
        make_job("1", "A", "java rust", 10),
        make_job("1", " A ", "PERL ruby java", 30),
        make_job("1", "B", "java rust perl lisp", 0),
        make_job("2", "C", "java rust perl"),
        make_job("3", None, "java rust perl ruby"),
        make_job("4", "D", "weld wire pipe roof"),
        make_job("5", "D", "weld wire pipe roof"),
    ]
    assert sorted(
        collect_tuples(
            skills.find_similar_jobs_by_skills(make_df(spark, "postings", rows))
        )
    ) == [
        ("1", "A", 30, "1", "B", None, 0.6),
        ("1", "B", None, "1", "A", 30, 0.6),
    ]


def test_similarity_search_finds_every_job_with_a_match(spark, data_dir):
    sql = """
        WITH jobs AS (SELECT * FROM {{prepared postings}} WHERE job_id || agency IS NOT NULL),
        members AS (
            SELECT *, count(*) OVER (PARTITION BY job_id, agency) AS size
            FROM (SELECT DISTINCT job_id, agency, skill FROM {{listed_skills jobs}})
            QUALIFY size >= 4
        )
        SELECT a.job_id, a.agency, b.job_id, b.agency,
               count(*) / (a.size + b.size - count(*)) AS share
        FROM members a JOIN members b ON a.skill = b.skill AND a.agency <> b.agency
        GROUP BY 1, 2, 3, 4, a.size, b.size HAVING share >= 0.6"""
    matches = set(run_exact_query(data_dir, sql))
    result_df = skills.similar_jobs_by_skills_query(spark, data_dir)
    actual = collect_tuples(result_df.drop("salary", "match_salary"))
    assert set(actual) <= matches
    assert sorted(row[:2] for row in actual) == sorted({row[:2] for row in matches})
