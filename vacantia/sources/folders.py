"""Hadoop FileSystem helpers that work on any storage Spark supports."""

from pyspark.sql import SparkSession

# Entries Spark writes to a table folder: data files, partition folders and hidden metadata files.
_TABLE_ENTRY_GLOBS = ("part-*.parquet", "*=*", "[._]*")


class UnsafeOutputError(ValueError):
    """Raised when a job would overwrite data other than a previous output."""


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""

    def qualify(raw_path: str) -> str:
        fs, hadoop_path = _get_fs_and_path(spark, raw_path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify(path).startswith(qualify(folder))


def check_input_outside_output(
    spark: SparkSession, input_folder: str, output_folder: str
) -> None:
    """Raise if overwriting the output folder would delete the input."""
    if is_subpath(spark, input_folder, output_folder):
        raise UnsafeOutputError(
            f"The input {input_folder} lies within the output {output_folder}"
        )


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise unless the output path is new, empty or a Parquet table, to guard against typos."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)

    def count_matches(pattern: str) -> int:
        return len(fs.globStatus(hadoop_path.suffix(f"/{pattern}")) or ())

    if fs.isFile(hadoop_path) or count_matches("*") > sum(
        map(count_matches, _TABLE_ENTRY_GLOBS)
    ):
        raise UnsafeOutputError(f"{folder} holds something other than a Parquet table")
