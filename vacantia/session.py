"""SparkSession factory for the CLI; library functions use the session passed to them."""

from pyspark.sql import SparkSession


def create_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("vacantia").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=settings or {}).getOrCreate()
