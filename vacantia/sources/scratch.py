"""Materialize intermediate results on shared storage so that they survive executor loss.

All data is written under the application's own folder in ``spark.checkpoint.dir``. The entire
folder can be deleted once the application has ended.
"""

import atexit
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from vacantia.sources.folders import is_subpath

SETTING = "spark.checkpoint.dir"


def _create_local_temp_folder(master: str) -> str:
    """Create a temporary folder that is removed at process exit. Requires local mode."""
    if not master.startswith("local"):
        raise RuntimeError(f"Set {SETTING} to a folder that every executor can reach.")
    temp_dir = tempfile.TemporaryDirectory(
        prefix="vacantia-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, which must be configured outside local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and not is_subpath(spark, current_dir, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir or _create_local_temp_folder(sc.master))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_checkpoint_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, for results that are read more than once.

    A checkpoint keeps the optimizer's size estimate, so use :func:`stage` for join inputs.
    """
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table.

    Unlike a checkpoint, the table supports column pruning and has a known size. A join
    broadcasts it if that size is within ``spark.sql.autoBroadcastJoinThreshold``, and shuffles
    it otherwise.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and collect aggregate metrics during the write."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return stage(rows.observe(observation, *metrics)), observation.get
