"""Ingest CSV files incrementally, handling duplicates, truncation and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    lower,
    sha2,
    struct,
    try_element_at,
)
from pyspark.sql.types import StructType

from vacantia.functions.pay import PAY_COLUMN
from vacantia.operators.features import prepare_postings
from vacantia.operators.joins import join_summary
from vacantia.plans.curation import published
from vacantia.schema import passthrough_name
from vacantia.sources import delivered_files
from vacantia.sources.batches import BatchLog
from vacantia.sources.parquet import write_counted, write_table
from vacantia.sources.scratch import new_scratch_path, stage
from vacantia.sources.tables import SCHEMAS, read_table, ensure_parallelism

_RECORD_SCHEMA = (
    f"file_id bigint, record_no int, {SCHEMAS['postings']}, "
    "extra_fields array<struct<name: string, value: string>>, rejected_text string, outcome string"
)


def scan_files(files: DataFrame, quarantine_path: str, **options) -> DataFrame:
    """Parse every file's records and quarantine malformed ones with their raw text for repair.

    ``options`` are passed to ``read_records``.
    """
    records = delivered_files.read_records(files, **options)
    malformed = records.filter("NOT well_formed").select(
        "file_id", "record_no", "rejected_text"
    )
    write_counted(malformed, quarantine_path)
    return records.drop("rejected_text")


def assign_file_status(files: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Assign each file the first matching ``status``: empty, duplicate, rejected or loaded.

    Files are deduplicated by content. The original is the file already in the ``ledger`` from
    a previous run, or otherwise the earliest arrival. Only content hashes are shuffled.
    """
    file_metadata = stage(
        delivered_files.with_header(files).select(
            "file_id",
            "arrived_at",
            sha2("csv_text", 256).alias("digest"),
            isnull("header").alias("empty"),
            delivered_files.is_valid_header("header").alias("usable"),
            delivered_files.unknown_columns("header")["name"].alias("unknown_columns"),
        )
    )
    candidates = file_metadata.selectExpr(
        "digest", "true AS is_new", "arrived_at", "file_id"
    )
    if ledger is not None:
        known_originals = ledger.filter("duplicate_of IS NULL").withColumn(
            "is_new", lit(False)
        )
        candidates = candidates.unionByName(known_originals.select(*candidates.columns))
    originals = candidates.groupBy("digest").agg(
        F.min(struct("is_new", "arrived_at", "file_id"))["file_id"].alias("original")
    )
    statuses = join_summary(file_metadata, originals, "digest").selectExpr(
        "file_id",
        """CASE WHEN empty THEN 'empty'
                WHEN original != file_id THEN 'duplicate'
                WHEN usable THEN 'loaded'
                ELSE 'rejected' END AS status""",
        "if(NOT empty AND original != file_id, original, null) AS duplicate_of",
        "arrived_at",
        "digest",
        "unknown_columns",
    )
    return stage(statuses)


def _filter_by_status(files: DataFrame, statuses: DataFrame, status: str) -> DataFrame:
    file_ids = statuses.filter(col("status") == status).select("file_id")
    return files.join(file_ids, "file_id", "left_semi")


class FileIngestion:
    """Idempotent file ingestion into a raw table and a quarantine, tracked by a file ledger.

    Each run writes its records first and commits its ledger entries last. Only committed records
    are visible, so a run can fail at any point without a file being loaded twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._records = BatchLog(
            spark, f"{path}/records", StructType.fromDDL(_RECORD_SCHEMA)
        )
        self._ledger = BatchLog(spark, f"{path}/ledger")

    def ingest(self, files: DataFrame) -> DataFrame:
        """Ingest the files not yet in the ledger and return the full ledger."""
        committed_runs = self._ledger.finished()
        ledger = self._ledger.read(committed_runs) if committed_runs else None
        new_files = (
            files if ledger is None else files.join(ledger, "file_id", "left_anti")
        )
        statuses = assign_file_status(new_files, ledger)
        if not (committed_runs and statuses.isEmpty()):
            run_id = max(committed_runs, default=0) + 1
            self._records.write(
                run_id, self._sorted_out(files, statuses), partition_by=["outcome"]
            )
            self._ledger.append(
                run_id, self._counted(statuses, self._records.read([run_id]))
            )
        return self.ledger()

    def ledger(self) -> DataFrame:
        """Return each file's status with its loaded and quarantined record counts."""
        columns = (
            "file_id",
            "status",
            "duplicate_of",
            "loaded_rows",
            "quarantined_rows",
        )
        return self._ledger.read().select(*columns)

    def raw(self) -> DataFrame:
        """Return the well-formed records from all loaded files."""
        return self._vouched("loaded").drop("rejected_text")

    def quarantine(self) -> DataFrame:
        """Return malformed records, plus each rejected file's text with a null ``record_no``."""
        return self._vouched("quarantined").select(
            "file_id", "record_no", "rejected_text"
        )

    def _vouched(self, outcome: str) -> DataFrame:
        committed_records = self._records.read(self._ledger.finished())
        return committed_records.filter(col("outcome") == outcome).drop("outcome")

    @staticmethod
    def _sorted_out(files: DataFrame, statuses: DataFrame) -> DataFrame:
        records = delivered_files.read_records(
            _filter_by_status(files, statuses, "loaded")
        )
        rejected = _filter_by_status(files, statuses, "rejected").selectExpr(
            "file_id", "false AS well_formed", "csv_text AS rejected_text"
        )
        outcome = expr("if(well_formed, 'loaded', 'quarantined')")
        all_records = records.unionByName(rejected, allowMissingColumns=True)
        return all_records.withColumn("outcome", outcome).drop("well_formed")

    @staticmethod
    def _counted(statuses: DataFrame, records: DataFrame) -> DataFrame:
        counts = records.groupBy("file_id").agg(
            expr("count_if(outcome = 'loaded') AS loaded_rows"),
            expr(
                "count_if(outcome = 'quarantined' AND record_no > 0) AS quarantined_rows"
            ),
        )
        return statuses.join(counts, "file_id", "left").fillna(0, counts.columns[1:])


def _get_unknown_column_names(statuses: DataFrame) -> list[str]:
    """Return the loaded files' sanitized unknown column names, deduplicated ignoring case."""
    names = statuses.filter("status = 'loaded'").select(
        explode("unknown_columns").alias("name")
    )
    distinct_names = names.groupBy(lower("name")).agg(F.min("name").alias("name"))
    return sorted(row.name for row in distinct_names.collect())


def curate_drifting_exports(files: DataFrame, output_path: str) -> DataFrame:
    """Curate all loadable files into one Parquet table and read it back.

    Columns are matched by name regardless of order, and missing columns are null. Unknown columns
    are added under sanitized names, and ``extra_columns`` lists a record's unknown fields as
    ``name=value|...``. Posting age is omitted because the next batch would make it stale.
    """
    statuses = assign_file_status(files)
    records = delivered_files.read_records(_filter_by_status(files, statuses, "loaded"))
    field_map_expr = (
        "map_from_entries(transform(extra_fields, f -> (lower(f.name), f.value)))"
    )
    passthrough_columns = {
        passthrough_name(name): try_element_at("extra_fields", lit(name.lower()))
        for name in _get_unknown_column_names(statuses)
    }
    field_list_expr = "nullif(array_join(transform(extra_fields, f -> f.name || '=' || f.value), '|'), '')"
    postings = (
        records.filter("well_formed")
        .withColumns(
            {
                "extra_fields": expr(field_map_expr),
                "extra_columns": expr(field_list_expr),
            }
        )
        .withColumns(passthrough_columns)
        .drop("well_formed", "extra_fields", "rejected_text")
    )
    curated = published(
        prepare_postings(postings, age=False), "file_id", "record_no", "extra_columns"
    )
    return write_table(curated, output_path)


def _read_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "posting_files"))


def csv_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four fields and a ``well_formed`` flag for every record in the input files."""
    headers = ("Job ID", "Agency", "Salary Range From", "Job Description")
    quarantine_path = new_scratch_path(spark, "malformed-records")
    return scan_files(
        _read_posting_files(spark, data_dir), quarantine_path, headers=headers
    ).drop("extra_fields")


def sanitize_headers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input column's output name and whether it is dropped, empty or a collision."""
    return delivered_files.describe_header_columns(
        read_table(spark, data_dir, "posting_files")
    )


def ingest_export_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each input file exactly once and return the ledger."""
    return FileIngestion(spark, new_scratch_path(spark, "ingested")).ingest(
        _read_posting_files(spark, data_dir)
    )


def curate_drifting_exports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the input files into one table and return its main columns."""
    curated = curate_drifting_exports(
        _read_posting_files(spark, data_dir), new_scratch_path(spark, "curated-files")
    )
    output_columns = (
        "file_id",
        "record_no",
        "job_id",
        "agency",
        "job_category",
        PAY_COLUMN,
        "degree_level",
        "posting_date",
        "post_until",
        "is_full_time",
        "extra_columns",
    )
    return curated.toDF(*map(str.lower, curated.columns)).select(*output_columns)
