"""Single-scan data profiling for tables with arbitrary column names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    spark_partition_id,
)

from vacantia.functions.names import named

# Sketches are pre-merged in this many groups so that no task receives one from every partition.
MERGE_GROUPS = 64

# HyperLogLog sketches have 2 ** 14 registers, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def merge_group() -> Column:
    """Return the grouping key used to pre-merge a partition's sketches before the final merge."""
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def _rename_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def _format_per_column(template: str, columns: Iterable[str]) -> str:
    return ", ".join(template.format(column) for column in columns)


def _add_column_names(summary: DataFrame, source_df: DataFrame) -> DataFrame:
    column_names = posexplode(lit(source_df.columns)).alias("place", "column_name")
    return summary.select("*", column_names)


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def profile(df: DataFrame, categorical_cols: Iterable[str] = ()) -> DataFrame:
    """Return one row per column with its position, type, table shape, missing and distinct counts.

    Null and blank values count as missing. Distinct counts are exact, include null and are only
    computed for ``categorical_cols``. Pre-aggregating by those columns leaves few rows to count.
    """
    categorical_cols = set(categorical_cols)
    aliased_df = _rename_by_position(df)
    group_cols = [
        alias
        for alias, name in zip(aliased_df.columns, df.columns)
        if name in categorical_cols
    ]
    non_missing_sql = _format_per_column(
        "count_if(trim(string({})) != '')", aliased_df.columns
    )
    group_counts = aliased_df.groupBy(*group_cols).agg(
        count("*").alias("rows"), expr(f"array({non_missing_sql})").alias("filled")
    )
    distinct_sql = ", ".join(
        f"count(distinct struct({alias}))" if alias in group_cols else "bigint(null)"
        for alias in aliased_df.columns
    )
    summary = group_counts.selectExpr(
        "coalesce(sum(rows), 0) AS row_count",
        f"array({_format_per_column('sum(filled[{}])', range(len(df.columns)))}) AS filled",
        f"array({distinct_sql}) AS distinct_counts",
    )
    position = col("place")
    return _add_column_names(summary, df).select(
        "column_name",
        (position + 1).alias("column_position"),
        get(lit([data_type for _, data_type in df.dtypes]), position).alias(
            "data_type"
        ),
        "row_count",
        lit(len(df.columns)).alias("column_count"),
        expr("row_count - coalesce(filled[place], 0)").alias("missing_count"),
        get("distinct_counts", position).alias("distinct_count"),
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null or blank values in each column."""
    return profile(df).select("column_name", "missing_count")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count of each given column, including null."""
    selected_df = df.select(*map(named, columns))
    return profile(selected_df, columns).select("column_name", "distinct_count")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(named(column)).distinct()


def preview(df: DataFrame, columns: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return a deterministic preview: the first rows sorted by the requested columns that exist."""
    existing_cols = [column for column in columns if column in df.columns]
    preview_cols = [named(column) for column in existing_cols or df.columns[:1]]
    return (
        df.select(*preview_cols)
        .orderBy(*map(asc_nulls_last, preview_cols))
        .limit(num_rows)
    )


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Estimate the distinct count of every column in bounded memory.

    Values are hashed in full before sketching, so nulls and empty strings are counted too.
    """
    aliased_df = _rename_by_position(df)
    sketches = aliased_df.groupBy(merge_group()).agg(
        count("*").alias("rows"),
        *(
            expr(f"hll_sketch_agg(xxhash64({alias}), {SKETCH_PRECISION}) AS {alias}")
            for alias in aliased_df.columns
        ),
    )
    summary = sketches.selectExpr(
        "coalesce(sum(rows), 0) AS row_count",
        f"array({_format_per_column('hll_sketch_estimate(hll_union_agg({}))', aliased_df.columns)}) AS estimates",
    )
    return _add_column_names(summary, df).selectExpr(
        "column_name",
        "row_count",
        "least(estimates[place], row_count) AS approx_distinct",
    )
