"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Vectors are encoded as binary codes with a learned rotation and hash-partitioned by id into shards
of bounded size, so duplicate vectors do not cause skew. Queries are grouped into blocks and
replicated to every shard. Each task searches one (shard, block) pair
(:mod:`vacantia.llm.multi_index`), and Spark merges the per-shard top-k results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vacantia.llm.arrays import offsets
from vacantia.llm.frames import bounded_sample
from vacantia.llm.multi_index import SUBSTRINGS, Shard, encode, learn_rotation
from vacantia.sources.scratch import stage_with_metrics

MARGIN = 1.5

_MAX_TASKS = 100_000
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    """Filter to finite, non-zero vectors and deduplicate by id, keeping the minimum ``vector``."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    by_id = embeddings.where(is_valid).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min("embedding").alias("vector"))


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    """Convert an Arrow list array to a matrix, zero-padding or truncating rows to ``width``."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :width]


def _binary_code(rotation: np.ndarray) -> Column:
    @arrow_udf("array<short>")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        codes = encode(_to_matrix(vectors, len(rotation)), rotation)
        return pa.ListArray.from_arrays(
            offsets([SUBSTRINGS] * len(codes)), codes.ravel()
        )

    return encode_vectors("vector")


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    replica_col: str,
    partition_counts: dict[str, int],
) -> DataFrame:
    """Assign ``partition_col`` by id hash and replicate each row to every ``replica_col`` value."""
    return df.withColumns(
        {
            partition_col: pmod(
                xxhash64("vec_id"), lit(partition_counts[partition_col])
            ).cast("int"),
            replica_col: explode(
                sequence(lit(0), lit(partition_counts[replica_col] - 1))
            ),
        }
    )


@dataclass(frozen=True)
class VectorIndex:
    """An index of ``n_rows`` (``vec_id``, ``vector``, ``code``) rows and its encoding rotation."""

    rows: DataFrame
    n_rows: int
    rotation: np.ndarray

    @classmethod
    def build(cls, embeddings: DataFrame, sample_rows: int = 10_000) -> "VectorIndex":
        """Index all (``vec_id``, ``embedding``) rows, fitting the rotation on ``sample_rows`` rows.

        Rows are dropped if the id is null, or if the vector is null, all zeros or has null or
        non-finite components. Duplicate ids keep the lexicographically smallest vector. Shorter
        vectors are zero-padded. Other columns are ignored, and empty input yields an empty index.
        """
        vectors_df, metrics = stage_with_metrics(
            _clean_embeddings(embeddings), rows=count("*"), width=F.max(size("vector"))
        )
        sample = bounded_sample(
            vectors_df, "vec_id", metrics["rows"], sample_rows
        ).toArrow()
        rotation = learn_rotation(_to_matrix(sample["vector"], metrics["width"] or 1))
        return cls(
            vectors_df.withColumn("code", _binary_code(rotation)),
            metrics["rows"],
            rotation,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        margin: float = MARGIN,
        values_per_shard: int = 2**20,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        Output columns are ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.
        ``queries`` are cleaned like indexed rows, and self-matches by id are excluded. The score
        is the exact inner product in double precision, with ties broken by the smaller id. If
        there are at most ``k`` candidates, all are returned. A larger ``margin`` increases recall,
        and an infinite one makes the search exact. Each task holds about ``values_per_shard``
        vector components from the index, and an eighth as many from the queries.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        dim = len(self.rotation)
        queries_df, metrics = stage_with_metrics(
            _clean_embeddings(queries), rows=count("*")
        )
        partition_counts = {
            "shard": self.n_rows * dim // values_per_shard + 1,
            "block": 8 * metrics["rows"] * dim // values_per_shard + 1,
        }

        def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            codes = _to_matrix(table["code"], SUBSTRINGS, np.int16)
            return table["vec_id"].to_numpy(), _to_matrix(table["vector"], dim), codes

        def search_shard(shard_table: pa.Table, query_block: pa.Table) -> pa.Table:
            if not (len(shard_table) and len(query_block)):
                return _NEIGHBOURS_SCHEMA.empty_table()
            shard = Shard(*to_arrays(shard_table))
            ids, scores = zip(
                *(
                    shard.search(*query, k, margin)
                    for query in zip(*to_arrays(query_block))
                )
            )
            query_ids = np.repeat(
                query_block["vec_id"].to_numpy(),
                [len(neighbour_ids) for neighbour_ids in ids],
            )
            return pa.table(
                [query_ids, np.concatenate(ids), np.concatenate(scores)],
                schema=_NEIGHBOURS_SCHEMA,
            )

        # Probing is expensive relative to the data size, so AQE must not coalesce these partitions.
        n_tasks = min(
            2 * partition_counts["shard"] * partition_counts["block"], _MAX_TASKS
        )
        shards, query_blocks = (
            df.repartition(n_tasks, *partition_counts).groupBy(*partition_counts)
            for df in (
                _partition_and_replicate(self.rows, "shard", "block", partition_counts),
                _partition_and_replicate(
                    queries_df.withColumn("code", _binary_code(self.rotation)),
                    "block",
                    "shard",
                    partition_counts,
                ),
            )
        )
        candidates_df = shards.cogroup(query_blocks).applyInArrow(
            search_shard, from_arrow_schema(_NEIGHBOURS_SCHEMA)
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        top_k_df = candidates_df.withColumn(
            "rank", row_number().over(rank_window)
        ).where(col("rank") <= k)
        return top_k_df.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int, margin: float = MARGIN) -> float:
        """Compute recall@k of :meth:`search` for the given ``margin``.

        The ground truth requires scoring every indexed vector; a few queries are enough to tune
        the margin for new data. Returns 1 if there are no true neighbours.
        """
        join_keys = ["query_id", "vec_id"]
        retrieved_df = self.search(queries, k, margin).select(
            *join_keys, lit(True).alias("found")
        )
        ground_truth_df = self.search(queries, k, float("inf")).join(
            retrieved_df, join_keys, "left"
        )
        return ground_truth_df.selectExpr(
            "coalesce(try_divide(count(found), count(*)), 1d)"
        ).first()[0]
