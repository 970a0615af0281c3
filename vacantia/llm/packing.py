"""Pack document chunks into as few training sequences as possible.

The corpus is treated as a single bin packing problem. Spark computes a histogram of chunk lengths,
from which a packing plan is built (:mod:`vacantia.llm.packing_plan`). Each chunk is then assigned
a slot in the plan by its rank among chunks of the same length.

The plan is broadcast, and its size is bounded by the capacity C alone: each length adds at most
four runs, and a sequence holds at most sqrt(2 C) distinct lengths.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from vacantia.llm.packing_plan import Run, plan_packing
from vacantia.operators.ordered import Ordering
from vacantia.sources.scratch import stage

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "sequences",
    "first_offset",
)
_ROWS_PER_BLOCK = 2**18


def _build_slot_table(runs: list[Run]) -> pa.Table:
    """Build a lookup table from (length, rank range) to target sequences and starting offset."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for run in runs:
        offset = 0
        for length, copies in run.contents:
            end_rank = assigned_counts[length] + run.count * copies
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    end_rank,
                    first_sequence,
                    run.count,
                    offset,
                )
            )
            assigned_counts[length] = end_rank
            offset += length * copies
        first_sequence += run.count
    columns = ([slot[idx] for slot in slots] for idx in range(len(_SLOT_COLUMNS)))
    return pa.table([pa.array(column, pa.int64()) for column in columns], _SLOT_COLUMNS)


def pack(
    chunks: DataFrame,
    capacity: int,
    large_threshold: float = 1 / 3,
    n_groups: int = 128,
) -> DataFrame:
    """Assign each chunk of ``length`` tokens a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own
    slot, including duplicates. Existing ``sequence_id`` and ``offset`` columns are overwritten;
    all other columns pass through unchanged, including nulls. Empty input yields empty output.
    Raises ``ValueError`` if any length is null or outside 1 to ``capacity``.
    """
    staged_df = stage(
        chunks.select(
            col("length").cast("long"),
            monotonically_increasing_id().alias("row"),
            struct("*").alias("piece"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(staged_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    runs = plan_packing(counts, capacity, large_threshold, n_groups)
    slots_df = chunks.sparkSession.createDataFrame(_build_slot_table(runs))

    by_length = Ordering(["length"], ["row"], expr(f"row div {_ROWS_PER_BLOCK}"))
    ranked_df = by_length.running_totals(staged_df, rank=lit(1))
    assigned_df = ranked_df.join(broadcast(slots_df), "length").filter(
        "running_rank > first_rank AND running_rank <= end_rank"
    )
    relative_rank = "(running_rank - 1 - first_rank)"
    sequence_id = expr(f"first_sequence + {relative_rank} % sequences")
    offset = expr(f"first_offset + {relative_rank} div sequences * length")
    chunk = (
        col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned_df.select(chunk.alias("piece")).select("piece.*")


def assemble(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, plus ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    sequences_df = packed_chunks.groupBy("sequence_id").agg(parts)
    return sequences_df.select(
        "sequence_id",
        token_ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
