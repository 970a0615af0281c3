"""Match each set to a similar set in another group, without enumerating all matching pairs.

Set IDs are assigned in group order. If a set has any match in another group, then its match with
the lowest or the highest ID is also in another group. Tracking only those two reduces the search
to min/max aggregations, with no pair generation. For the same reason, identical sets are
deduplicated to those with the lowest and highest ID, which act as representatives for the rest.

* Short sets enumerate their large subsets. Sharing one with a set of the right size proves a
  match, so even a subset shared by a third of all sets costs no more than any other. This search
  has no false negatives.
* Long sets have too many subsets. MinHash LSH generates their candidates with a recall of at
  least 99%, and these are then verified exactly. Two candidates per bucket resolve clusters of
  near-duplicates, and only sets that are still unmatched are compared with all other candidates.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from vacantia.operators.joins import reset_partitioning, join_summary
from vacantia.sources.scratch import stage, stage_with_metrics
from vacantia.sources.tables import ensure_parallelism

# Maximum set size for subset enumeration: up to about 800 subsets at a threshold of 0.6.
MAX_SHORT_SET_SIZE = 12

# Sets share a bucket if this many MinHashes agree. The target recall sets the number of bands.
_HASHES_PER_BAND = 6
_TARGET_RECALL = 0.99


def _min_overlap_sql(size_sql: str, threshold: Fraction) -> str:
    """Build SQL for ``ceil(size * threshold)`` using exact integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"((({size_sql}) * {numerator} + {denominator - 1}) div {denominator})"


def _hash_candidate_subsets(
    sets: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    """Return the hash and size of each ``subset`` that a set could share with a match."""
    subset_hash = " ^ ".join(
        f"if(getbit(mask, {i}) = 1, elements[{i}], 0)" for i in range(max_short_size)
    )
    return (
        ensure_parallelism(sets)
        .withColumn(
            "mask", expr("explode(sequence(1, shiftleft(1, size(elements)) - 1))")
        )
        .selectExpr("*", "size(elements) AS size", "bit_count(mask) AS shared")
        .filter(f"shared >= {_min_overlap_sql('size', threshold)}")
        .selectExpr("set", "size", "shared", f"{subset_hash} AS subset")
    )


def _match_short_sets(
    sets: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    """Return each short ``set``'s lowest- and highest-ID match (``other``) and its ``similarity``.

    A shared subset proves a match if the other set has few enough extra elements outside it.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_extra = max_short_size - math.ceil(threshold * max_short_size)
    subsets = _hash_candidate_subsets(sets, threshold, max_short_size)

    def aggregate_set_ids(agg_func: str) -> Column:
        """Return a subset's min or max set ID among sets with up to 0, 1, 2, ... extra elements."""
        limits = range(max_extra + 1)
        agg_exprs = (
            f"{agg_func}(if(size - shared <= {limit}, set, null))" for limit in limits
        )
        return expr(f"array({', '.join(agg_exprs)})")

    shared_subsets = (
        subsets.groupBy("subset")
        .agg(
            aggregate_set_ids("min").alias("lows"),
            aggregate_set_ids("max").alias("highs"),
        )
        .filter(f"lows[{max_extra}] < highs[{max_extra}]")
    )
    allowed_extra = f"int(least(shared * {denominator} div {numerator} - size, {max_extra})) AS spare"
    probes = subsets.selectExpr("subset", "set", allowed_extra)
    # Force a sort-merge join: the planner sizes the subsets like the sets and might broadcast them.
    pairs = (
        join_summary(probes, shared_subsets.hint("merge"), "subset")
        .groupBy("set")
        .agg(expr("array(min(lows[spare]), max(highs[spare])) AS ends"))
        .selectExpr("set", "explode(array_remove(ends, set)) AS other")
    )
    overlap = "size(array_intersect(elements, theirs))"
    return (
        reset_partitioning(
            pairs.join(sets, "set").join(sets.toDF("other", "theirs"), "other")
        )
        .selectExpr(
            "set", "other", f"{overlap} / (size(elements) + size(theirs) - {overlap})"
        )
        .toDF("set", "other", "similarity")
        .filter(col("similarity") >= float(threshold))
    )


def assign_minhash_buckets(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``set`` to one LSH ``bucket`` per band, keeping its ``size`` and ``group``."""
    band_miss_prob = 1 - min(float(threshold) ** _HASHES_PER_BAND, _TARGET_RECALL)
    num_bands = math.ceil(math.log(1 - _TARGET_RECALL) / math.log(band_miss_prob))
    minhashes = (
        F.min(xxhash64("element", "band", lit(i))) for i in range(_HASHES_PER_BAND)
    )
    # Exploding bands multiplies the rows, so first repartition by set across at least all cores.
    num_partitions = max(
        elements.sparkSession.sparkContext.defaultParallelism,
        len(elements.inputFiles()),
    )
    partitioned = elements.repartition(num_partitions, "set")
    banded = partitioned.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
    grouped = banded.groupBy("set", "size", "group", "band")
    return grouped.agg(xxhash64(*minhashes).alias("bucket")).drop("band")


def _verify_candidates(
    candidates: DataFrame, elements: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (``set``, ``other``) pairs whose exact ``similarity`` meets the threshold."""
    other_elements = elements.selectExpr(
        "set AS other", "size AS other_size", "element"
    )
    return (
        join_summary(elements, candidates.select("set", "other").distinct(), "set")
        .join(other_elements, ["other", "element"])
        .groupBy("set", "other")
        .agg(
            count("*").alias("shared"),
            expr("max(size + other_size) - count(*) AS combined"),
        )
        .filter(f"shared >= {_min_overlap_sql('combined', threshold)}")
        .selectExpr("set", "other", "shared / combined AS similarity")
    )


def _match_with_lsh(
    elements: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    """Use MinHash LSH to find cross-group matches in which at least one set is long."""
    buckets = stage(assign_minhash_buckets(elements, threshold))
    bucket_members = buckets.selectExpr(
        "bucket", "set AS other", "(size, group) AS kind"
    )
    candidate_filter = (
        f"group != kind.group AND greatest(size, kind.size) > {max_short_size} AND "
        f"least(size, kind.size) >= {_min_overlap_sql('greatest(size, kind.size)', threshold)}"
    )
    representatives = (
        bucket_members.filter(f"kind.size > {max_short_size}")
        .groupBy("bucket")
        .agg(
            expr(
                "array_distinct(array(min((other, kind)), max((other, kind)))) AS ends"
            )
        )
        .selectExpr("bucket", "inline(ends)")
    )
    initial_candidates = join_summary(buckets, representatives, "bucket").filter(
        candidate_filter
    )
    initial_matches = stage(_verify_candidates(initial_candidates, elements, threshold))

    # Filter on each bucket's distinct (size, group) first, so incompatible sets are never paired.
    unmatched = buckets.join(initial_matches, "set", "left_anti")
    size_groups = join_summary(
        unmatched, bucket_members.select("bucket", "kind").distinct(), "bucket"
    )
    candidates = reset_partitioning(size_groups.filter(candidate_filter)).join(
        bucket_members, ["bucket", "kind"]
    )
    return initial_matches.unionByName(
        _verify_candidates(candidates, elements, threshold)
    )


def _assign_set_ids(members: DataFrame, group_col: str, min_size: int) -> DataFrame:
    """Give each ``owner`` a ``set`` ID, a ``size`` and a ``content`` hash shared by equal sets."""
    content_hash = "(count(*), bit_xor(element), bit_xor(xxhash64(element))) AS content"
    sets = members.groupBy("owner").agg(count("*").alias("size"), expr(content_hash))
    sorted_sets = sets.filter(col("size") >= min_size).orderBy(
        col("owner")[group_col], "owner"
    )
    return stage(sorted_sets.withColumn("set", monotonically_increasing_id()))


def _find_matches(
    members: DataFrame,
    representatives: DataFrame,
    group_col: str,
    threshold: Fraction,
    max_short_size: int,
) -> DataFrame:
    """Return matches (``set``, ``other``, ``similarity``) among the representative sets.

    The result is not exhaustive, but is sufficient to select a cross-group match.
    """
    elements = members.join(representatives, "owner").select(
        "set", "size", col("owner")[group_col].alias("group"), "element"
    )
    elements, metrics = stage_with_metrics(
        elements, shortest_long=expr(f"min(if(size > {max_short_size}, size, null))")
    )
    short_sets = elements.filter(col("size") <= max_short_size).groupBy("set")
    short_matches = _match_short_sets(
        stage(short_sets.agg(collect_list("element").alias("elements"))),
        threshold,
        max_short_size,
    )
    if not metrics["shortest_long"]:
        return short_matches
    # Prune sets that are too small to match any long set or too large to match any other set.
    second_largest = representatives.orderBy(desc("size")).take(2)[-1]["size"]
    size_bounds = math.ceil(threshold * metrics["shortest_long"]), math.floor(
        second_largest / threshold
    )
    lsh_elements = elements.filter(col("size").between(*size_bounds))
    return short_matches.unionByName(
        _match_with_lsh(lsh_elements, threshold, max_short_size)
    )


def match_across_groups(
    members: DataFrame,
    owner_cols: Sequence[str],
    group_col: str,
    threshold: Fraction,
    min_size: int = 1,
    max_short_size: int = MAX_SHORT_SET_SIZE,
) -> DataFrame:
    """Match each owner to an owner in another group with a similar set, if one exists.

    ``members`` must have the non-null ``owner_cols``, including ``group_col``, and an ``element``.
    Returns the owner columns, the matched owner in the ``match`` struct, and the Jaccard
    ``similarity``, which is at least ``threshold``. Sets smaller than ``min_size`` are excluded.
    """
    hashed = members.select(
        struct(*owner_cols).alias("owner"), xxhash64("element").alias("element")
    )
    members = stage(hashed.distinct())
    sets = _assign_set_ids(members, group_col, min_size)
    min_max_sql = "array_distinct(array(min((set, owner)), max((set, owner)))) AS ends"
    distinct_sets = sets.groupBy("content", "size").agg(expr(min_max_sql))
    representatives = stage(distinct_sets.selectExpr("content", "size", "inline(ends)"))

    # Many sets can share a match, so this join may be skewed. Do not reuse its partitioning.
    matches = _find_matches(
        members, representatives, group_col, threshold, max_short_size
    )
    matches = matches.union(representatives.selectExpr("set", "set AS other", "1d"))
    with_owners = reset_partitioning(
        matches.join(representatives.selectExpr("set AS other", "owner"), "other")
    )
    candidates = with_owners.selectExpr(
        "set", "(other, owner AS match, similarity) AS offer"
    )
    candidates_by_content = (
        candidates.join(representatives.select("set", "content"), "set")
        .groupBy("content")
        .agg(array(F.min("offer"), F.max("offer")).alias("options"))
    )
    cross_group_matches = F.filter(
        "options", lambda x: x["match"][group_col] != col("owner")[group_col]
    )
    with_candidates = join_summary(sets, candidates_by_content, "content")
    return with_candidates.select(
        "owner.*", inline(F.slice(cross_group_matches, 1, 1))
    ).drop("other")
