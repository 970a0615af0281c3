"""Find frequent item pairs in baskets, generating as few candidate pairs as possible.

* Identical baskets are counted once, with a weight.
* Items below the minimum support are pruned before any pairs are generated.
* In a large basket, only items that reach the minimum support across large baskets are paired. A
  frequent pair with any of its other items must also occur in a small basket, so it is looked up
  instead.
* Each basket's remaining items are split into blocks, and each pair of blocks forms its own
  group, so no task collects or pairs more than two blocks at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    size,
    when,
)

from vacantia.functions.text import fingerprint
from vacantia.operators.joins import join_summary
from vacantia.sources.scratch import stage

BLOCK_SIZE = 64
LARGE_BASKET_THRESHOLD = 256


def _sum_by_pair(pairs: DataFrame, measures: Sequence[str]) -> DataFrame:
    return pairs.groupBy("a", "b").agg(*(F.sum(name).alias(name) for name in measures))


def _generate_pairs(
    entries: DataFrame, measures: Sequence[str], block_size: int
) -> DataFrame:
    """Return one row for each item pair in each basket."""
    block_pairs = (
        entries.withColumn("blocks", ceil(col("size") / block_size))
        .selectExpr(
            "basket",
            *measures,
            "named_struct('item', item, 'weight', item_weight) AS entry",
            "pmod(xxhash64(item), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS partner",
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("basket", *measures, "low", "high")
        .agg(
            expr("collect_list(if(block = low, entry, null)) AS lower"),
            expr("collect_list(if(block = low, null, entry)) AS upper"),
        )
    )
    candidates_expr = "if(low = high, slice(lower, place + 2, size(lower)), upper)"
    return (
        block_pairs.select("*", posexplode("lower").alias("place", "one"))
        .selectExpr(*measures, "one", f"explode({candidates_expr}) AS other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b", *measures)
    )


def _lookup_pairs_in_large_baskets(
    pairs: DataFrame, large_entries: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return one row per pair and large basket containing it, where an item is ``unpaired``.

    Unpaired items occur in only a few large baskets, which limits the join fan-out.
    """
    sides = pairs.selectExpr(
        "a", "b", "stack(2, a.item, b.item, b.item, a.item) AS (item, other)"
    )
    return (
        sides.join(large_entries.filter("unpaired"), "item")
        .join(
            large_entries.selectExpr("basket", "item AS other"),
            ["basket", "other"],
            "left_semi",
        )
        .select("basket", "a", "b", *measures)
        .distinct()
        .drop("basket")
    )


def find_frequent_pairs(
    baskets: DataFrame,
    min_support: int,
    sums: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return item pairs whose shared baskets have a total weight of at least ``min_support``.

    ``baskets`` is read repeatedly and has one row per distinct array of distinct ``items``, with
    its ``weight``. The result has ``a`` < ``b``, each a struct of the ``item`` and its own
    ``weight``, followed by the pair's ``weight`` and the total of each column in ``sums``.
    """
    measures = ["weight", *sums]
    baskets = baskets.withColumns(
        {"basket": fingerprint("items"), "size": size("items")}
    )
    is_large = col("size") > large_basket_threshold
    entries = baskets.select(
        "basket", "size", *measures, explode("items").alias("item")
    )
    item_support = entries.groupBy("item").agg(
        F.sum("weight").alias("item_weight"),
        F.sum(when(is_large, col("weight"))).alias("long_weight"),
    )
    entries = join_summary(
        entries, item_support.filter(col("item_weight") >= min_support), "item"
    )

    if baskets.filter(is_large).isEmpty():
        pairs = _generate_pairs(entries, measures, block_size)
    else:
        is_unpaired = is_large & (col("long_weight") < min_support)
        entries = stage(entries.withColumn("unpaired", is_unpaired))
        generated_pairs = _generate_pairs(
            entries.filter("NOT unpaired"), measures, block_size
        )
        candidates = stage(_sum_by_pair(generated_pairs, measures))
        pairs = candidates.unionByName(
            _lookup_pairs_in_large_baskets(
                candidates, entries.filter(is_large), measures
            )
        )
    return _sum_by_pair(pairs, measures).filter(col("weight") >= min_support)
