"""Find texts at edit distance 1 from a more frequent text, without pairwise comparison.

A text of n characters matches 2n + 1 single-wildcard patterns: one per character and one per
insertion point. Two distinct texts share a pattern if and only if they differ by one insertion,
deletion or substitution. All texts that match a pattern are therefore neighbours, and only the
most frequent one is needed. A pattern matches at most one text per character of the alphabet.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    when,
    xxhash64,
)

from vacantia.sources.scratch import stage


def _hash_edit_patterns(texts: DataFrame) -> DataFrame:
    """Compute two 64-bit hashes, ``high`` and ``low``, per pattern, in time linear in text length.

    A text's hash is the XOR of its (character, position) hashes, including an end sentinel.
    Substituting a wildcard for a character XORs that character's hash out. Inserting a wildcard
    before a character shifts it and all later characters by one position.
    """
    characters = posexplode(array_append(split("text", ""), "")).alias(
        "place", "character"
    )
    reverse_window = Window.partitionBy("id").orderBy(desc("place"))
    suffix_window = reverse_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = reverse_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    hash_cols = {}
    for half in ("high", "low"):
        char_hash = xxhash64(lit(half), "character", "place")
        shifted_hash = xxhash64(lit(half), "character", col("place") + 1)
        text_hash = bit_xor(char_hash).over(full_window)
        suffix_delta = bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(suffix_window)
        hash_cols[f"instead_{half}"] = when(
            col("character") != "", text_hash.bitwiseXOR(char_hash)
        )
        hash_cols[f"before_{half}"] = text_hash.bitwiseXOR(suffix_delta)

    # The input is small but explodes into many patterns, so repartition across all cores first.
    num_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism, texts.rdd.getNumPartitions()
    )
    unpivot_sql = (
        "stack(2, instead_high, instead_low, before_high, before_low) AS (high, low)"
    )
    return (
        texts.repartition(num_partitions, "id")
        .select("id", "count", characters)
        .withColumns(hash_cols)
        .selectExpr("id", "count", unpivot_sql)
        .filter("high IS NOT NULL")
    )


def find_spelling_corrections(text_counts: DataFrame) -> DataFrame:
    """Match each text to its most frequent neighbour, if that neighbour has a higher count.

    Expects distinct ``text`` values with a ``count``. Returns ``text``, ``neighbour``, ``count``
    and ``neighbour_count``. Ties are broken by text, ascending.
    """
    # IDs follow sort order, so they break ties without shuffling the text with every pattern.
    texts = stage(
        text_counts.orderBy("text").withColumn("id", monotonically_increasing_id())
    )
    most_frequent = expr("max((count, -id AS minus_id))").over(
        Window.partitionBy("high", "low")
    )
    best_matches = (
        _hash_edit_patterns(texts)
        .withColumn("leader", most_frequent)
        .filter("count < leader.count")
        .groupBy("id")
        .agg(expr("-max(leader).minus_id AS neighbour_id"))
    )
    neighbours = texts.selectExpr(
        "id AS neighbour_id", "text AS neighbour", "count AS neighbour_count"
    )
    corrections = best_matches.join(texts, "id").join(neighbours, "neighbour_id")
    return corrections.select("text", "neighbour", "count", "neighbour_count")
