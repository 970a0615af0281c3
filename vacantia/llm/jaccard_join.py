"""Exact Jaccard self-join of documents on word shingles, and the resulting connected components.

Each distinct text is a ``node`` keyed by its hash, so exact duplicates cost at most one comparison.
A link is an edge between two similar nodes.

1. PartEnum signatures put every potentially similar pair in a common bucket. Nodes that share a
   signature get the same ``leader``; no bucket is ever collected or expanded into pairs.
2. Neighbouring nodes are clustered under an ``anchor`` and compared with the cluster's centre.
   Nodes linked to it are already connected, so a large group of near duplicates takes linear work.
3. Each cluster is partitioned into blocks of bounded size. A node is compared only with blocks it
   can overlap enough, so duplicates that differ by unique words are never compared. In other
   clusters, it is compared with the blocks it shares a leader with. Each pair of blocks (a tile) is
   verified in one task.

There are no false negatives, barring 64-bit hash collisions. Step 3 is quadratic when many nodes do
not match their centre and also share shingles it lacks, but the work is spread evenly across tasks.
The input is scanned several times and must have a deterministic row order, as a stored table does.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    max_by,
    percentile_approx,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from vacantia.llm.arrays import slice_by_bytes, offsets, iter_utf8
from vacantia.llm.frames import stage_lookup_table, text_or_empty
from vacantia.llm.partenum import PartEnum, shingles
from vacantia.llm.tiles import find_tile_links, count_tile_partners
from vacantia.operators.graphs import connected_components
from vacantia.operators.joins import reset_partitioning, join_summary
from vacantia.sources.scratch import stage

SETS_PER_BLOCK = 1024

_SHINGLES_PER_BLOCK = 1_000_000
_BYTES_PER_SLICE = 2**23
_ALONE, _FIRST, _AGAIN = range(3)


def _node_id() -> Column:
    """Return the hash of the text, or null if it has no words."""
    return when(text_or_empty().rlike(r"\S"), xxhash64("text")).alias("node")


def _classify_occurrences(signatures: np.ndarray) -> np.ndarray:
    """Label each signature as unique in the array, the first of several, or a repeat."""
    order = np.argsort(signatures, kind="stable")
    repeat_indices = np.flatnonzero(np.diff(signatures[order]) == 0) + 1
    labels = np.full(len(signatures), _ALONE, np.int8)
    labels[order[repeat_indices - 1]] = _FIRST
    labels[order[repeat_indices]] = _AGAIN
    return labels


def _find_shared_signatures(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Find the signatures shared by multiple nodes, shuffling the full set of signatures once.

    A signature that repeats within an input slice is already known to be shared, so only its first
    occurrence goes to the signature's own partition. Repeats are salted to avoid hot-key skew.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, "text", _BYTES_PER_SLICE):
            text_by_node = dict(
                zip(batch["node"].to_pylist(), iter_utf8(batch["text"]))
            )
            band_rows = (
                (node, *band_fields)
                for node, text in text_by_node.items()
                for band_fields in scheme.sign(shingles(text, scheme.width))
            )
            *metadata, arrays = zip(*band_rows)
            signatures = np.concatenate(arrays)
            repeated = (
                np.repeat(column, [len(array) for array in arrays])
                for column in metadata
            )
            columns = [signatures, *repeated, _classify_occurrences(signatures)]
            yield pa.record_batch(
                columns, ["signature", "node", "band", "spare", "sighting"]
            )

    schema = "signature long, node long, band long, spare long, sighting byte"
    node_signatures = texts.mapInArrow(compute_signatures, schema)
    salt = when(col("sighting") == _AGAIN, col("node"))
    bucket_window = Window.partitionBy("signature", salt)
    has_multiple_nodes = F.min("node").over(bucket_window) != F.max("node").over(
        bucket_window
    )
    is_shared = (col("sighting") != _ALONE) | has_multiple_nodes
    return (
        node_signatures.withColumn("shared", is_shared)
        .filter("shared")
        .drop("sighting", "shared")
        .distinct()
    )


def _find_leaders(shared_signatures: DataFrame) -> DataFrame:
    """Find each node's leaders: the minimum node id in each of its signature buckets.

    Similar nodes always have a leader in common. They share more than ``spare`` signatures, so the
    rarest of those remains after each node drops its ``spare`` most frequent ones. The frequent
    signatures come from boilerplate and from empty partitions of the domain.
    """
    buckets = shared_signatures.groupBy("signature").agg(
        F.min("node").alias("leader"), count("*").alias("holders")
    )
    rank_window = Window.partitionBy("node", "band").orderBy(
        desc("holders"), "signature"
    )
    joined = join_summary(shared_signatures, buckets, "signature").repartition("node")
    filtered = joined.withColumn("rank", row_number().over(rank_window)).filter(
        "rank > spare"
    )
    return filtered.groupBy("node", "leader").agg(F.sum("holders").alias("centrality"))


def _assign_anchors(leaders: DataFrame) -> DataFrame:
    """Assign each node a ``centrality`` and an ``anchor``, the key of its near-duplicate cluster.

    A node's ``favourite`` is its leader with the most nodes, and its anchor is the most frequent
    favourite among those nodes. This keeps a cluster intact and stops an outlier from merging two.
    """
    leader_counts = leaders.groupBy("leader").agg(count("*").alias("followers"))
    top_leader = max_by("leader", struct("followers", "leader")).alias("favourite")
    by_node = join_summary(leaders, leader_counts, "leader").groupBy("node")
    nodes = stage(by_node.agg(top_leader, F.sum("centrality").alias("centrality")))
    votes = leaders.join(nodes, "node").groupBy("leader", "favourite").count()
    anchors = votes.groupBy("leader").agg(
        max_by("favourite", struct("count", "favourite"))
    )
    return join_summary(nodes, anchors.toDF("favourite", "anchor"), "favourite").drop(
        "favourite"
    )


def _candidate_sets(texts: DataFrame, anchors: DataFrame, width: int) -> DataFrame:
    """Compute the ``shingles`` of each node that has an anchor."""

    @arrow_udf("array<long>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        sets = [shingles(text, width).view(np.int64) for text in iter_utf8(batch)]
        return pa.ListArray.from_arrays(
            offsets([len(s) for s in sets]), np.concatenate(sets)
        )

    candidates = reset_partitioning(texts.join(stage_lookup_table(anchors), "node"))
    deduped = candidates.dropDuplicates(["node"])
    return deduped.select(
        "node", "anchor", "centrality", compute_shingles("text").alias("shingles")
    )


def _blocks_needed(size: Column | str, sets_per_block: int) -> Column:
    """Return an aggregate expression for the number of blocks a group of shingle sets needs."""
    return ceil(
        greatest(count("*") / sets_per_block, F.sum(size) / _SHINGLES_PER_BLOCK)
    )


def _compare_with_centres(
    sets: DataFrame, scheme: PartEnum, sets_per_block: int
) -> DataFrame:
    """Return each node's ``size``, its cluster's ``centre``, and whether they match (``tied``).

    In clusters that span multiple blocks, nodes also get ``added``, their shingles that the centre
    lacks, and ``usual_size``, the approximate first percentile of the cluster's set sizes.
    """
    size, centre_size = (
        F.size(name).cast("long") for name in ("shingles", "centre.shingles")
    )
    centres = sets.groupBy("anchor").agg(
        max_by(struct("node", "shingles"), struct("centrality", "node")).alias(
            "centre"
        ),
        percentile_approx(size, 0.01).alias("usual_size"),
        (_blocks_needed(size, sets_per_block) > 1).alias("crowded"),
    )
    extra_shingles = array_except("shingles", "centre.shingles")
    return join_summary(sets, centres, "anchor").select(
        "node",
        "anchor",
        size.alias("size"),
        col("centre.node").alias("centre"),
        scheme.similar(size - F.size(extra_shingles), size, centre_size).alias("tied"),
        when(col("crowded"), extra_shingles).alias("added"),
        when(col("crowded"), col("usual_size")).otherwise(0).alias("usual_size"),
    )


def _assign_blocks(
    nodes: DataFrame, scheme: PartEnum, sets_per_block: int
) -> DataFrame:
    """Assign each node a ``block`` and an upper bound on within-cluster overlap (``shareable``).

    Unusually small sets go into separate blocks, as do sets that could only match such small sets.
    """
    extra_shingles = nodes.select("anchor", "node", explode("added").alias("shingle"))
    shingle_counts = extra_shingles.groupBy("anchor", "shingle").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unique = (
        shingle_counts.filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    max_overlap = col("shareable")
    size = col("size")
    p01_size = col("usual_size")
    can_match = scheme.similar(max_overlap, size, p01_size)
    grouped = (
        nodes.join(unique, "node", "left")
        .withColumn("shareable", expr("size - coalesce(unshared, 0)"))
        .withColumn("family", xxhash64("anchor", "tied", size < p01_size, can_match))
    )
    node_cols = ("node", "anchor", "tied", "size", "shareable")
    grouped = stage(grouped.select(*node_cols, "family"))
    block_counts = grouped.groupBy("family").agg(
        _blocks_needed("size", sets_per_block).alias("blocks")
    )
    block_id = xxhash64("family", pmod("node", "blocks"))
    return join_summary(grouped, block_counts, "family").select(
        *node_cols, block_id.alias("block")
    )


def _visits(
    leaders: DataFrame, nodes: DataFrame, scheme: PartEnum, every_link: bool
) -> DataFrame:
    """Return each node's ``block`` and the tiles (``low``, ``high``) it must be compared in."""
    block_stats = nodes.groupBy("anchor", col("block").alias("host")).agg(
        bool_and("tied").alias("all_tied"),
        F.min("size").alias("least_size"),
        F.max("shareable").alias("most_shareable"),
    )
    max_overlap = least("shareable", "most_shareable")
    can_match = scheme.similar(max_overlap, col("size"), col("least_size"))
    same_anchor = join_summary(nodes, block_stats, "anchor").filter(can_match)
    if not every_link:
        same_anchor = same_anchor.filter("NOT (tied AND all_tied)")

    members = stage(
        nodes.join(leaders, "node").select("leader", "node", "anchor", "block")
    )
    targets = members.selectExpr(
        "leader", "anchor AS host_anchor", "block AS host"
    ).distinct()
    sources = members.select("leader", "anchor").distinct()
    cross_anchor_blocks = join_summary(sources, targets, "leader").filter(
        "anchor != host_anchor"
    )
    cross_anchor = join_summary(members, cross_anchor_blocks, ["leader", "anchor"])

    columns = ("node", "block", "host")
    assignments = same_anchor.select(*columns).union(
        cross_anchor.select(*columns).distinct()
    )
    return assignments.selectExpr(
        "node", "block", "least(block, host) AS low", "greatest(block, host) AS high"
    )


def _build_tiles(
    documents: DataFrame, scheme: PartEnum, sets_per_block: int, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle sets to compare in each tile, and the links to cluster centres."""
    texts = documents.select(_node_id(), "text").filter("node IS NOT NULL")
    leaders = stage(_find_leaders(stage(_find_shared_signatures(texts, scheme))))
    sets = stage(_candidate_sets(texts, _assign_anchors(leaders), scheme.width))
    compared = stage(_compare_with_centres(sets, scheme, sets_per_block))
    nodes = stage(_assign_blocks(compared, scheme, sets_per_block))
    assignments = _visits(leaders, nodes, scheme, every_link)
    centre_links = compared.filter("tied").select("node", "centre")
    return assignments.join(sets.select("node", "shingles"), "node"), centre_links


def _find_links(
    documents: DataFrame, scheme: PartEnum, sets_per_block: int, every_link: bool
) -> DataFrame:
    """Return all links if ``every_link`` is set, otherwise enough to preserve connectivity."""
    tiles, centre_links = _build_tiles(documents, scheme, sets_per_block, every_link)
    links = tiles.groupBy("low", "high").applyInArrow(
        lambda tile: find_tile_links(tile, scheme, every_link), "node long, other long"
    )
    return links if every_link else links.union(centre_links)


def _with_group(rows: DataFrame, links: DataFrame) -> DataFrame:
    with_roots = rows.join(connected_components(links), "node", "left")
    return with_roots.withColumn("group", coalesce("root", "node")).drop("root")


def _count_shingles(documents: DataFrame, width: int) -> DataFrame:
    @arrow_udf("long")
    def count_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            [len(shingles(text, width)) for text in iter_utf8(batch)], pa.int64()
        )

    return documents.select(
        "doc_id", _node_id(), count_shingles("text").alias("n_shingles")
    )


def similar_pairs(
    documents: DataFrame,
    scheme: PartEnum = PartEnum(),
    sets_per_block: int = SETS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    The first DataFrame lists each pair once, with ``text_id`` less than ``other_text_id``. The
    second has each row's ``doc_id`` and ``text_id``, which is null for a text without words.
    """
    links = _find_links(documents, scheme, sets_per_block, every_link=True)
    return (
        links.selectExpr(
            "least(node, other) AS text_id", "greatest(node, other) AS other_text_id"
        ),
        documents.select("doc_id", _node_id().alias("text_id")),
    )


def count_links(
    documents: DataFrame,
    scheme: PartEnum = PartEnum(),
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows similar to it.

    Links are counted within each tile, so pairs are never materialized as rows. Exact duplicates
    add no work, but unlike in :func:`find_components`, every pair of distinct near duplicates has
    to be compared.

    Null or blank texts have no links, and long texts are not truncated. Duplicate rows and null ids
    count like any others. Other columns are ignored, and empty input yields an empty result.
    """
    rows = stage(documents.select("doc_id", _node_id()))
    row_counts = (
        rows.filter("node IS NOT NULL").groupBy("node").agg(count("*").alias("copies"))
    )
    tiles, _ = _build_tiles(documents, scheme, sets_per_block, every_link=True)
    by_tile = tiles.join(row_counts, "node").groupBy("low", "high")
    tile_counts = by_tile.applyInArrow(
        lambda tile: count_tile_partners(tile, scheme), "node long, partners long"
    )
    partial_counts = tile_counts.union(row_counts.selectExpr("node", "copies - 1"))
    totals = partial_counts.groupBy("node").agg(F.sum("partners").alias("partners"))
    with_totals = join_summary(rows, totals, "node", "left")
    return with_totals.selectExpr("doc_id", "coalesce(partners, 0) AS n_links")


def find_components(
    documents: DataFrame,
    scheme: PartEnum = PartEnum(),
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    ``component_id`` is the smallest id in the connected component. Null or blank texts match
    nothing, not even their duplicates; long texts are not truncated. Rows with duplicate ids are
    separate documents, and ``component_id`` is null only if all ids in the component are null.
    Other columns are ignored, and empty input yields an empty result.
    """
    links = _find_links(documents, scheme, sets_per_block, every_link=False)
    rows = stage(_with_group(_count_shingles(documents, scheme.width), links))
    groups = rows.groupBy("group").agg(
        F.min("doc_id").alias("lowest"), count("*").alias("size")
    )
    return join_summary(rows, groups, "group", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Keep one row per component (see :func:`find_components`), with all its columns unchanged.

    The row with the smallest id is kept, nulls last. Ties between rows with the same id and text
    are broken arbitrarily. Rows with null or blank text are always kept.
    """
    links = _find_links(documents, scheme, SETS_PER_BLOCK, every_link=False)
    by_text = documents.groupBy(_node_id())
    text_stats = by_text.agg(F.min("doc_id").alias("lowest"), count("*").alias("rows"))
    nodes = stage(_with_group(text_stats.filter("node IS NOT NULL"), links))
    canonical = F.min(struct(isnull("lowest"), "lowest", "node"))
    groups = nodes.groupBy("group").agg(
        canonical.node.alias("winner"), F.sum("rows").alias("size")
    )
    duplicate_nodes = join_summary(nodes, groups.filter("size > 1"), "group")
    duplicate_nodes = stage_lookup_table(
        duplicate_nodes.select("node", "lowest", "winner")
    )

    keyed_documents = documents.select(_node_id(), struct("*").alias("document"))
    rows = keyed_documents.join(duplicate_nodes, "node", "left")
    canonical_rows = reset_partitioning(
        rows.filter("node = winner AND document.doc_id <=> lowest")
    )
    deduped = rows.filter("winner IS NULL").union(
        canonical_rows.dropDuplicates(["node"])
    )
    return deduped.select("document.*")
