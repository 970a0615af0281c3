"""Extract the main text of web pages with site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, stored as one row per element. An element is important
if its layout or text varies across pages; both are measured as entropies. Templates do not vary, so
their branches are pruned. Markup hints cover the cases entropy cannot: hosts with a single page,
and reader comments, which vary as much as articles do.

The tree is built with aggregations and never collected, so a host may be of any size. Pages are
parsed twice rather than stored, and are matched to their keep masks in a single join on layout.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vacantia.llm.arrays import slice_by_bytes
from vacantia.llm.frames import text_or_empty
from vacantia.llm.html_branches import Branch, compute_keep_mask
from vacantia.llm.html_outline import PLAIN, fingerprint, parse_outline
from vacantia.operators.joins import join_summary
from vacantia.sources.scratch import stage

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
_NODE_FIELDS = {
    "element": pa.int64(),
    "style": pa.int64(),
    "parent": pa.int32(),
    "kind": pa.int32(),
    "has_headline": pa.bool_(),
    "chars": pa.int64(),
    "link_chars": pa.int64(),
    "contents": pa.list_(pa.int64()),
}
_PARSED_FIELDS = {
    "layout": pa.int64(),
    "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
    "blocks": pa.list_(pa.struct({"place": pa.int32(), "text": pa.string()})),
}


def _parse_pages(pages: DataFrame, output_col: str) -> DataFrame:
    """Return each page's id, URL, ``layout`` and ``output_col`` (``nodes`` or ``blocks``)."""
    parsed_schema = pa.schema(
        {name: _PARSED_FIELDS[name] for name in ("layout", output_col)}
    )

    def parse_page(host: str, html: str) -> dict:
        nodes, blocks = parse_outline(host, html)
        layout = fingerprint([(node.style, node.has_headline) for node in nodes])
        if output_col == "blocks":
            return {"layout": layout, "blocks": blocks}
        node_records = [
            vars(node) | {"contents": sorted(node.contents)} for node in nodes
        ]
        return {"layout": layout, "nodes": node_records}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, "html", 2**22):
            records = map(
                parse_page, batch["host"].to_pylist(), batch["html"].to_pylist()
            )
            parsed = pa.RecordBatch.from_pylist(list(records), parsed_schema)
            columns = [batch["page_id"], batch["url"], *parsed.columns]
            yield pa.record_batch(columns, ["page_id", "url", *parsed_schema.names])

    host = regexp_extract(lower(text_or_empty("url")), _HOST_PATTERN, 1)
    inputs = pages.select(
        "page_id", "url", host.alias("host"), text_or_empty("html").alias("html")
    )
    id_ddl = inputs.select("page_id", "url").schema.toDDL()
    return inputs.mapInArrow(
        parse_batches, f"{id_ddl}, {from_arrow_schema(parsed_schema).toDDL()}"
    )


def _distinct_outlines(pages: DataFrame) -> DataFrame:
    """Deduplicate page outlines so that copies of one article are not mistaken for a template."""
    return stage(_parse_pages(pages, "nodes").select("layout", "nodes").distinct())


def _importance(mean_log_count_col: str) -> Column:
    """Score an element from 0 (same on all pages) to 1 (different on each, or only one page).

    For styles this is their entropy. For blocks it is 1 minus the mean entropy of their
    distribution across pages. Both use the page count as the logarithm base.
    """
    return 1 - coalesce(try_divide(mean_log_count_col, log("pages")), lit(0.0))


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    nodes = outlines.select(inline("nodes"))
    mean_log_count = F.sum(col("count") * log("count")) / F.sum("count")
    char_sums = [F.sum(name).alias(name) for name in ("chars", "link_chars")]
    style_stats = nodes.groupBy("element", "style").agg(
        count("*").alias("count"), *char_sums
    )
    element_stats = style_stats.groupBy("element").agg(
        F.sum("count").alias("pages"),
        count("*").alias("styles"),
        mean_log_count.alias("style_sharing"),
        *char_sums,
    )
    blocks = nodes.select("element", explode("contents").alias("block"))
    block_counts = blocks.groupBy("element", "block").count()
    content_stats = block_counts.groupBy("element").agg(
        mean_log_count.alias("text_sharing")
    )
    return element_stats.join(content_stats, "element", "left").select(
        "element",
        "pages",
        "styles",
        F.round(_importance("style_sharing"), 9).alias("presentation"),
        F.round(_importance("text_sharing"), 9).alias("content"),
        (col("chars") / col("pages")).alias("chars"),
        coalesce(try_divide("link_chars", "chars"), lit(0.0)).alias("link_share"),
    )


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Build the style trees of all hosts, with one row per ``element``.

    Each row has the element's ``pages`` and ``styles`` counts, its ``presentation`` and ``content``
    importance from 0 to 1, and the mean ``chars`` and ``link_share`` of its own text.
    """
    return _merge_outlines(_distinct_outlines(pages))


def _classify_nodes(
    outlines: DataFrame, threshold: float, use_markup: bool
) -> DataFrame:
    """Return one row per layout, with a boolean mask of the nodes to keep in ``kept``."""

    @arrow_udf("array<boolean>")
    def classify(layouts: pa.Array) -> pa.Array:
        trees = ([Branch(**branch) for branch in layout.as_py()] for layout in layouts)
        return pa.array(
            [compute_keep_mask(tree, threshold) for tree in trees], pa.list_(pa.bool_())
        )

    exploded = outlines.select("layout", posexplode("nodes").alias("place", "node"))
    nodes = exploded.select(
        "layout",
        "place",
        "node.element",
        "node.parent",
        (col("node.kind") if use_markup else lit(PLAIN)).alias("kind"),
        (col("node.has_headline") & lit(use_markup)).alias("has_headline"),
    )
    scored = join_summary(nodes.distinct(), _merge_outlines(outlines), "element")
    branches = sort_array(collect_list(struct(*Branch._fields))).alias("branches")
    return (
        scored.groupBy("layout")
        .agg(branches)
        .select("layout", classify("branches").alias("kept"))
    )


def extract_main_text(
    pages: DataFrame, threshold: float = 0.6, use_markup: bool = True
) -> DataFrame:
    """Extract the main ``text`` from each row's ``html``, keeping its ``page_id`` and ``url``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. A branch is pruned if its importance is below
    ``threshold`` times that of the main text. If ``use_markup`` is False, tags and class names are
    not used as hints about what to keep.

    The whole page is parsed, however long or malformed. Null HTML and pages without main text yield
    an empty string. Pages without a host are treated as one site. Duplicate rows and null ids each
    get an output row, other columns are ignored, and empty input yields an empty result.
    """
    keep_masks = stage(
        _classify_nodes(_distinct_outlines(pages), threshold, use_markup)
    )
    main_blocks = F.filter("blocks", lambda block: col("kept")[block.place])
    joined = _parse_pages(pages, "blocks").join(keep_masks, "layout")
    return joined.select(
        "page_id", "url", array_join(main_blocks.text, "\n\n").alias("text")
    )
