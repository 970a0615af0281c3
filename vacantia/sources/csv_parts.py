"""Split large CSV files at record boundaries so that they can be parsed in parallel.

Spark reads a multi-line CSV file in a single task, because a line break may be quoted. The text
reader does split files, so each chunk of lines is scanned for record boundaries twice: assuming
it starts outside quotes, then inside them. A window over these offsets resolves the actual quote
state. Only records that span chunk boundaries need to be reassembled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from vacantia.sources.scratch import new_scratch_path, stage

CHUNK_BYTES = 2**18
CHUNKS_PER_FILE = 128

_LINE_KEY = ["file", "file_size", "block", "line"]

# Field and record terminator patterns that match Spark's parser. Only a field's first character
# can open a quote, and in CRLF files a bare LF within unquoted text is not a terminator.
_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"?'
_PATTERNS_BY_LINE_END = {
    "\n": (rf"(?:{_QUOTED_FIELD_PATTERN})?[^,\n]*+", r"\n"),
    "\r": (rf"(?:{_QUOTED_FIELD_PATTERN})?[^,\r]*+", r"\r"),
    "\r\n": (
        rf"{_QUOTED_FIELD_PATTERN}[^,\n]*+|(?=\n)|(?:[^,\r]++|\r(?!\n))*+",
        r"\r?\n",
    ),
}


def _stage_chunks(lines_df: DataFrame, line_end: str) -> DataFrame:
    """Concatenate consecutive lines into ``text`` chunks, keyed by first line, and stage them."""
    chunk_size = CHUNK_BYTES

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]), dtype=np.int64) // chunk_size
            )
            keys = np.array(
                [batch["file"].dictionary_encode().indices, batch["block"], chunk_ids]
            )
            starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
            grouped = pa.ListArray.from_arrays([*starts, len(batch)], batch["text"])
            texts = pc.binary_join(grouped, pa.scalar(b"", batch["text"].type))
            yield batch.select(_LINE_KEY).take(starts).append_column("text", texts)

    keyed_df = lines_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        concat("value", lit(line_end)).cast("binary").alias("text"),
    )
    # Parquet is read thousands of rows at a time, so cap rows per file to keep batches small.
    folder = new_scratch_path(lines_df.sparkSession, "chunks")
    schema = "file string, file_size long, block long, line long, text binary"
    chunks_df = keyed_df.mapInArrow(concat_lines, schema).withColumn(
        "text", make_valid_utf8(col("text").cast("string"))
    )
    chunks_df.write.option("maxRecordsPerFile", CHUNKS_PER_FILE).parquet(folder)
    return lines_df.sparkSession.read.schema(chunks_df.schema).parquet(folder)


def _find_record_ends(line_end: str, opening: str) -> Column:
    """Return the end offsets of a chunk's ``first`` and ``last`` records, or 0 if there are none.

    ``open`` flags an unclosed quote. ``opening`` is the quote left open by earlier chunks, if any.
    """
    field, terminator = _PATTERNS_BY_LINE_END[line_end]
    record = f"(?>{field})(?:,(?>{field}))*+{terminator}"

    def find_match_end(pattern: str) -> Column:
        matched = regexp_extract(concat(lit(opening), "text"), rf"\A{pattern}", 0)
        return greatest(length(matched) - len(opening), lit(0))

    first = find_match_end(f"(?:{terminator})*+{record}")
    last = find_match_end(f"(?:{record})*+")
    has_open_quote = (last < length("text")).cast("int")
    return struct(
        first.alias("first"), last.alias("last"), has_open_quote.alias("open")
    )


def _resolve_record_boundaries(chunks_df: DataFrame, line_end: str) -> DataFrame:
    """Resolve each chunk's record boundaries and the group ID (``seam``) of its leading fragment.

    A chunk either resets the quote state to a fixed value, preserves it, or toggles it.
    """
    candidates_df = chunks_df.select(
        *_LINE_KEY,
        octet_length("text").alias("bytes"),
        _find_record_ends(line_end, "").alias("plain"),
        _find_record_ends(line_end, '"').alias("quoted"),
    )
    window = Window.partitionBy("file").orderBy("block", "line")
    unquoted, quoted = col("plain"), col("quoted")
    toggle_count = count_if(unquoted.open > quoted.open).over(window)
    last_reset = F.last(
        when(unquoted.open == quoted.open, unquoted.open + col("flips")), True
    )
    ends_in_quotes = (coalesce(last_reset.over(window), lit(0)) + col("flips")) % 2 == 1
    has_boundary = col("ends.first") > 0
    # The last line may have gained a line ending, and the first may have lost a 3-byte BOM.
    size_delta = F.sum("bytes").over(window) - col("file_size")
    added_bytes = when(
        (size_delta - len(line_end)).isin(0, -3), len(line_end)
    ).otherwise(0)
    return (
        candidates_df.withColumn("flips", toggle_count)
        .withColumn("ends_open", ends_in_quotes)
        .withColumn(
            "ends", when(lag("ends_open").over(window), quoted).otherwise(unquoted)
        )
        .select(
            *_LINE_KEY,
            "ends.first",
            "ends.last",
            (count_if(has_boundary).over(window) - has_boundary.cast("int")).alias(
                "seam"
            ),
            (col("ends_open") & lead("line").over(window).isNull()).alias("unclosed"),
            added_bytes.alias("added"),
        )
    )


def write_parts(lines_df: DataFrame, line_end: str) -> str:
    """Write CSV records to small, headerless part files and return the output folder.

    ``lines_df`` is the text reader's output, split on ``line_end``.
    Record order is not preserved, and an unterminated quote is closed at the end of its file.
    """
    chunks_df = _stage_chunks(lines_df, line_end)
    close_quote_expr = """concat(left(text, length(text) - added), '"')"""
    resolved_df = chunks_df.join(
        stage(_resolve_record_boundaries(chunks_df, line_end)), _LINE_KEY
    ).withColumn("text", expr(f"if(unclosed, {close_quote_expr}, text)"))
    interior_df = resolved_df.filter("first > 0").selectExpr(
        "substring(text, first + 1, last - first) AS text"
    )
    fragments = "if(first > 0, array(left(text, first), substring(text, last + 1)), array(text))"
    reassembled_df = (
        resolved_df.selectExpr(
            *_LINE_KEY, "seam", f"posexplode({fragments}) AS (side, text)"
        )
        .withColumn("seam", col("seam") + col("side"))
        .filter("seam > 0")
        .groupBy("file", "seam")
        .agg(sort_array(collect_list(struct("block", "line", "text"))).alias("margins"))
        .select(array_join("margins.text", ""))
    )
    # Prepend an empty line, which readers skip, so a leading U+FEFF isn't mistaken for a BOM.
    parts_df = interior_df.union(reassembled_df).select(concat(lit(line_end), "text"))
    folder = new_scratch_path(lines_df.sparkSession, "parts")
    parts_df.write.option("maxRecordsPerFile", CHUNKS_PER_FILE).text(
        folder, lineSep=line_end
    )
    return folder
