"""Encode texts as SentencePiece ids and decode them again.

Texts are split into words at boundaries that no piece can span, so each word can be segmented
independently by :mod:`vacantia.llm.piece_lattice`. A bounded list of common words is segmented once
and broadcast. Rare words are segmented once per million documents and joined back to their texts,
which are compressed for the shuffle. Individual occurrences of common words are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from vacantia.llm.arrays import (
    slice_by_bytes,
    lookup_words,
    offsets,
    concat_word_ids,
    iter_utf8,
)
from vacantia.llm.frames import text_or_empty
from vacantia.llm.piece_lattice import segment
from vacantia.llm.piece_table import Vocabulary
from vacantia.sources.scratch import stage

# Approximate limit in bytes per lattice; longer runs without a safe boundary are force-split.
MAX_WORD_LENGTH = 256

_BYTES_PER_SLICE = 2**22
_DOCUMENTS_PER_SHARD = 1_000_000
# A lattice is far larger than its word, so AQE would coalesce the words into too few partitions.
_DOCUMENTS_PER_TASK = 2_500


@dataclass(frozen=True)
class _Splitter:
    """Word splitter backed by a lookup table of byte pairs that a piece or character can span."""

    joined: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "_Splitter":
        """Build a splitter whose word boundaries never fall inside a piece of this vocabulary."""
        joined = np.zeros((256, 256), bool)
        joined[:, 0x80:0xC0] = True
        for piece in map(str.encode, vocabulary.pieces):
            joined[list(piece[:-1]), list(piece[1:])] = True
        return cls(joined.ravel())

    def split(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the words of all space-prefixed texts and the offset of each text's first word."""
        prefixed = [text and b" " + text for text in texts]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        starts = offsets([len(text) for text in prefixed])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[starts] = True
        bounds = np.flatnonzero(is_boundary)
        for run in np.flatnonzero(np.diff(bounds) > MAX_WORD_LENGTH):
            for pos in range(
                bounds[run] + MAX_WORD_LENGTH, bounds[run + 1], MAX_WORD_LENGTH
            ):
                is_boundary[pos - np.argmax(data[pos : pos - 4 : -1] >> 6 != 0b10)] = (
                    True
                )
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        return words.dictionary_encode(), bounds.searchsorted(starts)


def _ids_to_bytes(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Convert each list of token ids to its concatenated bytes."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
    bounds = offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    parts = token_bytes.take(valid_ids).fill_null(b"")
    return pc.binary_join(pa.ListArray.from_arrays(bounds, parts), b"")


def _decode(id_lists: pa.Array, token_bytes: pa.Array) -> Iterator[str]:
    batch = pa.record_batch({"ids": id_lists, "length": id_lists.value_lengths()})
    for chunk in slice_by_bytes([batch], "length", _BYTES_PER_SLICE // 4):
        for text in _ids_to_bytes(chunk["ids"], token_bytes):
            yield text.as_py().decode(errors="replace").removeprefix(" ")


def _common_words(sample: DataFrame, splitter: _Splitter, limit: int) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, "text", _BYTES_PER_SLICE):
            words, _ = splitter.split(list(iter_utf8(batch["text"])))
            counts = np.bincount(words.indices.to_numpy())
            yield pa.record_batch({"word": words.dictionary, "count": counts})

    counts = sample.mapInArrow(count_words, "word string, count long").groupBy("word")
    ranked = counts.agg(F.sum("count").alias("count")).orderBy(desc("count"), "word")
    return ranked.limit(limit).select("word")


def _rare_words(
    texts: DataFrame, splitter: _Splitter, common_lookup: Broadcast
) -> DataFrame:
    """Return (``owner``, ``word``) pairs for words missing from the common-word lookup table."""

    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, "text", _BYTES_PER_SLICE):
            words, starts = splitter.split(list(iter_utf8(batch["text"])))
            is_common = pc.is_in(
                words.dictionary, lookup_words(words, common_lookup.value)["word"]
            )
            positions = np.flatnonzero(~np.asarray(is_common)[words.indices.to_numpy()])
            doc_keys = batch["owner"].take(starts.searchsorted(positions, "right") - 1)
            rare = pa.table(
                {"owner": doc_keys, "word": words.take(positions).dictionary_decode()}
            )
            distinct = rare.group_by(rare.column_names, use_threads=False).aggregate([])
            yield from distinct.to_batches()

    return texts.select("owner", "text").mapInArrow(
        find_rare_words, "owner long, word string"
    )


def _compress(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor().compress, iter_utf8(texts)), pa.binary()
    )


def _encode_packed_texts(
    df: DataFrame, splitter: _Splitter, common_lookup: Broadcast, token_bytes: pa.Array
) -> DataFrame:
    """Encode the compressed ``packed`` texts, recovering rare words from their ``rare`` ids."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in slice_by_bytes(batches, "n_bytes", _BYTES_PER_SLICE):
            texts, rare_ids = (
                list(map(decompress, iter_utf8(batch["packed"]))),
                batch["rare"].flatten(),
            )
            words, starts = splitter.split(texts)
            common = lookup_words(words, common_lookup.value)
            rare = pa.table(
                [_ids_to_bytes(rare_ids, token_bytes), rare_ids], schema=common.schema
            )
            ids = concat_word_ids(
                words, pa.array(starts), pa.concat_tables([common, rare])
            )
            matches = [
                text == decoded.encode()
                for text, decoded in zip(texts, _decode(ids, token_bytes))
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": matches}
            )

    id_type = df.schema["doc_id"].dataType.simpleString()
    return df.mapInArrow(
        encode_batches, f"doc_id {id_type}, ids array<int>, round_trip boolean"
    )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    common_words: int = 500_000,
    sample_rows: int = 50_000,
) -> DataFrame:
    """Encode each ``text`` in full, returning ``doc_id``, ``ids`` and a ``round_trip`` flag.

    Up to ``common_words`` are selected from about ``sample_rows`` documents; neither setting
    affects the ids. The ids match SentencePiece's, except in runs of over ``MAX_WORD_LENGTH`` bytes
    with no safe boundary, and for U+2581, which uses byte fallback to avoid decoding as a space.

    Null or empty texts have no ids. Duplicate rows and rows with a null ``doc_id`` are preserved,
    other columns are ignored, and empty input returns an empty result.
    """
    spark = documents.sparkSession
    splitter = _Splitter.of(vocabulary)
    pieces = stage(spark.createDataFrame(vocabulary.table()))
    doc_key = xxhash64("doc_id", "text").alias("owner")
    texts = documents.select("doc_id", doc_key, text_or_empty().alias("text"))
    n_rows = texts.count()

    sample = texts.select("text").sample(min(sample_rows / max(n_rows, 1), 1.0), seed=0)
    n_partitions = (
        min(n_rows, sample_rows) // _DOCUMENTS_PER_TASK
        + spark.sparkContext.defaultParallelism
    )
    words = _common_words(sample, splitter, common_words).repartition(
        n_partitions, "word"
    )
    segmented = segment(words, pieces, vocabulary).toArrow().combine_chunks()
    common_lookup = spark.sparkContext.broadcast(segmented)

    postings = (
        _rare_words(texts, splitter, common_lookup)
        .withColumn("shard", pmod("owner", lit(n_rows // _DOCUMENTS_PER_SHARD + 1)))
        .repartition(n_rows // _DOCUMENTS_PER_TASK + 1, "word", "shard")
        .groupBy("word", "shard")
        .agg(collect_set("owner").alias("owners"))
    )
    rare_ids = segment(postings, pieces, vocabulary).select(
        "ids", explode("owners").alias("owner")
    )
    rare_ids_by_doc = rare_ids.groupBy("owner").agg(collect_list("ids").alias("rare"))
    compressed = texts.select(
        "doc_id",
        "owner",
        octet_length("text").alias("n_bytes"),
        arrow_udf(_compress, "binary")("text").alias("packed"),
    )
    joined = compressed.join(rare_ids_by_doc, "owner", "left")
    return _encode_packed_texts(joined, splitter, common_lookup, vocabulary.spellings())


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text and strip the leading space. A null list decodes to null.

    Null, control and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes = vocabulary.spellings()

    @arrow_udf("string")
    def decode_lists(id_lists: pa.Array) -> pa.Array:
        texts = list(_decode(id_lists, token_bytes))
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))

    return decode_lists(ids)
