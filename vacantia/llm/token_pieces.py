"""Tokenise documents and split them into pieces that fit a training sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from vacantia.llm.arrays import slice_by_bytes, lookup_words, offsets, concat_word_ids

# Token ids are stored contiguously with this dtype.
ID_TYPE = np.dtype("<u4")

_BYTES_PER_SLICE = 2**23
_MAX_CACHE_BYTES = 2**26
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  a\tprobe,\n\nof 12 wörds. \r\n"


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    id_lists = (
        tokenizer.encode(text.as_py(), add_special_tokens=False).ids for text in texts
    )
    return pa.array((np.array(ids, ID_TYPE) for ids in id_lists), pa.list_(pa.uint32()))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.RecordBatch:
    ids = [np.empty(0, ID_TYPE)]
    lengths = [np.empty(0, int)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL].to_pylist()
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, ID_TYPE))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
        )
    id_lists = pa.ListArray.from_arrays(
        offsets(np.concatenate(lengths)), np.concatenate(ids)
    )
    return pa.record_batch({"word": words, "ids": id_lists})


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array, cache: list) -> pa.ListArray:
    """Like :func:`_encode_texts`, but encode each word once. The tokenizer must drop whitespace.

    Batches of encoded words are added to the ``cache`` until it is full.
    """
    words_by_text = pc.ascii_split_whitespace(texts)
    words = words_by_text.flatten().dictionary_encode()
    cached = pa.Table.from_batches(
        cache or [_encode_words(tokenizer, words.dictionary[:0])]
    )
    hits = lookup_words(words, cached)
    misses = words.dictionary.filter(
        pc.invert(pc.is_in(words.dictionary, hits["word"]))
    )
    new_entries = _encode_words(tokenizer, misses)
    if cached.nbytes < _MAX_CACHE_BYTES:
        cache.append(new_entries)
    lookup_table = pa.Table.from_batches([*hits.to_batches(), new_entries])
    return concat_word_ids(words, words_by_text.offsets, lookup_table)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    Each document is tokenised in full and ends with ``eos_id``, so null or empty text yields one
    token. Only documents longer than ``max_length`` are split. ``ids`` holds little-endian uint32
    values. Duplicate rows and null ids are processed normally, other columns are ignored, and
    empty input yields no rows. The tokenizer file is only needed on the driver.
    """
    if max_length < 1:
        raise ValueError("A sequence must hold at least one token")
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Tokenizer.from_file(tokenizer_file).to_str())
    # Each Python worker reuses its copy of a broadcast value across tasks.
    word_cache = sc.broadcast([])
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(tokenizer_json.value)
        probe = pa.array([_PROBE_TEXT])
        use_word_cache = _encode_by_word(tokenizer, probe, []) == _encode_texts(
            tokenizer, probe
        )
        for batch in slice_by_bytes(batches, "text", _BYTES_PER_SLICE):
            texts = batch["text"].fill_null("")
            if use_word_cache:
                encoded = _encode_by_word(tokenizer, texts, word_cache.value)
            else:
                encoded = _encode_texts(tokenizer, texts)
            buffers = (
                ids.values.to_numpy().astype(ID_TYPE).tobytes() + eos_bytes
                for ids in encoded
            )
            bytes_per_piece = max_length * ID_TYPE.itemsize
            pieces = [
                (row_idx, piece_idx, ids[offset : offset + bytes_per_piece])
                for row_idx, ids in enumerate(buffers)
                for piece_idx, offset in enumerate(range(0, len(ids), bytes_per_piece))
            ]
            row_indices, piece_indices, ids = zip(*pieces)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(row_indices)),
                    "piece": pa.array(piece_indices, pa.int32()),
                    "start": [piece_idx * max_length for piece_idx in piece_indices],
                    "length": [len(piece) // ID_TYPE.itemsize for piece in ids],
                    "ids": pa.array(ids, pa.binary()),
                }
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(tokenize_batches, schema)
