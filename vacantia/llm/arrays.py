"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_utf8(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over texts as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def slice_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes``, measured by a text or size column."""
    for batch in batches:
        values = batch[column]
        lengths = (
            values if pa.types.is_integer(values.type) else pc.binary_length(values)
        )
        slice_ids = np.cumsum(lengths.fill_null(0).to_numpy()) // target_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lookup_words(words: pa.DictionaryArray, lookup_table: pa.Table) -> pa.Table:
    """Filter a large lookup table to the rows whose ``word`` is in a small set of words."""
    return lookup_table.filter(pc.is_in(lookup_table["word"], words.dictionary))


def concat_word_ids(
    words: pa.DictionaryArray, text_offsets: pa.Array, lookup_table: pa.Table
) -> pa.ListArray:
    """Look up ``ids`` by ``word`` and concatenate them per text, delimited by ``text_offsets``."""
    entries = lookup_table["ids"].take(
        pc.index_in(words.dictionary, lookup_table["word"])
    )
    ids_by_word = entries.combine_chunks().take(words.indices)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(text_offsets), ids_by_word.values
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
