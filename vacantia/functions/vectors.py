"""Sparse text feature vectors for Spark ML models."""

import itertools
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, sequence, size, unwrap_udt

from vacantia.functions.skills import SEPARATORS

_SPARSE = 0


def hashed_word_counts(
    text: Column | str, n_features: int, pairs: bool = False, opening: int = 1
) -> Column:
    """Count the lowercased words of a text using feature hashing, which needs no vocabulary.

    ``pairs`` hashes each word with its predecessor as a bigram. The first word has weight
    ``opening``, decreasing by one per word to a minimum of 1. Null text returns the zero vector.

    This works on Arrow batches and hashes each distinct word once per batch, which is over twice
    as fast as Spark's tokenizer and ``HashingTF``, which convert every word twice.
    """

    @arrow_udf(VectorUDT())
    def count_words(texts: pa.Array) -> pa.Array:
        tokens = pc.ascii_split_whitespace(
            pc.replace_substring_regex(texts, SEPARATORS, " ")
        )
        encoded_tokens = pc.dictionary_encode(pc.list_flatten(tokens))
        words = pc.utf8_lower(
            pc.utf8_trim(encoded_tokens.dictionary, string.punctuation + "\xa0")
        )
        hashes = np.array(
            [zlib.crc32(word.encode()) for word in words.to_pylist()], np.int64
        )

        terms = hashes[encoded_tokens.indices.to_numpy()]
        row_ids = pc.list_parent_indices(tokens).to_numpy()[terms != 0]
        terms = terms[terms != 0]
        positions = (
            np.arange(len(row_ids))
            - row_ids.searchsorted(np.arange(len(texts)))[row_ids]
        )
        if pairs:
            terms = terms + np.where(positions > 0, np.roll(terms, 1) >> 8, 0)
        weights = np.maximum(opening - positions, 1)
        repeated_indices = np.repeat(row_ids * n_features + terms % n_features, weights)
        flat_indices, counts = np.unique(repeated_indices, return_counts=True)

        offsets = flat_indices.searchsorted(
            np.arange(len(texts) + 1) * n_features
        ).astype(np.int32)
        vector_fields = {
            "type": np.full(len(texts), _SPARSE, np.int8),
            "size": np.full(len(texts), n_features, np.int32),
            "indices": pa.ListArray.from_arrays(
                offsets, (flat_indices % n_features).astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(offsets, counts.astype(np.float64)),
        }
        return pa.record_batch(vector_fields).to_struct_array()

    return count_words(coalesce(text, lit("")))


def predict_class(
    vector: Column | str, weights: Broadcast, intercepts: np.ndarray
) -> Column:
    """Return a linear model's highest ``score`` and the first ``class_no`` with that score.

    ``weights`` has one row per term and one column per class, so scoring a vector reads only one
    contiguous row for each of its terms. Spark's models store one row per class, and the resulting
    scattered memory access is several times slower once there are hundreds of classes.
    """

    @arrow_udf("struct<score: double, class_no: int>")
    def score_classes(indices: pa.Array, values: pa.Array) -> pa.Array:
        term_weights = weights.value
        terms = indices.flatten().to_numpy()
        counts = values.flatten().to_numpy()
        end_offsets = np.cumsum(values.value_lengths().to_numpy()).tolist()
        max_scores = np.empty(len(values))
        class_indices = np.empty(len(values), np.int32)
        for row, (start, end) in enumerate(itertools.pairwise([0, *end_offsets])):
            # Unlike a BLAS product, einsum rounds identically for all classes, preserving ties.
            scores = (
                np.einsum("t,tc", counts[start:end], term_weights[terms[start:end]])
                + intercepts
            )
            class_indices[row] = scores.argmax()
            max_scores[row] = scores[class_indices[row]]
        return pa.record_batch(
            {"score": max_scores, "class_no": class_indices}
        ).to_struct_array()

    vector_fields = unwrap_udt(vector)
    dense_indices = sequence(lit(0), size(vector_fields["values"]) - 1)
    return score_classes(
        coalesce(vector_fields["indices"], dense_indices), vector_fields["values"]
    )
