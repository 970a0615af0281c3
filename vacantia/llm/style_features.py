"""Writing style features for a linear model. None depends on a vocabulary."""

import operator
import string

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from vacantia.llm.arrays import iter_utf8

# A text's shape maps each byte to its character class. Non-ASCII bytes count as lowercase letters.
_CHAR_CLASSES = {
    "a": string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    "A": string.ascii_uppercase,
    "0": string.digits,
    " ": string.whitespace,
    ".": ".,;:?'\"()-",
}
_BYTE_TO_CLASS = bytes(
    ord(
        next(
            (name for name, members in _CHAR_CLASSES.items() if chr(byte) in members),
            "#",
        )
    )
    for byte in range(256)
)
_PER_BYTE_PATTERNS = (b"A", b"0", b".", b"#", b" ")
_PER_WORD_PATTERNS = (b"a a", b"a. ", b" Aa", b"AA ", b"# ", b" #", b" 0", b"##", b"..")

N_FEATURES = len(_PER_BYTE_PATTERNS) + len(_PER_WORD_PATTERNS) + 4

# Smoothing added to every denominator, so that very short texts provide only weak evidence.
_PADDING_WORDS = 5


def _extract_features(text: bytes) -> list[float]:
    shape = text.translate(_BYTE_TO_CLASS)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words = len(words) + _PADDING_WORDS
    n_bytes = len(text) + 6 * _PADDING_WORDS
    n_duplicate_trigrams = max(len(words) - 2, 0) - len(
        set(zip(words, words[1:], words[2:]))
    )
    return [
        1.0,
        *(shape.count(pattern) / n_bytes for pattern in _PER_BYTE_PATTERNS),
        *(min(shape.count(pattern) / n_words, 1.0) for pattern in _PER_WORD_PATTERNS),
        sum(map(operator.eq, words, words[1:])) / n_words,
        n_duplicate_trigrams / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
    ]


def style_features(text: Column | str) -> Column:
    """Return a bias term of 1, then character class, word shape and repetition ratios in [0, 1].

    Features are computed over the full text. All ratios are 0 for null or empty text.
    """

    @arrow_udf("array<float>")
    def extract_batch_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_features, iter_utf8(texts)), pa.list_(pa.float32())
        )

    return extract_batch_features(text)
