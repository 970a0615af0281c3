"""Brute-force reference implementations used to validate the corpus operators."""

import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rule_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def base_licenses(text):
    """Return (n_words, n_base, first_word, last_word, base_labels)."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def shingle_set(text, width):
    words = split_words((text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def find_similar_pairs(sets, percent):
    """Return all index pairs, lower index first, with Jaccard similarity >= ``percent`` / 100."""
    inverted_index, pairs = defaultdict(list), []
    for i, elements in enumerate(sets):
        overlaps = Counter(j for element in elements for j in inverted_index[element])
        pairs += [
            (j, i)
            for j, overlap in overlaps.items()
            if 100 * overlap >= percent * (len(elements) + len(sets[j]) - overlap)
        ]
        for element in elements:
            inverted_index[element].append(i)
    return pairs


def jaccard_components(rows, width, percent):
    """Return (doc_id, n_shingles, component_id) for each (doc_id, text) row."""
    sets = [shingle_set(text, width) for _, text in rows]
    labels = [doc_id for doc_id, _ in rows]
    pairs = find_similar_pairs(sets, percent)
    while any(labels[a] != labels[b] for a, b in pairs):
        for a, b in pairs:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [
        (row[0], len(shingles), label)
        for row, shingles, label in zip(rows, sets, labels)
    ]


def token_pieces(rows, tokenizer, capacity):
    """Tokenize and chunk (doc_id, text) rows into (doc_id, piece, start, length, ids_crc32)."""
    chunks = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            chunks.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    return chunks


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by best-fit decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        candidates = [space for space in free_space if space >= length]
        if candidates:
            free_space.remove(min(candidates))
        free_space.append(min(candidates, default=capacity) - length)
    return len(free_space)


def find_nearest_neighbours(vectors, query_ids, k):
    """Return each query's top-k ids ranked by inner product. ``vectors`` maps id to vector."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours = {}
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], float)).sum(axis=1)
        ranked_ids = ids[np.lexsort((ids, -scores))]
        neighbours[query_id] = ranked_ids[ranked_ids != query_id][:k].tolist()
    return neighbours


def maximal_segments(scores, offset=0):
    """Return (start, end, score) for each maximal-scoring segment.

    Select the highest-scoring segment, preferring the shortest on ties, then recurse on each side.
    """
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    return [
        *maximal_segments(scores[:start], offset),
        (offset + start, offset + end, sum(scores[start:end])),
        *maximal_segments(scores[end:], offset + end),
    ]
