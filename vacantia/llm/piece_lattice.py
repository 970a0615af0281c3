"""Segment words into pieces using a lattice built with joins.

Each word's substrings, up to the maximum piece length, are joined with the piece table to produce
the lattice edges. The edges are grouped by word, and the higher-order ``aggregate`` function runs
the Viterbi algorithm over them.

For a unigram model, the best path has the highest total score. For a BPE model, the path to a
position ends in the longest piece that the merges produce there, determined by one range check
from the piece table. Only those edges are accepted, which leaves one path to each position, so the
ids match SentencePiece's for both model types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    encode,
    explode,
    from_json,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from vacantia.llm.piece_table import Vocabulary

# Unknown characters score this far below the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0


def _build_edges(
    words: DataFrame, pieces: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return one edge per piece occurrence in a word, plus one per out-of-vocabulary character."""
    max_length = max(map(len, vocabulary.pieces))
    start, end = col("start"), col("end")
    substrings = (
        words.withColumn("end", explode(sequence(lit(1), length("word"))))
        .withColumn(
            "start", explode(sequence(greatest(end - max_length, lit(0)), end - 1))
        )
        .withColumn("piece", substring("word", start + 1, end - start))
    )
    if vocabulary.merges:
        sort_index = coalesce("place", lit(-1)).alias("place")
        fields = [sort_index, (start + col("seam")).alias("seam"), "low", "high"]
    else:
        min_score = min(score for _, score in vocabulary.pieces.values())
        fields = [coalesce("score", lit(min_score - _UNKNOWN_PENALTY)).alias("score")]
    joined = substrings.join(broadcast(pieces), "piece", "left")
    valid_edges = joined.filter("id IS NOT NULL OR end = start + 1")
    return valid_edges.select(
        *words.columns, struct("end", "start", "id", *fields).alias("edge")
    )


def _best_paths(edges: Column, is_bpe: bool) -> Column:
    """Return the last edge of the best path to each position from 1; ``score`` is cumulative.

    Edges must be sorted by end position, longest first. Each may update the path to its end.
    """

    def relax_bpe(paths: Column, edge: Column) -> Column:
        can_merge = edge.seam.isNull() | paths[edge.seam].place.between(
            edge.low, edge.high
        )
        is_accepted = (size(paths) == edge.end) & can_merge
        return when(is_accepted, concat(paths, array(edge))).otherwise(paths)

    def relax_unigram(paths: Column, edge: Column) -> Column:
        total = (
            when(edge.start > 0, paths[edge.start].score).otherwise(0.0) + edge.score
        )
        is_better = (size(paths) == edge.end) | (total > get(paths, edge.end).score)
        extended = concat(
            F.slice(paths, 1, edge.end), array(edge.withField("score", total))
        )
        return when(is_better, extended).otherwise(paths)

    return aggregate(
        edges, F.slice(edges, 1, 1), relax_bpe if is_bpe else relax_unigram
    )


def _backtrack(paths: Column, word: Column, vocabulary: Vocabulary) -> Column:
    """Return the token ids on the word's best path, with byte fallback for unknown characters."""

    def get_edge_ids(edge: Column) -> Column:
        character = encode(substring(word, edge.end, 1), "UTF-8")
        octets = regexp_extract_all(F.hex(character), lit(".."), 0)
        byte_ids = from_json(lit(str(list(vocabulary.byte_ids))), "array<int>")
        fallback = transform(
            octets, lambda octet: byte_ids[conv(octet, 16, 10).cast("int")]
        )
        return when(edge.id.isNull(), fallback).otherwise(array(edge.id))

    def make_state(position: Column, ids: Column) -> Column:
        return struct(position.alias("position"), ids.alias("ids"))

    def step_back(state: Column, edge: Column) -> Column:
        next_state = make_state(edge.start, concat(get_edge_ids(edge), state.ids))
        return when(edge.end == state.position, next_state).otherwise(state)

    initial_state = make_state(length(word), array().cast("array<int>"))
    return aggregate(reverse(paths), initial_state, step_back, lambda state: state.ids)


def segment(words: DataFrame, pieces: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids`` to distinct rows with a non-empty ``word``. ``pieces`` is the vocabulary table.

    If the input is already partitioned by a subset of its columns, the edges are not shuffled.
    """
    word = col("word")
    by_word = _build_edges(words, pieces, vocabulary).groupBy(*words.columns)
    lattices = by_word.agg(sort_array(collect_list("edge")).alias("edges"))
    paths = _best_paths(col("edges"), vocabulary.merges)
    return lattices.select(
        *words.columns, _backtrack(paths, word, vocabulary).alias("ids")
    )
