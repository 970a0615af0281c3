"""Test token pieces against the reference tokenizer and sequence packing against known bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32, lit
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, stored
from vacantia.llm import packing, queries
from vacantia.llm.packing_plan import optimal_configurations, plan_packing
from vacantia.llm.token_pieces import tokenize_into_pieces

PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


def count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity; return the count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_query_packs_all_pieces_near_lower_bound(spark, data_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    rows = stored(data_dir, "documents", "doc_id", "text")
    expected = brute_force.token_pieces(rows, tokenizer, 4096)
    packed_df = queries.packed_pieces_query(spark, data_dir)
    assert_same_rows(collect_tuples(packed_df, *PIECE_COLUMNS, "ids_crc32"), expected)
    assert count_sequences(packed_df, 4096) <= 1.01 * math.ceil(
        sum(row[3] for row in expected) / 4096
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_pieces_match_reference_tokenizer(spark, rng, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 7,
        "a " * 8,
        "ΑΣ ́x it's",
        "y" * 5000,
        prose(rng, 9000),
    ]
    rows = [(index % 5 or None, text) for index, text in enumerate(texts)] * 2
    df = make_df(spark, "doc_id bigint, text string", rows).withColumn("ids", lit(1))
    path = queries.tokenizer_file(name)
    assert_same_rows(
        collect_tuples(
            tokenize_into_pieces(df, path, 8, 1), *PIECE_COLUMNS, crc32("ids")
        ),
        brute_force.token_pieces(rows, Tokenizer.from_file(path), 8),
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**10), max_size=20
    ),
    st.sampled_from([0, 0.1, 1 / 3, 1]),
    st.integers(1, 12),
)
def test_plan_assigns_each_piece_exactly_once(counts, large_share, n_groups):
    assigned_counts = Counter()
    for run in plan_packing(counts, 60, large_share, n_groups):
        assert (
            run.count > 0
            and 0 <= run.free == 60 - sum(a * b for a, b in run.contents) < 60
        )
        for length, copies in run.contents:
            assigned_counts[length] += run.count * copies
    assert assigned_counts == counts


def test_configurations_reach_known_optimum():
    sizes = np.array([45, 36, 31, 14])
    demands = np.array([97.0, 610, 395, 211])
    configurations, usage_counts = optimal_configurations(sizes, demands, 100)
    assert usage_counts.sum() == pytest.approx(452.25) and (usage_counts >= 0).all()
    assert (
        configurations @ usage_counts == pytest.approx(demands)
        and (sizes @ configurations <= 100).all()
    )


def test_configurations_outperform_best_fit_on_its_worst_case(spark):
    lengths = [51] * 60 + [27] * 60 + [26] * 60 + [22] * 60 + [24] * 60
    df = make_df(spark, "length bigint", [(length,) for length in lengths])
    assert count_sequences(packing.pack(df, 100, 0.2, n_groups=10), 100) == 90
    assert brute_force.best_fit_decreasing(lengths, 100) > 90


def test_duplicate_rows_get_distinct_positions_and_preserve_columns(spark):
    rows = [(3, None, "old", "mine")] * 1000 + [(10, 1, None, None)]
    df = make_df(spark, "length bigint, piece bigint, offset string, row string", rows)
    packed_df = packing.pack(df.repartition(5), 10)
    assert count_sequences(packed_df, 10) == 335
    assert_same_rows(
        collect_tuples(packed_df, "length", "piece", "row"),
        [(a, b, d) for a, b, _, d in rows],
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack(make_df(spark, "length bigint", [(length,), (4,)]), 10)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark, rng):
    df = documents(spark, [prose(rng, rng.randrange(40)) for _ in range(40)])
    pieces_df = tokenize_into_pieces(
        df, queries.tokenizer_file("word_bpe_49k.json"), 64, 1
    )
    packed_df = packing.pack(pieces_df, 64)
    sequences = {row.sequence_id: row for row in packing.assemble(packed_df).collect()}
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
