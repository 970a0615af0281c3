"""Test the PartEnum signature guarantee and check the Jaccard join against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    assert_matches_reference_sql,
    documents,
    prose,
)
from vacantia.llm import jaccard_join, queries
from vacantia.llm.partenum import PartEnum
from vacantia.llm.tiles import find_tile_links


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.choices(WORDS, k=rng.randrange(2))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Generate tight and loose near-duplicate clusters plus boundary cases.

    Includes a transitive chain, texts sharing one passage, very short texts and edge-case strings.
    """
    rng = random.Random(2)
    base_texts = [prose(rng, size) for size in (1, 4, 12, 30, 60, 150, 400)]
    variants = [
        apply_random_edits(rng, text, rng.randrange(5))
        for text in base_texts
        for _ in range(25)
    ]
    words = prose(rng, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 4)]
    shared_prefix_texts = [
        f"{base_texts[4]} {prose(rng, size)}" for size in range(1, 40)
    ]
    long_text = prose(rng, 30_000)
    corpus = [*variants, *chain, *shared_prefix_texts, *EDGE_CASE_TEXTS * 2, long_text]
    corpus += [
        apply_random_edits(rng, long_text, 99),
        base_texts[3].upper(),
        "ONE",
        "ÄÖ ÄÖ İ K 🔧🔧 \x00 é",
    ]
    rng.shuffle(corpus)
    return corpus


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.sampled_from([50, 80, 90, 100]),
    st.sampled_from([(1, 0), (3, 1), (4, 2)]),
    st.randoms(),
)
def test_signature_overlap_exceeds_spare_count_at_threshold(
    n_shared, percent, partitioning, rng
):
    scheme = PartEnum(1, percent, *partitioning)
    n_differing = n_shared * (100 - percent) // percent
    n_left_only = rng.randint(0, n_differing)
    elements = np.random.default_rng(n_shared).integers(
        0, 2**64, n_shared + n_differing, np.uint64
    )
    left, right = (
        {entry.band: entry for entry in scheme.sign(np.sort(subset))}
        for subset in (elements[: n_left_only + n_shared], elements[n_left_only:])
    )
    assert any(
        len(np.intersect1d(left[band].signatures, right[band].signatures))
        > max(left[band].spare, right[band].spare)
        for band in left.keys() & right.keys()
    )


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.jaccard_components_query(spark, data_dir)
    assert_matches_reference_sql(result_df, "jaccard_components", data_dir)


@pytest.mark.parametrize("width, percent, block", [(3, 90, 1024), (5, 80, 4)])
def test_components_match_brute_force(spark, texts, width, percent, block):
    components_df = jaccard_join.find_components(
        documents(spark, texts), PartEnum(width, percent), block
    )
    assert_same_rows(
        collect_tuples(components_df, "doc_id", "n_shingles", "component_id"),
        brute_force.jaccard_components(list(enumerate(texts)), width, percent),
    )


def test_similar_pairs_of_distinct_texts_are_returned_once(spark, texts):
    links_df, members_df = jaccard_join.similar_pairs(
        documents(spark, texts), sets_per_block=6
    )
    text_ids = dict(collect_tuples(members_df))
    pairs = brute_force.find_similar_pairs(
        [brute_force.shingle_set(text, 5) for text in texts], 80
    )
    expected = {
        tuple(sorted((text_ids[a], text_ids[b])))
        for a, b in pairs
        if texts[a] != texts[b]
    }
    assert sorted(collect_tuples(links_df)) == sorted(expected)


def test_link_counts_match_brute_force(spark, texts):
    pairs = brute_force.find_similar_pairs(
        [brute_force.shingle_set(text, 5) for text in texts], 80
    )
    expected = Counter(node for pair in pairs for node in pair)
    doc_ids = [i % 100 or None for i in range(len(texts))]
    docs_df = make_df(
        spark, "doc_id bigint, text string, copies string", list(zip(doc_ids, texts))
    )
    assert_same_rows(
        collect_tuples(jaccard_join.count_links(docs_df, sets_per_block=6)),
        [(doc_id, expected[i]) for i, doc_id in enumerate(doc_ids)],
    )


def test_empty_input_returns_no_link_counts(spark):
    assert jaccard_join.count_links(documents(spark, [])).collect() == []


def test_large_near_duplicate_cluster_needs_few_tiles(spark, rng, monkeypatch):
    base_text, captured_dfs = prose(rng, 300), []
    original_visits = jaccard_join._visits

    def spy_visits(*args):
        captured_dfs.append(original_visits(*args))
        return captured_dfs[0]

    monkeypatch.setattr(jaccard_join, "_visits", spy_visits)
    variants = [apply_random_edits(rng, base_text, 1) for _ in range(1500)] + [
        base_text
    ] * 1500
    components_df = jaccard_join.find_components(
        documents(spark, variants), sets_per_block=16
    )
    assert set(collect_tuples(components_df, "component_id", "component_size")) == {
        (0, 3000)
    }
    assert captured_dfs[0].count() < 100


def test_templated_texts_with_unique_words_avoid_all_pairs_comparison(
    spark, rng, monkeypatch
):
    template = prose(rng, 150).split()
    captured_dfs = []
    original_visits = jaccard_join._visits

    def spy_visits(*args):
        captured_dfs.append(original_visits(*args))
        return captured_dfs[0]

    def fill_template(doc_id, n_fields):
        positions = rng.sample(range(len(template)), n_fields)
        return " ".join(
            f"entry{doc_id}" if i in positions else word
            for i, word in enumerate(template)
        )

    monkeypatch.setattr(jaccard_join, "_visits", spy_visits)
    variants = [fill_template(doc_id, doc_id % 9) for doc_id in range(900)]
    # These are dissimilar to the template but still form pairs, via shared values or truncation.
    variants += [f"{text} signed" for text in variants[8:45:9]]
    variants += [
        " ".join(template[:110]),
        " ".join(template[:110] + [f"note{i}" for i in range(24)]),
    ]
    components_df = jaccard_join.find_components(
        documents(spark, variants), sets_per_block=16
    )
    assert_same_rows(
        collect_tuples(components_df, "doc_id", "n_shingles", "component_id"),
        brute_force.jaccard_components(list(enumerate(variants)), 5, 80),
    )
    assert captured_dfs[0].count() < 4 * len(variants)


def test_tile_links_are_independent_of_row_order():
    rows = [
        {"node": n, "block": 0, "low": 0, "high": 0, "shingles": [1, 2]}
        for n in (5, 3, 8)
    ]
    for ordered_rows in (rows, rows[::-1]):
        links = find_tile_links(
            pa.Table.from_pylist(ordered_rows), PartEnum(), every_link=False
        )
        assert links.to_pydict() == {"node": [5, 8], "other": [3, 3]}


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark, rng):
    text_a, text_b, text_c, text_d = (prose(rng, 200) for _ in range(4))
    expected = [
        (2, text_a),
        (2, text_b),
        (None, text_c),
        (9, text_d),
        (5, None),
        (5, None),
        (6, " "),
    ]
    duplicates = [
        (2, text_a),
        (3, text_a + " more"),
        (None, text_a),
        (None, text_c),
        (None, text_d + " more"),
    ]
    schema = "doc_id bigint, text string, node string, document bigint"
    docs_df = make_df(
        spark, schema, [(*row, "mine", None) for row in duplicates + expected]
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_tuples(deduplicated_df), [(*row, "mine", None) for row in expected]
    )


def test_rejects_invalid_partenum_parameters():
    with pytest.raises(ValueError):
        PartEnum(parts=2, omitted=2)
