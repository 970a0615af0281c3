"""Test distributed operators against brute force, with thresholds low enough to cover every code path."""

import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, split

from tests.helpers import assert_same_rows, make_df, collect_tuples
from vacantia.functions.pay import round_mean
from vacantia.operators import quantiles
from vacantia.operators.cooccurrence import find_frequent_pairs
from vacantia.operators.graphs import connected_components, page_rank
from vacantia.operators.ordered import Ordering
from vacantia.operators.phrase_search import find_phrases
from vacantia.operators.ranking import rank_rows
from vacantia.operators.set_similarity import (
    match_across_groups,
    assign_minhash_buckets,
)
from vacantia.operators.spelling import find_spelling_corrections
from vacantia.plans.versions import posting_history
from vacantia.sources.tables import read_table


@pytest.fixture
def rng():
    return random.Random(7)


def test_blocked_ordering_matches_plain_windows(spark, rng):
    steps = rng.sample(range(1000), 200)
    rows = [
        (rng.choice(["a", "b", None]), step, rng.choice([1, 5, None])) for step in steps
    ]
    df = make_df(spark, "key string, step bigint, value bigint", rows)
    plain = Ordering(["key"], ["step"])
    blocked = Ordering(["key"], ["step"], expr("step div 30"))
    for compute in (
        lambda ordering: ordering.running_totals(df, value=col("value"), rows=lit(1)),
        lambda ordering: ordering.previous(df, col("value")),
    ):
        assert_same_rows(
            collect_tuples(compute(blocked)), collect_tuples(compute(plain))
        )


@pytest.mark.parametrize("limit", [None, 15])
def test_mean_rounded_to_zero_ranks_last(spark, limit):
    means = [
        ("huge", 1e300),
        ("high", 90_000.0),
        ("low", 50_000.0),
        ("nil", 1e-7),
        ("tiny", 2e-7),
    ]
    df = make_df(spark, "agency string, avg_salary double", means[::-1])
    actual = collect_tuples(
        rank_rows(df, round_mean(), "agency", limit), "rank", "agency"
    )
    assert actual == [(rank, agency) for rank, (agency, _) in enumerate(means, 1)]


def test_splitting_hot_keys_preserves_posting_history(spark, awkward_dir):
    changes = read_table(spark, awkward_dir, "posting_changes")
    split_history = posting_history(changes, rows_per_task=4)
    assert_same_rows(
        collect_tuples(split_history), collect_tuples(posting_history(changes))
    )


@pytest.mark.parametrize("index_size", [1, 7, 1000])
def test_quantile_index_is_exact_for_any_index_size(spark, rng, index_size):
    values = np.sort([rng.choice([5.0, rng.lognormvariate(3, 4)]) for _ in range(200)])
    df = make_df(spark, "pay double", [(value,) for value in values])
    index = quantiles.QuantileIndex(df, "pay", index_size)
    probes = np.array([0, 5.0, 5.0001, *values[::9], values[-1], 1e300])
    assert index.rows_below(probes).tolist() == values.searchsorted(probes).tolist()
    ranks = np.array([1, 2, 57, 100, 199, 200])
    assert index.at(ranks).tolist() == values[ranks - 1].tolist()


def test_connected_components_handles_long_shuffled_chains_and_stars(spark, rng):
    nodes = [f"n{number}" for number in rng.sample(range(1000), 500)]
    chain_nodes = nodes[:300]
    star_nodes = nodes[300:400]
    random_nodes = nodes[400:]
    edges = [
        *itertools.pairwise(chain_nodes),
        *((max(star_nodes), node) for node in star_nodes),
    ]
    edges += [tuple(rng.choices(random_nodes, k=2)) for _ in range(70)]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    edges_df = make_df(spark, "a string, b string", edges)
    assert_same_rows(collect_tuples(connected_components(edges_df)), expected)


@pytest.mark.parametrize("arcs_per_task", [5, 100])
def test_page_rank_matches_power_iteration(spark, rng, arcs_per_task):
    pairs = {(0, node) for node in range(1, 12)} | {(3, 4), (4, 5), (12, 13)}
    edges = [(a, b, rng.randint(1, 9)) for a, b in sorted(pairs)]
    weights = np.zeros((14, 14))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(14, 1 / 14)
    for _ in range(9):
        scores = 0.15 / 14 + 0.85 * weights @ (scores / weights.sum(axis=0))
    expected = zip(range(14), (weights > 0).sum(axis=0).tolist(), scores.tolist())
    edges_df = make_df(spark, "a bigint, b bigint, weight bigint", edges)
    assert_same_rows(
        collect_tuples(page_rank(edges_df, 9, arcs_per_task=arcs_per_task)), expected
    )


@pytest.mark.parametrize("sizes", [[1, 2, 3, 12], [2, 3, 4, 5] * 3 + [9]])
@pytest.mark.parametrize("block_size, long_basket", [(3, 5), (3, 99), (64, 99)])
def test_frequent_pairs_are_exact_regardless_of_basket_splitting(
    spark, rng, sizes, block_size, long_basket
):
    baskets = Counter(
        tuple(sorted(rng.sample("abcdefghijklmnop", size)))
        for size in (sizes * 10)[:100]
    )
    item_counts, pair_counts = Counter(), Counter()
    for basket in baskets.elements():
        item_counts.update(basket)
        pair_counts.update(itertools.combinations(basket, 2))
    rows = [(",".join(basket), weight) for basket, weight in baskets.items()]
    df = make_df(spark, "items string, weight bigint", rows)
    df = df.withColumn("items", split("items", ","))
    result_df = find_frequent_pairs(df, 6, (), block_size, long_basket)
    assert_same_rows(
        collect_tuples(result_df, "a.item", "a.weight", "b.item", "b.weight", "weight"),
        [
            (a, item_counts[a], b, item_counts[b], count)
            for (a, b), count in pair_counts.items()
            if count >= 6
        ],
    )


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletion_positions = range(len(longer)) if len(longer) - len(shorter) == 1 else ()
    return any(longer[:i] + longer[i + 1 :] == shorter for i in deletion_positions)


def test_spelling_correction_selects_most_frequent_neighbour(spark, rng):
    long_text = "".join(rng.choices("abc", k=3000))
    texts = {"".join(rng.choices("ab🔧", k=rng.randint(1, 5))) for _ in range(150)}
    counts = {text: rng.randint(1, 4) for text in sorted(texts)}
    counts |= {long_text: 2, long_text[:-1]: 1}
    expected = []
    for text, count in counts.items():
        neighbours = (other for other in counts if is_one_edit_apart(text, other))
        candidates = [
            (-counts[other], other) for other in neighbours if counts[other] > count
        ]
        if candidates:
            expected.append((text, min(candidates)[1], count, -min(candidates)[0]))
    df = make_df(spark, "text string, count bigint", list(counts.items()))
    assert_same_rows(collect_tuples(find_spelling_corrections(df)), expected)


def test_spelling_correction_handles_very_long_repetitive_text(spark):
    df = make_df(
        spark, "text string, count bigint", [("a" * 100_000, 1), ("a" * 100_001, 2)]
    )
    assert collect_tuples(
        find_spelling_corrections(df), F.length("neighbour"), "count"
    ) == [(100_001, 1)]


@pytest.mark.parametrize("max_broadcast", [10, 1000])
def test_phrases_match_only_at_word_boundaries(spark, rng, max_broadcast):
    def make_random_text(length):
        return "".join(rng.choices("aab1 .\né🔧?", k=length))

    phrases = sorted(
        {make_random_text(rng.randint(2, 5)).strip(" ") for _ in range(400)}
    )
    phrases = [phrase for phrase in phrases if len(phrase) >= 2]
    texts = [
        *(make_random_text(rng.randrange(40)) for _ in range(60)),
        "b" * 50_000 + " " + phrases[0],
    ]
    expected = {
        (text_id, phrase)
        for (text_id, text), phrase in itertools.product(enumerate(texts), phrases)
        if phrase in text
        and re.search(f"(?<![a-z0-9]){re.escape(phrase)}(?![a-z0-9])", text)
    }
    result_df = find_phrases(
        make_df(spark, "number bigint, text string", [*enumerate(texts), (99, None)]),
        make_df(spark, "phrase string", [(phrase,) for phrase in phrases]),
        max_broadcast,
    )
    assert set(collect_tuples(result_df, "number", "phrase")) == expected


@pytest.mark.parametrize("short", [3, 7, 12])
def test_similarity_join_returns_exactly_the_keys_with_a_match(spark, rng, short):
    templates = [
        rng.sample(range(60), rng.choice([3, 4, 5, 8, 12, 20])) for _ in range(45)
    ]
    sets = {}
    for number in range(160):
        sampled = {element for element in rng.choice(templates) if rng.random() < 0.85}
        noise = set(rng.sample(range(60), rng.randrange(3)))
        sets[str(number % 120), rng.choice("AAAB")] = sampled | noise
    sets = {key: elements for key, elements in sets.items() if elements}
    matches = {
        (left, right): len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in itertools.permutations(sets, 2)
        if left[1] != right[1] and min(len(sets[left]), len(sets[right])) >= 4
    }
    matches = {
        pair: similarity for pair, similarity in matches.items() if similarity >= 0.6
    }
    rows = [(*key, element) for key, elements in sets.items() for element in elements]
    elements_df = make_df(spark, "id string, team string, element bigint", rows * 2)
    actual = collect_tuples(
        match_across_groups(
            elements_df, ["id", "team"], "team", Fraction(3, 5), 4, short
        )
    )
    assert sorted(row[:2] for row in actual) == sorted({left for left, _ in matches})
    assert 20 < len(actual) < len(sets) - 20
    assert all(
        matches[(*key,), (*match,)] == similarity for *key, match, similarity in actual
    )


def test_large_sets_match_at_similarity_threshold(spark, rng):
    rows = []
    for pair_id in range(200):
        elements = rng.sample(range(150), 20)
        rows += [(str(pair_id), "A", element) for element in elements[:16]]
        rows += [(str(pair_id), "B", element) for element in elements[4:]]
    elements_df = make_df(spark, "id string, team string, element bigint", rows)
    actual = collect_tuples(
        match_across_groups(elements_df, ["id", "team"], "team", Fraction(3, 5), 4)
    )
    assert len(actual) >= 0.95 * 400
    assert all(
        match.id == pair_id and similarity == 0.6
        for pair_id, _, match, similarity in actual
    )


def test_unrelated_large_sets_yield_fewer_candidate_pairs_than_sets(spark, rng):
    rows = [
        (n, 14, "A", element)
        for n in range(2000)
        for element in rng.sample(range(150), 14)
    ]
    elements_df = make_df(
        spark, "set bigint, size bigint, group string, element bigint", rows
    )
    bucket_sizes = (
        assign_minhash_buckets(elements_df, Fraction(3, 5)).groupBy("bucket").count()
    )
    assert bucket_sizes.selectExpr("sum(count * (count - 1))").first()[0] < 2000
