"""Test rule counts against brute force and cutoffs against their false rejection guarantee."""

import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    junk,
    get_executed_plan,
    prose,
    stored,
)
from vacantia.llm import quality_rules, queries
from vacantia.llm.risk_control import LEVELS, Guarantee, binomial_cdf, select_levels

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"
NEVER_REJECTED_LEVEL = LEVELS + 1


def make_holdout_df(spark, rows):
    """Build a holdout DataFrame from (stratum, 1 if good, first rule level, second rule level)."""
    df = make_df(spark, "stratum string, good int, first int, second int", rows)
    return df.selectExpr(
        "stratum", "good = 1 AS good", "array(first, second) AS levels"
    )


def test_query_matches_reference_sql_and_agrees_with_labels(spark, data_dir):
    result_df = queries.quality_rules_query(spark, data_dir)
    assert_matches_reference_sql(result_df, "rule_counts", data_dir)
    predictions = dict(
        collect_tuples(result_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    labels = stored(data_dir, "labels", "doc_id", "quality")
    labelled = [row for row in labels if row[0] in predictions]
    assert sum(
        predictions[doc_id] != label for doc_id, label in labelled
    ) <= 0.01 * len(labelled)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_edge_case_counts_are_exact_and_only_base_rules_apply_without_labels(
    spark, rng
):
    boundary_text = " ".join([*"abcde" * 5, *map(str, range(25))])
    texts = [
        *EDGE_CASE_TEXTS,
        boundary_text,
        f"e {boundary_text}",
        prose(rng, 49),
        junk(rng, 90),
        prose(rng, 40_000) * 2,
    ]
    rows = [(index % 3 or None, text, None) for index, text in enumerate(texts)] * 2
    evaluated_df = quality_rules.evaluate_rules(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        make_df(spark, LABELS_SCHEMA, [(1, None)]),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [(doc_id, *brute_force.rule_counts(text)) for doc_id, text, _ in rows]
    assert_same_rows(
        collect_tuples(evaluated_df, "doc_id", *count_columns, "base_failed", "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_text_counts_uses_no_python_udfs(spark):
    counts_df = spark.range(1).select(
        quality_rules.text_counts(col("id").cast("string"))
    )
    assert "Python" not in get_executed_plan(counts_df)


def test_binomial_tails_are_exact(spark):
    cases = [(0, 0), (0, 1), (0, 59), (3, 200), (200, 200), (80, 2000), (430, 10_000)]
    p = Fraction(1, 20)
    expected = [
        float(sum(math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1)))
        for k, n in cases
    ]
    df = make_df(spark, "k bigint, n bigint", cases)
    actual = collect_tuples(df, binomial_cdf(col("k"), col("n"), 0.05))
    assert [tail for (tail,) in actual] == pytest.approx(expected, rel=1e-9)


def test_level_selection_stops_at_corrected_significance_threshold(spark):
    # For X ~ Binomial(200, 0.05), P(X <= 3) = 0.009 and P(X <= 4) = 0.026: below 0.05, but not 0.025.
    good_rows = [
        ("a", 1, level, NEVER_REJECTED_LEVEL)
        for level in (10, 20, 30, 40, 50, *[NEVER_REJECTED_LEVEL] * 195)
    ]
    rows = (
        good_rows
        + [("a", 0, 45, NEVER_REJECTED_LEVEL)] * 500
        + [("a", 0, NEVER_REJECTED_LEVEL, 5)] * 9
    )
    assert collect_tuples(select_levels(make_holdout_df(spark, rows), Guarantee())) == [
        ("a", 200, 49, [47, 27])
    ]

    small_strata_rows = (
        [("b", 1, NEVER_REJECTED_LEVEL, NEVER_REJECTED_LEVEL)] * 30
        + [(None, 1, NEVER_REJECTED_LEVEL, NEVER_REJECTED_LEVEL)] * 30
        + [("b", 0, 1, 1)]
    )
    levels_df = select_levels(
        make_holdout_df(spark, rows + small_strata_rows), Guarantee()
    )
    assert_same_rows(
        collect_tuples(levels_df), [("a", 200, 39, [0, 22]), (None, 60, 0, [0, 0])]
    )


def test_certified_level_follows_order_statistic_for_each_stratum(spark, rng):
    # For X ~ Binomial(600, 0.05), 14 is the largest loss count k with P(X <= k) <= 0.05 / 40.
    levels = {
        str(n): sorted(rng.randint(1, 640) for _ in range(600)) for n in range(40)
    }
    rows = [
        (stratum, 1, level, NEVER_REJECTED_LEVEL)
        for stratum in levels
        for level in levels[stratum]
    ]
    certified = collect_tuples(
        select_levels(make_holdout_df(spark, rows), Guarantee()), "stratum", "certified"
    )
    assert dict(certified) == {
        stratum: sorted_levels[14] - 1 for stratum, sorted_levels in levels.items()
    }


def test_cutoffs_are_per_stratum_and_conflicting_columns_are_preserved(spark, rng):
    def make_table_text():
        return " | ".join(prose(rng, 60).split())

    good_texts = [
        row
        for _ in range(120)
        for row in ((prose(rng, 60), "prose"), (make_table_text(), "tables"))
    ]
    texts = good_texts + [(make_table_text(), "prose") for _ in range(10)]
    rows = [(n, *text, "mine", n, None) for n, text in enumerate(texts)]
    docs_df = make_df(
        spark, f"{DOCUMENTS_SCHEMA}, kept string, counts bigint, document string", rows
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(good_texts))) for n in range(len(texts))] + [(0, 0)],
    )
    filtered_df = quality_rules.filter_by_rules(docs_df, labels_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(collect_tuples(filtered_df), rows[: len(good_texts)])
    cutoffs = dict(
        collect_tuples(
            quality_rules.compute_cutoffs(docs_df, labels_df), "stratum", "symbols"
        )
    )
    assert cutoffs["prose"] < 0.1 and cutoffs["tables"] == 1


def test_guarantee_raises_on_zero_false_rejection_rate():
    with pytest.raises(ValueError):
        Guarantee(false_rejection=0)
