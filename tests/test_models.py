"""Test fitted models against reference solutions, and predictions against held-out data."""

import bisect
import datetime
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, spark_partition_id

from tests.helpers import (
    assert_same_rows,
    database,
    make_df,
    make_posting,
    collect_tuples,
)
from vacantia.functions.vectors import hashed_word_counts
from vacantia.models import (
    bands,
    classifiers,
    clusters,
    effects,
    forecast,
    salary,
    synonyms,
    text,
)
from vacantia.sources.tables import read_postings, read_table
from vacantia.statements import expand_includes


def paid(data_dir, columns):
    return (
        database(data_dir)
        .sql(expand_includes(f"SELECT {columns} FROM {{{{paid}}}}"))
        .fetchall()
    )


def reference_bands(amounts):
    def bucketize(edges):
        groups = itertools.groupby(
            sorted(amounts), lambda pay: bisect.bisect_right(edges, pay)
        )
        return [list(group) for _, group in groups]

    groups = bucketize([40_000, 70_000, 100_000, 150_000])
    for _ in range(20):
        medians = map(statistics.median_low, groups)
        groups = bucketize(
            [(low + high) / 2 for low, high in itertools.pairwise(medians)]
        )
    return [
        (n, len(g), g[0], statistics.median_low(g), g[-1])
        for n, g in enumerate(groups, 1)
    ]


def test_salary_bands_match_reference(spark, data_dir, awkward_dir):
    for input_dir in (data_dir, awkward_dir):
        expected = reference_bands([pay for (pay,) in paid(input_dir, "pay")])
        assert (
            collect_tuples(bands.fitted_salary_bands_query(spark, input_dir))
            == expected
        )


def test_empty_bands_are_dropped_and_lower_bounds_are_inclusive(spark):
    amounts = [10.0, 10.0, 20_005.0, 40_000.0, 40_000.0]
    postings = make_df(
        spark, "postings", [make_posting(pay) for pay in (*amounts, 0, None)]
    )
    actual = collect_tuples(bands.fit_salary_bands(postings, index_size=2))
    assert (
        actual
        == reference_bands(amounts)
        == [(1, 2, 10, 10, 10), (2, 3, 20_005, 40_000, 40_000)]
    )


def reference_adjustment(rows):
    agencies, titles, pay = zip(*rows)
    levels = [list(dict.fromkeys(labels)) for labels in (agencies, titles)]
    one_hot = [
        np.equal.outer(np.array(a), np.array(b))
        for a, b in zip((agencies, titles), levels)
    ]
    design = np.hstack(one_hot).astype(float)
    pay = np.array(pay)
    gram = design.T @ design + np.eye(design.shape[1])
    agency_effects = np.linalg.solve(gram, design.T @ (pay - pay.mean()))[
        : len(levels[0])
    ]
    adjusted = pay.mean() + agency_effects - (one_hot[0] @ agency_effects).mean()
    counts = one_hot[0].sum(axis=0)
    means = pay @ one_hot[0] / counts
    return list(zip(levels[0], counts.tolist(), means.tolist(), adjusted.tolist()))


def test_agency_effects_match_closed_form_solution(spark, data_dir, awkward_dir):
    for input_dir in (data_dir, awkward_dir):
        expected = reference_adjustment(
            paid(input_dir, "agency, civil_service_title, pay")
        )
        assert_same_rows(
            collect_tuples(effects.adjusted_agency_pay_query(spark, input_dir)),
            expected,
        )


def test_distributed_agency_effects_match_closed_form_solution(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["A", "B", None]), rng.choice(["x", None]), 9.0 + n**2)
        for n in range(30)
    ]
    rows.append(("Apart", "z", 700.0))
    raw_rows = [
        make_posting(pay, agency=agency, civil_service_title=title)
        for agency, title, pay in rows
    ]
    result_df = effects.compute_adjusted_agency_pay(
        make_df(spark, "postings", raw_rows), max_local_cells=0
    )
    assert_same_rows(collect_tuples(result_df), reference_adjustment(rows))


@pytest.mark.parametrize("max_local_cells", [0, 100])
def test_solver_raises_on_non_convergence(spark, monkeypatch, max_local_cells):
    monkeypatch.setattr(effects, "MAX_STEPS", 1)
    rows = [
        make_posting(n**2 + 1, agency=str(n % 3), civil_service_title=str(n % 4))
        for n in range(9)
    ]
    with pytest.raises(ArithmeticError, match="did not converge"):
        effects.compute_adjusted_agency_pay(
            make_df(spark, "postings", rows), max_local_cells
        )


def test_salary_model_extrapolates_beyond_training_range(spark):
    train_samples = [
        (100, "Low", "clerk"),
        (200, "High", "clerk"),
        (200, "Low", "chief"),
    ] * 20
    samples = [*train_samples, (None, "High", "chief")]
    rows = [
        make_posting(pay, agency=agency, business_title=title)
        for pay, agency, title in samples
    ]
    predictions = salary.fit_salary_model(make_df(spark, "postings", rows)).rows
    assert predictions.filter("split = 'unpriced'").first().predicted_salary > 350


def test_salary_model_beats_median_baseline(spark, data_dir):
    postings = read_postings(spark, data_dir)
    predictions, metrics = salary.fit_salary_model(postings)
    rows = collect_tuples(predictions, "split", "salary_mid_annual", "predicted_salary")
    train_median = statistics.median(pay for split, pay, _ in rows if split == "train")
    test_rows = [
        (pay, prediction) for split, pay, prediction in rows if split == "test"
    ]
    error = statistics.median(
        abs(math.log(prediction / pay)) for pay, prediction in test_rows
    )
    baseline_error = statistics.median(
        abs(math.log(train_median / pay)) for pay, _ in test_rows
    )
    assert len(rows) == postings.count() and error < 0.5 * baseline_error
    assert tuple(metrics) == pytest.approx(
        (len(test_rows), error, baseline_error), rel=0.02
    )


def test_category_classifier_is_accurate_on_holdout_year(spark, data_dir):
    predictions, metrics = classifiers.predict_categories(
        read_postings(spark, data_dir)
    )
    test_rows = collect_tuples(
        predictions.filter("split = 'test'"), "job_category", "predicted_category"
    )
    accuracy = statistics.mean(label == prediction for label, prediction in test_rows)
    assert accuracy > 0.85
    assert tuple(metrics) == pytest.approx((len(test_rows), accuracy))


def test_category_classifier_handles_class_imbalance(spark):
    rows = [make_posting(business_title="clerk", job_category="Office")] * 200
    rows += [make_posting(business_title="nurse", job_category="Care")] * 3
    predictions = classifiers.predict_categories(make_df(spark, "postings", rows)).rows
    assert predictions.filter("predicted_category = job_category").count() == 203


@pytest.mark.parametrize("classes_per_model", [110, 1000])
def test_classifier_handles_high_cardinality_labels(spark, classes_per_model):
    rows = [("train", f"class{n}", f"word{n} other{n}") for n in [*range(300), 7]]
    df = make_df(
        spark,
        "split string, truth string, text string",
        [*rows, ("test", "class7", "")],
    )
    features_df = df.withColumn("features", hashed_word_counts("text", 2**12))
    predictions = text.classify(features_df, "truth", classes_per_model)
    assert predictions.filter("predicted = truth").count() == 302


def test_batch_scoring_matches_mllib_without_calling_transform(spark, monkeypatch):
    counts = np.random.default_rng(4).poisson(0.4, (60, 50)).astype(float)
    sparse = [
        Vectors.sparse(50, {i: row[i] for i in row.nonzero()[0]}) for row in counts
    ]
    # The last ten classes reuse the feature vectors of the first ten, so their scores tie.
    rows = [("train", f"{n:02}", sparse[n % 30]) for n in range(40)]
    test_vectors = [*sparse[30:], *map(Vectors.dense, counts), Vectors.sparse(50, {})]
    rows += [("test", "00", vector) for vector in test_vectors]
    df = spark.createDataFrame(rows, ["split", "truth", "features"])
    train_df = df.filter("split = 'train'").withColumn(
        "label", col("truth").cast("int")
    )
    expected_df = NaiveBayes(smoothing=text.SMOOTHING).fit(train_df).transform(df)

    monkeypatch.setattr(
        NaiveBayesModel, "transform", lambda *_: pytest.fail("scored by class")
    )
    assert_same_rows(
        collect_tuples(
            text.classify(df, "truth"), "features", col("predicted").cast("int")
        ),
        collect_tuples(expected_df, "features", col("prediction").cast("int")),
    )


def test_degree_classifier_beats_rule_baseline(spark, data_dir):
    reviews = read_table(spark, data_dir, "degree_reviews")
    metrics = classifiers.predict_degrees(reviews).test_result
    assert metrics.accuracy > 0.9 > metrics.rule_accuracy


def test_latest_year_is_held_out_from_training(spark):
    def make_row(age_days, category, title):
        day = (
            None
            if age_days is None
            else str(datetime.date(2025, 1, 1) - datetime.timedelta(age_days))
        )
        return make_posting(
            job_category=category, business_title=title, posting_date=day
        )

    rows = [
        make_row(0, " ", "cook"),
        make_row(364, "New", "nurse"),
        make_row(365, "Care", "nurse"),
    ]
    postings = make_df(spark, "postings", [*rows, make_row(None, "Food", "cook")])
    assert_same_rows(
        collect_tuples(
            classifiers.predict_categories(postings).rows, "split", "predicted_category"
        ),
        [
            ("unlabelled", "Food"),
            ("test", "Care"),
            ("train", "Care"),
            ("train", "Food"),
        ],
    )
    untrained_predictions = classifiers.predict_categories(
        make_df(spark, "postings", rows[:2])
    ).rows
    assert collect_tuples(untrained_predictions, "predicted_category") == [
        (None,),
        (None,),
    ]


def test_models_return_valid_predictions_for_all_edge_case_rows(spark, awkward_dir):
    row_count = read_postings(spark, awkward_dir).count()
    validity_checks = {
        salary.salary_model_query: "predicted_salary > 0 AND predicted_salary < double('inf')",
        classifiers.category_classifier_query: "predicted_category != 'Unspecified'",
        clusters.role_clusters_query: "cluster_id BETWEEN 0 AND 19",
    }
    for query, condition in validity_checks.items():
        assert query(spark, awkward_dir).filter(condition).count() == row_count
    predictions = classifiers.degree_classifier_query(spark, awkward_dir)
    assert predictions.filter("predicted_level IS NOT NULL").count() == 150


def test_models_handle_single_blank_posting(spark):
    postings = make_df(spark, "postings", [make_posting(500)])
    assert collect_tuples(clusters.cluster_roles(postings)) == [
        (None, "Unspecified", 0)
    ]
    assert salary.fit_salary_model(
        postings
    ).rows.first().predicted_salary == pytest.approx(500)


def test_clusters_align_with_categories(spark, data_dir):
    counts_by_cluster = defaultdict(Counter)
    for _, category, cluster in collect_tuples(
        clusters.role_clusters_query(spark, data_dir)
    ):
        counts_by_cluster[cluster][category] += category != "Unspecified"
    majority_count = sum(max(counts.values()) for counts in counts_by_cluster.values())
    assert majority_count > 0.5 * sum(
        counts.total() for counts in counts_by_cluster.values()
    )


def test_clustering_scales_partition_count_with_text_size(spark, monkeypatch):
    monkeypatch.setattr(clusters, "_TEXT_BYTES_PER_TASK", 50_000, raising=False)
    row_count = 150 * spark.sparkContext.defaultParallelism
    rows = [
        make_posting(job_description=f"duty{n % 7} ".ljust(1000, "x"))
        for n in range(row_count)
    ]
    result_df = clusters.cluster_roles(
        make_df(spark, "postings", rows).coalesce(1), iterations=2
    )
    partition_sizes = collect_tuples(
        result_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(size for (size,) in partition_sizes) == row_count and max(
        partition_sizes
    ) <= (50,)


def test_forecast_beats_prior_year_baseline(spark, data_dir):
    rows = forecast.hiring_forecast_query(spark, data_dir).collect()
    error = sum(abs(row.forecast_count - row.actual_count) for row in rows)
    assert error < 0.9 * sum(abs(row.baseline_count - row.actual_count) for row in rows)


def month(category, year, month_number, count):
    return [
        make_posting(job_category=category, posting_date=f"{year}-{month_number}-28")
    ] * count


def test_forecast_extrapolates_trend_without_test_data_leakage(spark):
    rows = [
        row
        for month_number in range(1, 13)
        for row in month("Care", 2024, month_number, month_number)
    ]
    rows += month("New", 2025, 2, 1) + month("Care", 2025, 6, 99)
    actual = sorted(
        collect_tuples(
            forecast.forecast_hiring(
                make_df(spark, "postings", [*rows, make_posting()])
            )
        )
    )
    horizon = [(n, datetime.date(2025, n, 1)) for n in range(1, 7)]
    assert actual == [
        ("Care", day, 99 * (n == 6), n, pytest.approx(12 + n)) for n, day in horizon
    ]


def test_forecast_weights_full_history_with_exponential_decay(spark):
    rows = (
        month("Old", 2021, 12, 800)
        + month("Care", 2024, 12, 900)
        + month("Care", 2025, 6, 1)
    )
    month_offsets = np.arange(-36, 1)
    trend = np.polyfit(
        month_offsets, [800, *[0] * 35, 900], 1, w=np.sqrt(2 ** (month_offsets / 12))
    )
    result_df = forecast.forecast_hiring(make_df(spark, "postings", rows), half_life=12)
    # After three half-lives, the 800 old postings decay to a weight of 100, or 10% of the total.
    assert_same_rows(
        collect_tuples(
            result_df.filter("month_start = '2025-02-01'"),
            "job_category",
            "forecast_count",
        ),
        [("Old", 0.1 * np.polyval(trend, 2)), ("Care", 0.9 * np.polyval(trend, 2))],
    )


def test_synonyms_merge_variants_but_not_unrelated_skills_with_similar_spelling(spark):
    # The product name and the mis-encoded bullet are synthetic test data.
    office_skills = {
        "report writing": ("report writing", "same"),
        "\treport writing.": ("report writing", "formatting"),
        "â€¢ report writing": ("report writing", "formatting"),
        "writing of reports": ("report writing", "wording"),
        "report writting": ("report writing", "spelling"),
        "ledgerpro": ("ledgerpro", "same"),
        "ledgerpro 4.2": ("ledgerpro", "version"),
        "ledgerpro 2019": ("ledgerpro", "version"),
        "iso 9001": ("iso 9001", "same"),
        "iso 14001": ("iso 14001", "same"),
        "....": ("....", "same"),
    }
    rows = [
        make_posting(10, job_category="Office", preferred_skills="report writing")
    ] * 20
    rows += [
        make_posting(
            40, job_category="Office", preferred_skills=",".join(office_skills)
        )
    ]
    rows += [
        make_posting(90, job_category="Tourism", preferred_skills="resort writing")
    ]
    postings = make_df(spark, "postings", rows)
    actual = collect_tuples(
        synonyms.find_skill_synonyms(postings), "skill", "canonical_skill", "relation"
    )
    unrelated_skills = {"resort writing": ("resort writing", "same")}
    assert {row[0]: row[1:] for row in actual} == office_skills | unrelated_skills
    assert collect_tuples(
        synonyms.rank_skill_groups_by_pay(postings, min_mentions=3)
    ) == [
        ("ledgerpro", 40, 3, 3, 1),
        ("report writing", 16, 25, 5, 2),
    ]


def test_merged_skills_agree_with_manual_labels(spark, data_dir):
    labels_sql = f"""SELECT trim(lower(phrase), ' '), mode(skill_code ORDER BY skill_code)
        FROM '{data_dir}/skill_reviews.parquet' WHERE skill_code != 'unsure' GROUP BY ALL"""
    codes = dict(database(data_dir).sql(labels_sql).fetchall())
    merged = collect_tuples(
        synonyms.skill_synonyms_query(spark, data_dir), "skill", "canonical_skill"
    )
    code_matches = [
        codes[a] == codes[b] for a, b in merged if a != b and a in codes and b in codes
    ]
    assert len(code_matches) > 100 and statistics.mean(code_matches) > 0.9
