"""Test base license name matching against brute force, and detection rules on typical notices."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    documents,
    get_executed_plan,
)
from vacantia.llm import queries
from vacantia.llm.license_scan import RULES, Rule, scan_licenses

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    " * Permission is hereby granted, free of charge, to any\n * person obtaining a copy": [
        "mit"
    ],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General Public License, version 3": ["lgpl-3.0"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
    "See https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "MIT License or the 3-clause BSD license. All rights reserved.": [
        "mit",
        "bsd-3-clause",
        "all-rights-reserved",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Submit licenses to the general public. Fahren mit Lizenz; send a cc by mail.": [],
}


def detections(spark, texts, rules=RULES):
    rows = sorted(
        collect_tuples(
            documents(spark, texts), "doc_id", scan_licenses("text", rules).detections
        )
    )
    return [doc_detections for _, doc_detections in rows]


def test_query_matches_reference_sql_without_shuffle_or_python_udfs(spark, data_dir):
    result_df = queries.license_scan_query(spark, data_dir)
    assert_matches_reference_sql(result_df, "base_licenses", data_dir)
    assert not re.search("Python|Exchange", get_executed_plan(result_df))
    for base_labels, labels, score in collect_tuples(
        result_df, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 <= score <= 1 and (score > 0) == bool(labels)


def test_base_license_offsets_match_brute_force_on_edge_case_and_long_texts(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        "MIT_LICENSE\x7fmit\x00license, Apache\n\nLicense",
        "mit\xa0license émit license mit licenses MİT license mit 2 license",
        "general general public license license",
        "mit license " * 20_000 + "lesser general public license",
    ]
    docs_df = documents(spark, texts).selectExpr("*", "'x' AS found", "1 AS labels")
    docs_df.union(docs_df).write.parquet(str(tmp_path / "documents.parquet"))
    actual = [
        row[:6]
        for row in collect_tuples(queries.license_scan_query(spark, str(tmp_path)))
    ]
    assert_same_rows(
        actual, [(i, *brute_force.base_licenses(t)) for i, t in enumerate(texts)] * 2
    )


def test_assigns_most_specific_label_to_notices(spark):
    labels = [
        [detection.label for detection in row]
        for row in detections(spark, list(NOTICES))
    ]
    assert dict(zip(NOTICES, labels)) == NOTICES


def test_containment_overrides_priority_and_keywords_are_required(spark):
    rule_specs = [
        ("inner", "b", "b c"),
        ("left", "x", "x y"),
        ("right", "z", "y z z"),
        ("outer", "a", "a b c"),
        ("twin", "a", r"a \w+ c"),
        ("gated", "absent", "q"),
    ]
    rules = [Rule(*spec, "name", 1.0) for spec in rule_specs]
    (actual,) = detections(spark, ["a b c, b c; x y z z q"], rules)
    assert [
        (detection.label, detection.start, detection.end) for detection in actual
    ] == [
        ("outer", 0, 3),
        ("inner", 3, 5),
        ("left", 5, 7),
    ]


def test_every_rule_matches_after_keyword_prefilter(spark):
    examples = []
    for priority, rule in enumerate(RULES):
        phrase_strategy = st.from_regex(
            rule.pattern.replace(r"\w+", "word"), fullmatch=True
        )

        @settings(
            max_examples=6, derandomize=True, suppress_health_check=list(HealthCheck)
        )
        @given(phrase_strategy, st.just(priority))
        def collect_examples(phrase, rule_index):
            examples.append((phrase, rule_index))

        collect_examples()
    docs_df = documents(spark, [phrase for phrase, _ in examples])
    matched_rules = dict(
        collect_tuples(docs_df, "doc_id", scan_licenses("text").matches.priority)
    )
    assert len(RULES) > 200
    assert [
        phrase
        for i, (phrase, rule_index) in enumerate(examples)
        if rule_index not in matched_rules[i]
    ] == []


@pytest.mark.parametrize("text", [None, ""])
def test_null_or_empty_text_has_no_detections(spark, text):
    assert detections(spark, [text]) == [[]]
