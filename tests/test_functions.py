"""Tests for the row-level transformations, using synthetic text."""

import csv
import datetime
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tests.helpers import make_df
from vacantia.functions import csv_text
from vacantia.functions.degrees import degree_level
from vacantia.functions.names import safe_name, safe_name_of
from vacantia.functions.parsing import to_count, to_date, to_full_time, to_money
from vacantia.functions.pay import pay_band, periods_per_year
from vacantia.functions.skills import distinct_skills
from vacantia.functions.text import clean, fingerprint, is_missing
from vacantia.functions.vectors import hashed_word_counts

MARCH_4 = datetime.date(2021, 3, 4)

CASES = {
    clean: {
        "  hello  ": "hello",
        "": None,
        "   ": None,
        None: None,
        "\ta  b\xa0 ": "\ta  b\xa0",
    },
    is_missing: {None: True, "": True, "  ": True, "\t": False, "N/A": False},
    to_money: {
        "50000": 50000.0,
        "50,000": 50000.0,
        " $ 1,234.50\t": 1234.5,
        "$-5": -5.0,
        "+.5e1": 5.0,
        "7.": 7.0,
        "1.7e308": 1.7e308,
    }
    | dict.fromkeys([None, "", "TBD", "50K", "12d", "0x1p3", "1 2", "٣"])
    | dict.fromkeys(["NaN", "Infinity", "1e999"]),
    to_date: {
        "2021-03-04": MARCH_4,
        "2021-3-4": MARCH_4,
        "2021-03-04T23:06:07.000": MARCH_4,
        " 2021-03-04 (revised)": MARCH_4,
        "2021-03-045": MARCH_4,
        "2021-03": None,
    }
    | dict.fromkeys(
        [None, "", "2021-02-30", "03/04/2021", "0000-01-01", "\t2021-03-04"]
    ),
    to_count: {
        "5": 5,
        "3 posts": 3,
        "1.5": 15,
        "-4": 4,
        "0" * 30 + "7": 7,
        "2147483647": 2**31 - 1,
    }
    | dict.fromkeys([None, "", "n/a", "2147483648", "٣"]),
    to_full_time: {"F": 1, "f": 1, "P": 0, "p": 0}
    | dict.fromkeys([None, " F", "X", "Full-Time"]),
    periods_per_year: {
        "Annual": 1,
        "HOURLY": 2080,
        "Hourly (day shift)": 2080,
        "Daily": 260,
        "Per Day": 260,
        "Per Session": 1,
        None: 1,
    },
    degree_level: {
        "A Ph.D. or equivalent": "PhD",
        "A bachelor's or Master's degree": "Master",
        "An undergraduate degree": "Master",
        "A baccalaureate degree": "Bachelor",
        "Four-year college": "Bachelor",
        "60 semester credits": "Associate",
        "High school diploma or GED": "High School",
        "Managed a team": "High School",
    }
    | dict.fromkeys(
        [None, "", "MBA", "A master’s degree", "four\nyear college"], "Unspecified"
    ),
    distinct_skills: {
        "Java, RUST;perl • ruby·dart\nlisp\rbash": "java rust perl ruby dart lisp bash".split(),
        "java, Java ,sql": ["java"],
        f"{'x' * 60},{'y' * 61},qa🔧,map🗺": ["x" * 60, "map🗺"],
        "\tjava,java.": ["\tjava", "java."],
        "": [],
        None: None,
    },
}


def apply_to_values(spark, rule, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.repartition(2).select("value", rule(col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_values(spark, setting, rule, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    assert apply_to_values(spark, rule, CASES[rule]) == CASES[rule]


def test_pay_band_lower_bounds_are_inclusive(spark):
    expected = {
        None: "Unknown",
        -1.0: "Entry Level",
        39_999.99: "Entry Level",
        40_000.0: "Mid Level",
        70_000.0: "Senior Level",
        100_000.0: "Director Level",
        150_000.0: "Executive Level",
    }
    assert apply_to_values(spark, pay_band, expected, "double") == expected


def test_rules_accept_custom_mappings(spark):
    def weekly_rule(frequency):
        return periods_per_year(frequency, {"week": 52})

    def mba_rule(text):
        return degree_level(text, {"Master": ["mba"]})

    assert apply_to_values(spark, weekly_rule, ["Weekly", "Daily"]) == {
        "Weekly": 52,
        "Daily": 1,
    }
    assert apply_to_values(spark, mba_rule, ["MBA", "PhD"]) == {
        "MBA": "Master",
        "PhD": "Unspecified",
    }


def test_fingerprint_distinguishes_value_and_null_positions(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    fingerprints_df = make_df(spark, "x string, y string", pairs * 2).select(
        fingerprint("x", "y")
    )
    assert fingerprints_df.distinct().count() == len(pairs)


def test_word_counts_cover_the_whole_text_and_ignore_case_and_punctuation(spark):
    texts = [
        "Nurse, NURSE•aide.",
        "aide nurse\nnurse",
        "word " * 50_000 + "last",
        " - ",
        None,
    ]
    vectors = apply_to_values(spark, lambda text: hashed_word_counts(text, 1024), texts)
    assert vectors[texts[0]] == vectors[texts[1]]
    assert [sorted(vectors[text].values) for text in texts[1:]] == [
        [1, 2],
        [1, 50_000],
        [],
        [],
    ]


def test_bigrams_are_order_sensitive_and_do_not_span_rows(spark):
    df = make_df(spark, "text string", [("a b c",), ("c b a",), ("a b c",)]).coalesce(1)
    counts = hashed_word_counts("text", 1024, pairs=True, opening=2)
    original, reordered, repeated = (
        vector for (vector,) in df.select(counts).collect()
    )
    assert original == repeated != reordered
    assert sorted(original.values) == [1, 1, 2]


def test_safe_name():
    assert safe_name("# Of Positions") == "num_Of_Positions"
    assert safe_name("Full-Time/Part-Time indicator") == "Full_Time_Part_Time_indicator"
    assert safe_name("_Réf. #__") == "R_f_num"
    assert safe_name("???") == ""


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.text("aZ0_# .é🔧\n", max_size=8), min_size=50, max_size=50))
def test_safe_name_is_idempotent_and_matches_spark_implementation(spark, names):
    assert all(safe_name(safe_name(name)) == safe_name(name) for name in names)
    assert apply_to_values(spark, safe_name_of, names) == {
        name: safe_name(name) for name in names
    }


def split_csv(text):
    return transform(
        csv_text.split_records(text), lambda record: csv_text.fields(record)
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text('a ,""\r\n\\🔧', max_size=14), min_size=60, max_size=60))
def test_csv_parsing_matches_standard_library(spark, texts):
    expected = {
        text: [record for record in csv.reader(io.StringIO(text, newline="")) if record]
        for text in texts
    }
    assert apply_to_values(spark, split_csv, texts) == expected


def test_only_a_leading_byte_order_mark_is_ignored(spark):
    expected = {
        '\ufeff"a,b"\n\ufeffc': [["a,b"], ["\ufeffc"]],
        "\ufeff\na": [["a"]],
        "\ufeff": [],
    }
    assert apply_to_values(spark, split_csv, expected) == expected


def test_long_fields_and_records_are_parsed_without_truncation(spark):
    text = '"' + 'say ""hi"",\n' * 100_000 + '"' + ",x" * 50_000
    assert apply_to_values(spark, split_csv, [text])[text] == [
        ['say "hi",\n' * 100_000] + ["x"] * 50_000
    ]
