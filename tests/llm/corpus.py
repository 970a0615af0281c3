"""Helpers for building small test corpora. All words and texts are synthetic."""

import functools
import itertools
import random

import duckdb
import pyarrow.parquet as pq

from tests.helpers import assert_same_rows, make_df, collect_tuples
from vacantia.statements import statement

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()
WORDS = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(SYLLABLES, repeat=n)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "one Two",
    "a\xa0b c\x1fd\x85e",
    "ÄÖ äö İ K 🔧🔧 \x00 é",
    "x x x x",
    "same\nsame\n\n \nsame\r\nsame",
    "#*$%&|<> <|endoftext|> ! 12",
]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    words = rng.choices(WORDS, k=n_words)
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy or pipe-delimited like a nav menu."""
    words = prose(rng, n_words).split()
    return rng.choice(
        ["!! ".join(words).upper(), "$$$ ".join(words), " | ".join(words)]
    )


def documents(spark, texts):
    """Build a multi-partition documents DataFrame with sequential ids starting at 0."""
    return make_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(3)


@functools.cache
def stored(data_dir, table, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_matches_reference_sql(result_df, query_name, data_dir):
    """Assert that a result matches a DuckDB query over ``documents`` on that query's columns."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement(query_name))
        assert_same_rows(
            collect_tuples(result_df, *expected.columns), expected.fetchall()
        )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
