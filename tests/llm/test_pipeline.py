"""Test the pipeline end to end, and every corpus query on empty tables."""

import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import make_arrow_table, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, prose
from vacantia.llm import queries
from vacantia.sources.scratch import stage

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, score string, length bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
QUERIES = [query for name, query in vars(queries).items() if name.endswith("_query")]


def write_tables(directory, **rows_by_table):
    directory.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def test_each_stage_removes_expected_documents(spark, tmp_path, rng):
    good_rows = [(n, prose(rng, 150), rng.choice(["en", None])) for n in range(200)]
    good_rows.append((None, prose(rng, 5000), None))
    duplicates = [
        (1000, good_rows[0][1] + " More.", "en"),
        (1001, good_rows[1][1], "en"),
        good_rows[2],
    ]
    unlabelled_junk = [(2000 + n, junk(rng, 100), "en") for n in range(40)]
    rule_failures = [
        (3000 + n, text, "en")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "spam " * 99])
    ]
    rows = good_rows + duplicates + unlabelled_junk + rule_failures
    input_dir = write_tables(
        tmp_path, documents=rows, labels=[(n, 1, None) for n in range(100)]
    )

    docs_df = queries.read(spark, input_dir, "documents")
    expected_by_stage = [
        good_rows + duplicates + unlabelled_junk,
        good_rows + duplicates,
        good_rows,
    ]
    for (_, transform), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        filtered_df = stage(transform(spark, docs_df, input_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert sorted(
            collect_tuples(filtered_df, "doc_id", "text", "lang"), key=str
        ) == sorted(expected, key=str)
        docs_df = filtered_df
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir)
    assert set(collect_tuples(packed_df, "doc_id")) == {row[:1] for row in good_rows}
    assert packed_df.count() > len(good_rows)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query, fold, folds",
    [(queries.quality_scores_query, 1, 3), (queries.toxicity_scores_query, 0, 5)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, tmp_path, rng, query, fold, folds
):
    rows = [
        (n, prose(rng, 40) if n % 4 else "zorch " + junk(rng, 40)) for n in range(120)
    ]
    held_out_ids = {n for n, _ in rows if zlib.crc32(str(n).encode()) % folds == fold}

    def compute_scores(dir_name, flipped_ids):
        is_bad_by_id = {n: (n % 4 == 0) != (n in flipped_ids) for n, _ in rows}
        labels = [
            (n, int(not is_bad), int(is_bad)) for n, is_bad in is_bad_by_id.items()
        ]
        result_df = query(
            spark, write_tables(tmp_path / dir_name, documents=rows, labels=labels)
        )
        scored_rows = sorted(collect_tuples(result_df, "doc_id", "held_out", "score"))
        assert {
            doc_id for doc_id, is_held_out, _ in scored_rows if is_held_out
        } == held_out_ids
        return [score for *_, score in scored_rows]

    assert compute_scores("flipped", held_out_ids) == pytest.approx(
        compute_scores("true", set())
    )
