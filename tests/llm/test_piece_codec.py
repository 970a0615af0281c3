"""Test lattice segmentation against SentencePiece and brute force, and encode/decode round trips."""

import functools
import itertools

import pytest
import sentencepiece
from pyspark.sql.functions import expr

from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, stored
from vacantia.llm import piece_codec, queries
from vacantia.llm.piece_lattice import segment
from vacantia.llm.piece_table import Vocabulary

MODEL_FILE = "piece_bpe_32k.model"
BYTE_IDS = tuple(range(1000, 1256))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.tokenizer_file(MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=queries.tokenizer_file(MODEL_FILE)
    )


def segment_words(spark, words, vocabulary):
    words_df = make_df(spark, "word string", [(word,) for word in words])
    return dict(
        collect_tuples(
            segment(words_df, spark.createDataFrame(vocabulary.table()), vocabulary)
        )
    )


def generate_strings(alphabet, lengths):
    return [
        "".join(chars)
        for length in lengths
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_query_matches_sentencepiece_ids_and_round_trips(spark, data_dir, library):
    actual = collect_tuples(
        queries.piece_round_trip_query(spark, data_dir), "doc_id", "ids", "round_trip"
    )
    rows = stored(data_dir, "documents", "doc_id", "text")
    assert sorted(actual) == [
        (doc_id, library.encode(text), True) for doc_id, text in sorted(rows)
    ]


def test_edge_cases_and_rare_words_match_sentencepiece_ids(
    spark, rng, vocabulary, library
):
    pieces = list(vocabulary.pieces)
    texts = [
        *EDGE_CASE_TEXTS,
        "  a   b" + " " * 37,
        "def f(x):\r\n\treturn x**2;\r",
        "<s> 日本語のテキスト",
    ]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(100)] + [
        prose(rng, 50_000)
    ]
    rows = [(index % 50 or None, text) for index, text in enumerate(texts)] * 2
    df = make_df(spark, "doc_id bigint, text string", rows).selectExpr("*", "1 AS ids")
    encoded_df = piece_codec.encode(df, vocabulary, common_words=50)
    assert_same_rows(
        collect_tuples(
            encoded_df, "doc_id", "ids", piece_codec.decode("ids", vocabulary)
        ),
        [(doc_id, library.encode(text or ""), text or "") for doc_id, text in rows],
    )


def test_round_trip_preserves_long_words_and_whitespace_marker(spark, vocabulary):
    texts = ["a" * 200_000, "оо" * 3001, " " * 1000, "a▁b ▁"]
    encoded_df = piece_codec.encode(documents(spark, texts), vocabulary)
    decoded = collect_tuples(
        encoded_df, "doc_id", piece_codec.decode("ids", vocabulary)
    )
    assert sorted(decoded) == list(enumerate(texts))


def test_unigram_model_selects_highest_scoring_segmentation(spark, rng):
    tokens = ["a", "b", *rng.sample(generate_strings("ab", (2, 3, 4)), 14)]
    pieces = {
        token: (token_id, -rng.uniform(1, 6)) for token_id, token in enumerate(tokens)
    }

    @functools.cache
    def compute_best_score(word):
        prefixes = (token for token in tokens if word.startswith(token))
        return max(
            (
                pieces[token][1] + compute_best_score(word[len(token) :])
                for token in prefixes
            ),
            default=0,
        )

    words = [*generate_strings("ab", range(1, 8)), "aéb"]
    actual = segment_words(spark, words, Vocabulary(pieces, BYTE_IDS, False))
    assert actual.pop("aéb") == [0, 1000 + 0xC3, 1000 + 0xA9, 1]
    for word, ids in actual.items():
        assert "".join(tokens[token_id] for token_id in ids) == word
        assert sum(pieces[tokens[token_id]][1] for token_id in ids) == pytest.approx(
            compute_best_score(word)
        )


@pytest.mark.parametrize("n_ranks", [3, 1000])
def test_bpe_merges_match_reference_with_tied_and_unordered_ranks(spark, rng, n_ranks):
    tokens = ["a", "b", *rng.sample(generate_strings("ab", (2, 3, 4, 5)), 40)]
    pieces = {
        token: (token_id, -float(rng.randrange(n_ranks)))
        for token_id, token in enumerate(tokens)
    }

    def apply_merges(symbols):
        pairs = [(pos, a + b) for pos, (a, b) in enumerate(itertools.pairwise(symbols))]
        candidates = [
            (-pieces[pair][1], pos, pair) for pos, pair in pairs if pair in pieces
        ]
        if not candidates:
            return [pieces[symbol][0] for symbol in symbols]
        _, pos, pair = min(candidates)
        return apply_merges([*symbols[:pos], pair, *symbols[pos + 2 :]])

    words = generate_strings("ab", range(1, 10))
    actual = segment_words(spark, words, Vocabulary(pieces, BYTE_IDS, True))
    assert actual == {word: apply_merges(word) for word in words}


def test_aggregate_step_compares_scalars_without_scanning_other_edges(
    spark, vocabulary
):
    pieces_df = spark.createDataFrame(vocabulary.table())
    assert {dtype for _, dtype in pieces_df.drop("piece").dtypes} <= {"int", "double"}
    segmented_df = segment(
        make_df(spark, "word string", [(" word",)]), pieces_df, vocabulary
    )
    plan = segmented_df._jdf.queryExecution().analyzed().toString()
    assert "aggregate(" in plan and "exists(" not in plan


def test_out_of_vocabulary_characters_still_merge(spark):
    pieces = {
        "a": (0, -9.0),
        "xa": (1, -1.0),
        "ax": (2, -2.0),
        "xay": (3, -3.0),
        "yyy": (4, 0.0),
    }
    actual = segment_words(
        spark, ["axa", "axay", "axz", "yyy"], Vocabulary(pieces, BYTE_IDS, True)
    )
    y, z = BYTE_IDS[ord("y")], BYTE_IDS[ord("z")]
    assert actual == {"axa": [0, 1], "axay": [0, 3], "axz": [2, z], "yyy": [y, y, y]}


def test_decode_tolerates_control_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.pieces[" the"][0]
    lead_byte_id = vocabulary.byte_ids[0xC3]
    id_arrays = expr(
        f"explode(array(array(1, {word_id}, null, -5, 99999, {lead_byte_id}), array(), null))"
    )
    df = spark.range(1).select(id_arrays.alias("ids"))
    assert collect_tuples(df, piece_codec.decode("ids", vocabulary)) == [
        ("the�",),
        ("",),
        (None,),
    ]
