"""Whole-word search for a large set of phrases in a text column.

Phrase sets within the broadcast limit are compiled into an Aho-Corasick automaton and broadcast,
so each text is scanned once without a shuffle. Larger sets use joins: at each possible start
position, a prefix lookup gives the candidate phrase lengths, and substrings of those lengths are
joined to the phrases. Neither strategy needs a cross join of texts and phrases.
"""

import string

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    explode,
    left,
    length,
    lit,
    regexp_extract_all,
    substring,
)

from vacantia.functions.text import fingerprint
from vacantia.operators.joins import join_summary

MAX_BROADCAST_PHRASES = 100_000

_WORD_CHARACTERS = frozenset(string.ascii_letters + string.digits)
_WORD_CHARACTER = "[A-Za-z0-9]"


def _search_with_automaton(texts: DataFrame, phrases: list[str]) -> DataFrame:
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    automaton_bc = texts.sparkSession.sparkContext.broadcast(automaton)

    def match_phrases(text: str | None) -> set[str]:
        return {
            phrase
            for end, phrase in (
                automaton_bc.value.iter(text) if text and automaton_bc.value else ()
            )
            if text[end + 1 : end + 2] not in _WORD_CHARACTERS
            and (end < len(phrase) or text[end - len(phrase)] not in _WORD_CHARACTERS)
        }

    @arrow_udf("array<string>")
    def search_batch(batch: pa.Array) -> pa.Array:
        matches = [list(match_phrases(text)) for text in batch.to_pylist()]
        return pa.array(matches, pa.list_(pa.string()))

    return texts.withColumn("phrase", explode(search_batch("text"))).drop("text")


def _search_with_joins(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    min_length, max_length = phrases.selectExpr(
        "min(length(phrase))", "max(length(phrase))"
    ).first()
    lookahead = (
        f"(?s)(?<!{_WORD_CHARACTER})(?=([^ ].{{{min_length - 1},{max_length}}}))"
    )
    substrings = regexp_extract_all(
        "text", lit(f"{lookahead}(?:{_WORD_CHARACTER}+|.)"), 1
    )
    lengths_by_prefix = phrases.groupBy(
        substring("phrase", 1, min_length).alias("head")
    ).agg(collect_set(length("phrase")).alias("lengths"))
    texts = texts.withColumn("text_id", fingerprint("text"))
    candidates = texts.select("text_id", explode(substrings).alias("ahead"))
    matches = (
        join_summary(
            candidates.withColumn("head", substring("ahead", 1, min_length)),
            lengths_by_prefix,
            "head",
        )
        .withColumn("length", explode("lengths"))
        .filter(f"substr(ahead, length + 1, 1) NOT RLIKE '{_WORD_CHARACTER}'")
        .select("text_id", left("ahead", "length").alias("phrase"))
        .join(phrases, "phrase", "left_semi")
    )
    return texts.join(matches.distinct(), "text_id").drop("text", "text_id")


def find_phrases(
    texts: DataFrame, phrases: DataFrame, max_broadcast: int = MAX_BROADCAST_PHRASES
) -> DataFrame:
    """Return one row per input row and ``phrase`` found in its ``text``, dropping ``text``.

    A match must not be directly preceded or followed by an ASCII letter or digit. Matches may
    overlap. Phrases must be non-empty and must not start with a space.
    """
    collected = phrases.limit(max_broadcast + 1).toArrow()["phrase"].to_pylist()
    return (
        _search_with_automaton(texts, collected)
        if len(collected) <= max_broadcast
        else _search_with_joins(texts, phrases)
    )
