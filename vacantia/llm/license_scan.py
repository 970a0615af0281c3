"""Detect license statements in text using prioritized signature rules.

Rules are prefiltered by keyword, so only a few patterns are evaluated per text. Overlapping
detections are resolved by containment and priority. The scan is a single expression of built-in
Spark functions and requires no shuffle.
"""

import json
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from vacantia.llm.frames import let, text_or_empty
from vacantia.llm.license_rules import KINDS

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_TYPE = (
    "array<struct<label: string, keyword: string, pattern: string, kind: string, "
    "confidence: double, priority: int>>"
)


class Rule(NamedTuple):
    """A license detection rule, as described in :mod:`vacantia.llm.license_rules`."""

    label: str
    keyword: str
    pattern: str
    kind: str
    confidence: float


RULES = tuple(
    Rule(*signature, kind, confidence)
    for kind, (confidence, signatures) in KINDS.items()
    for signature in signatures
)


def _encode_word_positions(words: Column) -> Column:
    """Encode words as ``<0>first<1>second<`` so that regex matches include their positions."""
    parts = transform(
        words, lambda word, idx: concat(idx.cast("string"), lit(">"), word)
    )
    return concat(lit("<"), array_join(parts, "<"), lit("<"))


def _rule_table(rules: Sequence[Rule]) -> Column:
    """Build a constant array of rules, with patterns rewritten for position-encoded text."""

    def rewrite_pattern(pattern: str) -> str:
        body = pattern.replace(r"\w", "[^<>]").replace(" ", r"(?:<\d+>)")
        return rf"<\d+>(?:{body})(?=<)"

    records = [
        rule._asdict()
        | {"pattern": rewrite_pattern(rule.pattern), "priority": priority}
        for priority, rule in enumerate(rules)
    ]
    return from_json(lit(json.dumps(records)), _RULE_TYPE)


def _match_rule(encoded_text: Column, rule: Column) -> Column:
    def parse_match(match: Column) -> Column:
        first_pos = regexp_extract(match, r"^<(\d+)>", 1).cast("long")
        last_pos = regexp_extract(match, r"<(\d+)>[^<]*$", 1).cast("long")
        metadata = (
            rule[name].alias(name)
            for name in ("priority", "label", "kind", "confidence")
        )
        return struct(first_pos.alias("start"), (last_pos + 1).alias("end"), *metadata)

    return transform(regexp_extract_all(encoded_text, rule.pattern, 0), parse_match)


def _contains(outer: Column, inner: Column) -> Column:
    is_longer = outer.end - outer.start > inner.end - inner.start
    return is_longer & (outer.start <= inner.start) & (outer.end >= inner.end)


def _outranks(one: Column, other: Column) -> Column:
    return (
        (one.priority < other.priority)
        & (one.start < other.end)
        & (other.start < one.end)
    )


def _suppress_detections(
    detections: Column, radius: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop detections suppressed by another within ``radius`` positions in the sorted array."""

    def drop_suppressed(candidates: Column) -> Column:
        def should_keep(detection: Column, idx: Column) -> Column:
            window = F.slice(
                candidates, greatest(idx + 1 - radius, lit(1)), 2 * radius + 1
            )
            return ~exists(window, lambda other: suppresses(other, detection))

        return F.filter(candidates, should_keep)

    return let(detections, drop_suppressed)


def _resolve_overlaps(matches: Column) -> Column:
    """Drop matches contained in a longer one, then those overlapping a higher-priority one.

    A rule matches at most once per start position, which bounds the distance between overlapping
    matches in the sorted array. The cost is therefore linear in the number of matches.
    """
    max_span = array_max(transform(matches, lambda match: match.end - match.start))
    max_distance = coalesce(
        max_span * size(array_distinct(matches.priority)), lit(0)
    ).cast("int")

    def suppress(radius: Column) -> Column:
        return _suppress_detections(
            _suppress_detections(matches, radius, _contains), radius, _outranks
        )

    return let(max_distance, suppress)


def scan_licenses(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Scan the full text and return a struct of ``n_words``, ``matches`` and ``detections``.

    ``matches`` holds every rule match, and ``detections`` holds those left after resolving
    overlaps. Both arrays are sorted by position. Each entry has zero-based word offsets ``start``
    (inclusive) and ``end`` (exclusive), plus its rule's ``priority``, ``label``, ``kind`` and
    ``confidence``. For identical spans, the earlier rule takes precedence. Null or empty text
    yields no words and no matches. Rows, including duplicates, are evaluated independently, and
    other columns are unaffected.
    """
    lowercase_text = translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    keywords = split(lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")

    def build_result(words: Column, keyword_hits: Column) -> Column:
        candidate_rules = F.filter(
            _rule_table(rules), lambda rule: array_contains(keyword_hits, rule.keyword)
        )

        def apply_rules(encoded_text: Column) -> Column:
            return flatten(
                transform(candidate_rules, lambda rule: _match_rule(encoded_text, rule))
            )

        raw_matches = when(
            size(keyword_hits) > 0, let(_encode_word_positions(words), apply_rules)
        ).otherwise(array())
        return let(
            sort_array(raw_matches),
            lambda matches: struct(
                size(words).cast("long").alias("n_words"),
                matches.alias("matches"),
                _resolve_overlaps(matches).alias("detections"),
            ),
        )

    def scan_words(words: Column) -> Column:
        return let(
            array_intersect(words, keywords),
            lambda keyword_hits: build_result(words, keyword_hits),
        )

    return let(regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0), scan_words)
