"""Rule-based quality filtering with cutoffs calibrated to bound the false rejection rate.

Two base rules are fixed. The others limit the ratios of symbols, capitals, repetition and so on,
with cutoffs selected per stratum from labelled documents by :mod:`vacantia.llm.risk_control`.
Only built-in Spark functions are used, and text statistics are computed without a shuffle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    floor,
    get,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from vacantia.llm.frames import let, stage_lookup_table, text_or_empty
from vacantia.llm.risk_control import LEVELS, Guarantee, select_levels
from vacantia.operators.joins import join_summary
from vacantia.sources.scratch import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule limits a ratio and is given as (numerator, denominator, strictest cutoff). Its
# candidate cutoffs decrease geometrically from 1 to the strictest.
RULES = {
    "symbols": ("n_symbols", "word_chars", 0.01),
    "capitals": ("n_capitals", "word_chars", 0.12),
    "digits": ("n_digits", "word_chars", 0.08),
    "exclamations": ("n_exclamations", "word_chars", 0.01),
    "letterless_words": ("n_letterless_words", "n_words", 0.08),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.25),
    "repeated_words": ("n_repeat_words", "n_words", 0.25),
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""
    n_trigrams = size(words) - 2
    trigrams = arrays_zip(*(F.slice(words, start, n_trigrams) for start in (1, 2, 3)))
    indexed = transform(
        trigrams,
        lambda trigram, pos: struct(
            concat_ws(" ", *(trigram[key] for key in "012")).alias("words"),
            pos.alias("place"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        duplicates = F.filter(
            sorted_trigrams,
            lambda trigram, i: (trigram.words == get(sorted_trigrams, i - 1).words)
            | (trigram.words == get(sorted_trigrams, i + 1).words),
        )
        positions = transform(
            duplicates.place, lambda pos: array(pos, pos + 1, pos + 2)
        )
        return size(array_distinct(flatten(positions)))

    return when(
        n_trigrams > 1, let(sort_array(indexed), count_covered_words)
    ).otherwise(0)


def text_counts(text: Column) -> Column:
    """Return a struct of all counts used by the rules. Words are split on ASCII whitespace."""

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"[{char_class}]+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("0-9"),
            "n_exclamations": count_chars("!"),
            "n_letterless_words": regexp_count(text, lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(r"\S+"), 0)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def _rejecting_levels(counts: Column) -> Column:
    """Return, per rule, the first level whose cutoff is exceeded, or ``LEVELS + 1`` if none is."""

    def compute_level(numerator: str, denominator: str, min_cutoff: float) -> Column:
        steps = (
            log(try_divide(counts[numerator], counts[denominator]))
            / math.log(min_cutoff)
            * LEVELS
        )
        return least(floor(steps) + 1, lit(LEVELS + 1)).cast("int")

    return array(*(compute_level(*rule) for rule in RULES.values()))


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    return (counts.n_words < MIN_WORDS) | is_repetitive


def _failed_rules(counts: Column, levels: Column) -> Column:
    failures = zip_with(
        _rejecting_levels(counts), levels, lambda first, level: first <= level
    )
    return let(failures, lambda mask: F.filter(lit(list(RULES)), lambda _, i: mask[i]))


def _passes_rules(counts: Column) -> Column:
    return ~_fails_base_rules(counts) & (
        size(_failed_rules(counts, col("chosen"))) == 0
    )


def _measure_documents(documents: DataFrame, stratum: str) -> DataFrame:
    counts = text_counts(text_or_empty()).alias("counts")
    return stage(documents.select("doc_id", col(stratum).alias("stratum"), counts))


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(col("quality").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))


def _calibrate(stats: DataFrame, labels: DataFrame, guarantee: Guarantee) -> DataFrame:
    counts = col("counts")
    eligible = stats.filter(~_fails_base_rules(counts)).withColumn(
        "levels", _rejecting_levels(counts)
    )
    return stage(
        select_levels(
            join_summary(eligible, _aggregate_labels(labels), "doc_id"), guarantee
        )
    )


def _calibrate_on_labelled(
    documents: DataFrame, labels: DataFrame, stratum: str, guarantee: Guarantee
) -> DataFrame:
    """Select cutoff levels, computing statistics only for the labelled documents."""
    labelled = documents.join(
        stage_lookup_table(_aggregate_labels(labels)), "doc_id", "left_semi"
    )
    return _calibrate(_measure_documents(labelled, stratum), labels, guarantee)


def _with_chosen_levels(df: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add the ``chosen`` levels for each row's stratum, falling back to the pooled levels."""
    pooled = calibration.filter("stratum IS NULL").first()
    levels = coalesce("chosen", lit(pooled.chosen if pooled else [0] * len(RULES)))
    joined = df.join(calibration.select("stratum", "chosen"), "stratum", "left")
    return joined.withColumn("chosen", levels)


def compute_cutoffs(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: Guarantee = Guarantee(),
) -> DataFrame:
    """Return each rule's maximum allowed ratio and the ``n_good`` example count per ``stratum``.

    The null stratum holds the pooled cutoffs for strata too small to calibrate separately.
    """
    calibration = _calibrate_on_labelled(documents, labels, stratum, guarantee)
    cutoffs = (
        F.pow(min_cutoff, col("chosen")[index] / LEVELS).alias(name)
        for index, (name, (_, _, min_cutoff)) in enumerate(RULES.items())
    )
    return calibration.select("stratum", "n_good", *cutoffs)


def evaluate_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: Guarantee = Guarantee(),
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept`` and ``failed_rules``.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) must be a random sample of the documents. The
    guarantee applies to good documents that pass the base rules.

    Null or empty texts have no words and fail the base rules; long texts are not truncated.
    Duplicate rows and rows with null ids are each evaluated. Null labels are ignored, and a
    document with conflicting labels counts as good. Null or unlabelled strata use the pooled
    cutoffs. If there are too few labels to certify any cutoff, only the base rules apply. Other
    columns are ignored, and empty input returns an empty result.
    """
    stats = _measure_documents(documents, stratum)
    counts = col("counts")
    return _with_chosen_levels(stats, _calibrate(stats, labels, guarantee)).select(
        "doc_id",
        "counts.*",
        _fails_base_rules(counts).alias("base_failed"),
        _passes_rules(counts).alias("kept"),
        _failed_rules(counts, col("chosen")).alias("failed_rules"),
    )


def filter_by_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: Guarantee = Guarantee(),
) -> DataFrame:
    """Return the rows that :func:`evaluate_rules` keeps, preserving all columns regardless of name.

    After calibration this is a plain filter and does not materialise a copy of the documents.
    """
    calibration = _calibrate_on_labelled(documents, labels, stratum, guarantee)
    nested = documents.select(
        col(stratum).alias("stratum"), struct("*").alias("document")
    )
    passes = let(text_counts(text_or_empty("document.text")), _passes_rules)
    return _with_chosen_levels(nested, calibration).filter(passes).select("document.*")
