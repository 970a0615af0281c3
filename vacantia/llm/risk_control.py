"""Calibrate filter strictness with a statistical bound on the false rejection rate.

Each rule has nested strictness levels: level 0 rejects nothing, and each level rejects a superset
of the previous one. Following "Learn then Test" (Angelopoulos et al., 2021), a level is certified
if an exact binomial test rejects the null hypothesis that the combined rules exceed the tolerated
false rejection rate at that level. Levels use fixed-sequence testing, which needs no correction;
a Bonferroni correction applies across strata. Relaxing individual rules preserves the guarantee.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from vacantia.sources.scratch import stage

LEVELS = 64

_ALL_RULES = 0


@dataclass(frozen=True)
class Guarantee:
    """An upper bound (``false_rejection``) on the false rejection rate of every stratum.

    The bound holds with probability ``confidence``. Strata with fewer than ``min_examples`` good
    labelled rows are pooled, and the bound applies to the pool as a whole. Subject to the bound,
    rejecting one good row costs as much as keeping ``rejection_cost`` bad rows.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    min_examples: int = 100
    rejection_cost: float = 10.0

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection <= 0.5 and 0 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie in (0, 0.5] and confidence in (0, 1)"
            )


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Return the binomial probability of at most ``successes``, by direct summation.

    Terms over twelve standard deviations from the mean are below double precision and are skipped.
    """
    half_width = 12 * sqrt(trials * p * (1 - p)) + 40
    outcomes = sequence(
        greatest(floor(trials * p - half_width), lit(0)),
        least(ceil(trials * p + half_width), trials),
    )

    def make_accumulator(term: Column, tail: Column, total: Column) -> Column:
        return struct(term.alias("term"), tail.alias("tail"), total.alias("total"))

    def add_term(acc: Column, outcome: Column) -> Column:
        return make_accumulator(
            acc.term * (trials - outcome) / (outcome + 1) * (p / (1 - p)),
            acc.tail + when(outcome <= successes, acc.term).otherwise(0.0),
            acc.total + acc.term,
        )

    initial = make_accumulator(lit(1.0), lit(0.0), lit(0.0))
    return aggregate(outcomes, initial, add_term, lambda acc: acc.tail / acc.total)


def _level_counts(holdout: DataFrame, min_examples: int) -> DataFrame:
    """Count good and bad rows by first rejecting level, per rule and for all rules combined."""
    levels = array_prepend("levels", array_min("levels"))
    counts = (
        holdout.select(
            "stratum", "good", posexplode(levels).alias("rule", "rejected_from")
        )
        .groupBy("stratum", "rule", "rejected_from")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    n_good = F.sum("good").over(Window.partitionBy("stratum", "rule"))
    return counts.withColumn("stratum", when(n_good >= min_examples, col("stratum")))


def select_levels(holdout: DataFrame, guarantee: Guarantee) -> DataFrame:
    """Return the ``certified`` level and each rule's ``chosen`` level per ``stratum``.

    ``holdout`` has the columns ``stratum``, ``good`` and ``levels`` (the first level at which each
    rule rejects the row). Pooled strata have a null ``stratum``. Each rule gets the median of its
    highest-gain certified levels, or 0 if no level has a positive gain or can be certified.
    """
    counts = stage(_level_counts(holdout, guarantee.min_examples))
    significance = (1 - guarantee.confidence) / max(
        counts.select("stratum").distinct().count(), 1
    )

    is_rejected = (col("rejected_from") <= col("level")).cast("int")
    curves = (
        counts.repartition("stratum")
        .withColumn("level", explode(sequence(lit(0), lit(LEVELS))))
        .groupBy("stratum", "rule", "level")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(is_rejected * col("good")).alias("lost"),
            F.sum(is_rejected * col("bad")).alias("caught"),
        )
    )
    p_value = binomial_cdf(col("lost"), col("n_good"), guarantee.false_rejection)
    passing_level = when(
        (col("rule") == _ALL_RULES) & (p_value <= significance), col("level")
    )
    certified = coalesce(
        F.max(passing_level).over(Window.partitionBy("stratum")), lit(0)
    )
    gain = col("caught") - guarantee.rejection_cost * col("lost")
    best_level = when((gain == col("best_gain")) & (gain > 0), col("level"))
    median = get(
        sort_array(collect_list(best_level)), (count(best_level) / 2).cast("int")
    )
    return (
        curves.withColumn("certified", certified)
        .filter((col("rule") != _ALL_RULES) & (col("level") <= col("certified")))
        .withColumn(
            "best_gain", F.max(gain).over(Window.partitionBy("stratum", "rule"))
        )
        .groupBy("stratum", "n_good", "certified", "rule")
        .agg(coalesce(median, lit(0)).alias("level"))
        .groupBy("stratum", "n_good", "certified")
        .agg(sort_array(collect_list(struct("rule", "level")))["level"].alias("chosen"))
    )
