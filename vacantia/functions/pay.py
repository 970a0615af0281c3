"""Annual pay: rate conversion, validation, banding and summary statistics."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, contains, lit, lower, nvl2, when

PAY_COLUMN = "salary_mid_annual"

# Pay periods per working year, by keyword in the pay frequency. The first matching key is used.
PERIODS_PER_YEAR = {"hour": 2080, "day": 260, "daily": 260}

# Exclusive upper bound of annual pay for each band.
BAND_LIMITS = {
    "Entry Level": 40_000,
    "Mid Level": 70_000,
    "Senior Level": 100_000,
    "Director Level": 150_000,
}
TOP_BAND = "Executive Level"
UNKNOWN_BAND = "Unknown"


def periods_per_year(
    frequency: Column | str, periods: Mapping[str, float] = PERIODS_PER_YEAR
) -> Column:
    """Return the factor that annualises a pay rate. Unknown or null frequencies default to 1."""
    text = lower(frequency)
    factors = [
        when(contains(text, lit(keyword)), count) for keyword, count in periods.items()
    ]
    return coalesce(*factors, lit(1))


def pay_band(pay: Column, limits: Mapping[str, float] = BAND_LIMITS) -> Column:
    """Return the first band whose limit exceeds the pay. Upper limits are exclusive."""
    bands = [when(pay < limit, band) for band, limit in limits.items()]
    return coalesce(*bands, nvl2(pay, lit(TOP_BAND), lit(UNKNOWN_BAND)))


def valid_pay() -> Column:
    """Return the annual pay if positive, otherwise null so that aggregates skip it."""
    pay = col(PAY_COLUMN)
    return when(pay > 0, pay)


def pay_statistics() -> list[Column]:
    """Return aggregates ``valid_pay_rows``, ``avg_salary``, ``min_salary`` and ``max_salary``."""
    pay = valid_pay()
    return [
        F.count(pay).alias("valid_pay_rows"),
        avg(pay).alias("avg_salary"),
        F.min(pay).alias("min_salary"),
        F.max(pay).alias("max_salary"),
    ]


def round_mean(column: str = "avg_salary") -> Column:
    """Round a mean to six decimals so that floating-point summation order cannot affect ranks."""
    return F.round(column, 6)
