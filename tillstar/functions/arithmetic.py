"""Sums, ratios and percentages. Money is never stored as a float, so totals are exact and rounded only once."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide

MONEY_TYPE = "decimal(20,2)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def cents_type() -> str:
    """Return the SQL type for integer cents. Uses decimal outside ANSI mode, where bigint sums overflow silently."""
    return (
        "bigint"
        if SparkSession.active().conf.get("spark.sql.ansi.enabled").lower() == "true"
        else "decimal(20,0)"
    )


def cents(amount: Column | str) -> Column:
    """Convert a scale-2 decimal to integer cents, which Spark adds and compares about twice as fast."""
    return (as_column(amount) * 100).cast(cents_type())


def from_cents(amount_cents: Column | str) -> Column:
    """Convert integer cents to ``MONEY_TYPE``."""
    return (as_column(amount_cents) * expr("0.01BD")).cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a scale-2 decimal column, or null if it has no non-null values."""
    return from_cents(F.sum(cents(amount)))


def money_or_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning 0 for a zero denominator or a null operand."""
    return coalesce(
        try_divide(as_column(numerator).cast("double"), denominator), lit(0.0)
    )


def rounded_mean(value: Column | str, result_type: str) -> Column:
    """Return the mean of a scale-2 decimal column, rounded half up to ``result_type``.

    ``avg`` would first round the mean to six decimal places, which can change the final result by a cent.
    """
    return try_divide(money_sum(value), count(value)).cast(result_type)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half away from zero to two decimal places."""
    return try_divide(as_column(part).cast(MONEY_TYPE) * 100, total).cast(
        "decimal(5,2)"
    )
