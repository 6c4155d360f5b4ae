"""Data quality checks on raw purchases, shared by full exports, uploaded batches and the streaming feed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from tillstar.errors import DataError
from tillstar.warehouse.schema import VALID_AGE, VALID_AMOUNT, VALID_RATING

# Maps each check to the SQL predicate for the rows it flags. Nulls never count as invalid values.
CHECKS = {
    "missing_ratings": "review_rating IS NULL",
    "bad_ages": f"NOT (age {VALID_AGE})",
    "bad_amounts": f"NOT (purchase_amount {VALID_AMOUNT})",
    "bad_ratings": f"NOT (review_rating {VALID_RATING})",
}
# Checks that abort a load, mapped to the rule each one enforces.
FATAL_CHECKS = {
    "bad_amounts": f"purchase_amount {VALID_AMOUNT}",
    "bad_ratings": f"review_rating {VALID_RATING}",
}
IS_FATAL = " OR ".join(CHECKS[name] for name in FATAL_CHECKS)


def check_count_columns() -> list[Column]:
    """Return aggregate expressions that count the rows flagged by each check, aliased to the check names."""
    return [
        expr(f"count_if({predicate}) AS {name}") for name, predicate in CHECKS.items()
    ]


def raise_on_fatal_values(counts: Mapping[str, int]) -> None:
    """Raise a :class:`DataError` listing the fatal checks that failed, if there are any."""
    if violations := [
        f"{counts[name]} rows break {rule}"
        for name, rule in FATAL_CHECKS.items()
        if counts.get(name)
    ]:
        raise DataError("; ".join(violations))


def validate_batches(feed: DataFrame) -> DataFrame:
    """Return each batch's check counts and verdict: ``fail`` on a fatal violation, otherwise ``warn`` or ``pass``."""
    events = feed.dropDuplicates(["event_id"])
    customer_stats = events.groupBy("batch_id", "customer_id").agg(
        count("*").alias("n"), *check_count_columns()
    )
    batch_stats = customer_stats.groupBy("batch_id").agg(
        F.sum("n").alias("row_count"),
        *(F.sum(name).alias(name) for name in CHECKS),
        expr("sum(n - 1) AS duplicate_customers"),
    )
    verdict = (
        when(expr(" + ".join(FATAL_CHECKS)) > 0, "fail")
        .when(expr("bad_ages + duplicate_customers > 0"), "warn")
        .otherwise("pass")
    )
    return batch_stats.withColumn("verdict", verdict)
