"""Validate, clean and deduplicate a purchase export."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, zeroifnull

from tillstar.errors import DataError
from tillstar.functions.text import normalize_name, parse_yes_no
from tillstar.operators.groups import first_per_key
from tillstar.operators.quantiles import ValueCounts, count_values
from tillstar.preparation.imputation import MedianImputer
from tillstar.quality.purchases import (
    CHECKS,
    check_count_columns,
    raise_on_fatal_values,
)
from tillstar.session import run_concurrently
from tillstar.storage import materialize

log = logging.getLogger(__name__)

YES_NO_COLUMNS = ("subscription_status", "discount_applied")
# This column duplicates discount_applied.
REDUNDANT_COLUMN = "promo_code_used"


@dataclass(frozen=True)
class CleaningReport:
    """Cleaning metrics, computed over all rows of an export."""

    input_rows: int
    kept_rows: int
    missing_ratings: int
    bad_ages: int

    @property
    def repeated_customers(self) -> int:
        """The number of rows dropped by deduplicating on customer."""
        return self.input_rows - self.kept_rows


@dataclass(frozen=True, eq=False)
class CleaningResult:
    """Cleaned purchases, which are cheap to rescan, and their metadata.

    Attributes:
        order_by: the column that defines row order.
        one_per_customer: whether the rows are deduplicated by customer.
        gap_free: whether ``order_by`` is already a contiguous sequence starting at 1.
    """

    rows: DataFrame
    report: CleaningReport
    order_by: str
    one_per_customer: bool
    gap_free: bool


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Convert export headers to snake_case, raising :class:`DataError` if the resulting names collide."""
    names = [normalize_name(name) for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise DataError(f"several columns normalise to {', '.join(duplicates)}")
    return df.toDF(*names)


def normalize_flags(purchases: DataFrame) -> DataFrame:
    """Flag missing ratings, convert Yes/No columns to booleans and drop the redundant promo column if present."""
    flags = {name: parse_yes_no(name) for name in YES_NO_COLUMNS}
    return purchases.withColumns(
        {**flags, "review_rating_imputed": isnull("review_rating")}
    ).drop(REDUNDANT_COLUMN)


def clean(
    raw: DataFrame, order_by: str = "source_row", one_per_customer: bool = True
) -> CleaningResult:
    """Validate an export, impute missing ratings, normalize flags and deduplicate by customer.

    Missing ratings get the category median, falling back to the overall median after category-level imputation.
    Checks and medians are computed before deduplication and share a single pass over the data.
    Rows with out-of-range ages are reported but not dropped.

    Args:
        order_by: the unique integer column that defines row order.
        one_per_customer: whether to keep only each customer's first row.

    Raises:
        DataError: an amount is not positive, or a rating is outside 1 to 5.
    """
    raw = normalize_column_names(raw)
    rating_counts, totals = _count_ratings_and_violations(raw, order_by)
    raise_on_fatal_values(totals)

    def fit_imputer() -> tuple[MedianImputer, float | None]:
        imputer = MedianImputer.from_counts("review_rating", rating_counts)
        return imputer, imputer.overall_median

    def normalize_and_deduplicate() -> tuple[DataFrame, int]:
        if not one_per_customer:
            return normalize_flags(raw), totals["rows"]
        deduplicated = materialize(
            first_per_key(normalize_flags(raw), ["customer_id"], order_by)
        )
        return deduplicated, deduplicated.count()

    (imputer, fallback), (df, row_count) = run_concurrently(
        raw.sparkSession, [fit_imputer, normalize_and_deduplicate]
    )
    report = CleaningReport(
        totals["rows"], row_count, totals["missing_ratings"], totals["bad_ages"]
    )
    log.log(
        (
            logging.WARNING
            if report.bad_ages or report.repeated_customers
            else logging.INFO
        ),
        "cleaned %d rows: %d missing ratings, %d ages outside 18..120, %d rows of repeated customers dropped",
        report.input_rows,
        report.missing_ratings,
        report.bad_ages,
        report.repeated_customers,
    )
    gap_free = totals["first_row"] == 1 and totals["last_row"] == row_count
    return CleaningResult(
        imputer.apply(df, order_by, fallback),
        report,
        order_by,
        one_per_customer,
        gap_free,
    )


def _count_ratings_and_violations(
    raw: DataFrame, order_by: str
) -> tuple[ValueCounts, dict[str, int]]:
    """Compute rating counts per category, the row count, check counts and ``order_by`` bounds in one pass."""
    bounds = (F.min(order_by).alias("first_row"), F.max(order_by).alias("last_row"))
    counts = materialize(
        count_values(
            raw, "review_rating", ["category"], *check_count_columns(), *bounds
        )
    )
    totals = counts.agg(
        F.count("*").alias("size"),
        zeroifnull(F.sum("weight")).alias("rows"),
        *(zeroifnull(F.sum(name)).alias(name) for name in CHECKS),
        F.min("first_row").alias("first_row"),
        F.max("last_row").alias("last_row"),
    ).first()
    return ValueCounts(counts, ("category",), totals["size"]), totals.asDict()
