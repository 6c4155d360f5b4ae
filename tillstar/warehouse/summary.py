"""A persisted revenue summary by product and season, updated incrementally from corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit

from tillstar.functions.arithmetic import MONEY_TYPE, money_sum
from tillstar.operators.joins import null_safe_join
from tillstar.sources.versions import VersionedStore
from tillstar.storage import materialize
from tillstar.warehouse.merges import get_latest_corrections

SUMMARY = "revenue_summary"
APPLIED_AMOUNTS = "applied_amounts"
_GROUP_COLUMNS = ("product_id", "season")


def refresh_summary(
    store: VersionedStore, fact: DataFrame, staged: DataFrame
) -> DataFrame:
    """Apply staged corrections to the summary of the uncorrected ``fact`` table and return the updated summary.

    The first call builds and stores the summary; later calls only apply deltas. The amount applied for each
    corrected purchase is committed with the summary, so replaying a correction is idempotent.
    """
    if SUMMARY not in store:
        empty_applied = fact.selectExpr(
            "purchase_id", "purchase_amount AS applied_amount"
        ).where("false")
        store.commit(
            replace={SUMMARY: _summarize(fact), APPLIED_AMOUNTS: empty_applied}
        )
    applied = store.read(APPLIED_AMOUNTS)
    changes = materialize(
        fact.select("purchase_id", *_GROUP_COLUMNS, "purchase_amount")
        .join(get_latest_corrections(staged).drop("new_rating"), "purchase_id")
        .join(applied, "purchase_id", "left")
        .withColumn("applied_amount", coalesce("applied_amount", "purchase_amount"))
        .where("new_amount != applied_amount")
    )
    deltas = changes.groupBy(*_GROUP_COLUMNS).agg(
        expr(
            "sum(int(new_amount != purchase_amount) - int(applied_amount != purchase_amount)) AS more_changed"
        ),
        expr("sum(new_amount - applied_amount) AS more_revenue"),
    )
    refreshed = null_safe_join(store.read(SUMMARY), deltas, _GROUP_COLUMNS).selectExpr(
        *_GROUP_COLUMNS,
        "order_count",
        "revenue_before",
        "changed_orders + coalesce(more_changed, 0) AS changed_orders",
        f"CAST(revenue_after + coalesce(more_revenue, 0) AS {MONEY_TYPE}) AS revenue_after",
    )
    new_applied = applied.join(changes, "purchase_id", "left_anti").union(
        changes.select("purchase_id", "new_amount")
    )
    store.commit(replace={SUMMARY: refreshed, APPLIED_AMOUNTS: new_applied})
    return store.read(SUMMARY)


def _summarize(fact: DataFrame) -> DataFrame:
    revenue = money_sum("purchase_amount")
    return fact.groupBy(*_GROUP_COLUMNS).agg(
        count("*").alias("order_count"),
        revenue.alias("revenue_before"),
        lit(0).cast("bigint").alias("changed_orders"),
        revenue.alias("revenue_after"),
    )
