"""Measure the rows and revenue that deduplicating by customer would drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, zeroifnull

from tillstar.functions.arithmetic import cents, from_cents

CUSTOMER_ATTRIBUTES = ("age", "gender", "subscription_status")


def repeated_customers(raw: DataFrame, order_by: str = "source_row") -> DataFrame:
    """Summarize customers with multiple rows.

    Returns:
        For each customer, the first row number, the count and revenue of the later rows, and the number of
        distinct attribute combinations.
    """
    amount_cents = zeroifnull(cents("purchase_amount"))
    version_stats = raw.groupBy("customer_id", *CUSTOMER_ATTRIBUTES).agg(
        count("*").alias("rows"),
        F.sum(amount_cents).alias("revenue"),
        F.min(order_by).alias("first_row"),
        min_by(amount_cents, order_by).alias("first_amount"),
    )
    customer_stats = version_stats.groupBy("customer_id").agg(
        F.min("first_row").alias("first_row"),
        (F.sum("rows") - 1).alias("surplus_rows"),
        from_cents(F.sum("revenue") - min_by("first_amount", "first_row")).alias(
            "surplus_revenue"
        ),
        count("*").alias("attribute_versions"),
    )
    return customer_stats.where("surplus_rows > 0")
