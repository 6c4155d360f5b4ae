"""Named queries for CSV import and export, storage layouts, SQL and databases over a data directory's tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import MONEY_TYPE, money_sum
from tillstar.operators.joins import skew_aware_join
from tillstar.operators.ordering import prepare_ordered
from tillstar.sources.catalog import run_sql
from tillstar.sources.csv_archive import restore_csv_files
from tillstar.sources.csv_inference import infer_schemas
from tillstar.sources.layouts import CustomerLayout, SeasonLayout
from tillstar.sources.purchase_csv import read_purchase_files
from tillstar.sources.star_csv import write_star_csv
from tillstar.sources.tables import read_star, read_table
from tillstar.storage import materialize, resolve_output_folder, write_parquet
from tillstar.warehouse.schema import CUSTOMERS, FACT, LOAD_SCHEMA
from tillstar.warehouse.star import Star

PAYMENT_MIX_SQL = """
WITH sales_by_id AS (
    SELECT location_id, payment_id, count(*) AS orders, sum(purchase_amount) AS amount
    FROM fact_purchases
    GROUP BY location_id, payment_id
),
sales_by_name AS (
    SELECT location_name, payment_method, sum(orders) AS order_count, CAST(sum(amount) AS decimal(20,2)) AS revenue
    FROM sales_by_id
    JOIN dim_locations USING (location_id)
    JOIN dim_payment USING (payment_id)
    GROUP BY location_name, payment_method
)
SELECT *,
       CAST(100 * revenue / sum(revenue) OVER (PARTITION BY location_name) AS decimal(5,2)) AS location_share_pct,
       CAST(100 * revenue / sum(revenue) OVER (PARTITION BY payment_method) AS decimal(5,2)) AS method_share_pct
FROM sales_by_name
"""


def read_purchase_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the archived CSV exports into one typed DataFrame in file order, quarantining lines with extra fields."""
    parsed = read_purchase_files(spark, restore_csv_files(spark, data_dir))
    write_parquet(
        parsed.rejected, f"{resolve_output_folder(spark, output_dir)}/rejected_lines"
    )
    return parsed.rows


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each archived CSV export."""
    return infer_schemas(read_table(spark, data_dir, "csv_lines"))


def star_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the warehouse as CSV, read it back, and return every purchase with its dimension attributes."""
    star = read_star(spark, data_dir)
    exported_star = write_star_csv(star, resolve_output_folder(spark, output_dir))
    attributes = (
        "gender",
        "age",
        "item_name",
        "category",
        "location_name",
        "shipping_type",
        "payment_method",
    )
    return exported_star.purchases(
        *attributes, wide=True, keys_from=star.fact
    ).selectExpr(*LOAD_SCHEMA[FACT].columns, *attributes)


def season_layout_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table in a layout organized by season and amount, then query it.

    Returns mid-priced fall and winter purchases that were discounted or made by loyal customers.
    """
    star = read_star(spark, data_dir)
    layout = SeasonLayout(
        spark, f"{resolve_output_folder(spark, output_dir)}/by_season"
    )
    layout.write(star.fact)
    filtered_df = layout.read(["Fall", "Winter"]).where(
        "purchase_amount BETWEEN 50 AND 100 AND (discount_applied OR loyalty_segment IN ('Loyal', 'Brand Advocate'))"
    )
    purchases_df = Star.of(
        {FACT: filtered_df, "dim_products": star["dim_products"]}
    ).purchases("category")
    return purchases_df.select(
        "purchase_id",
        "customer_id",
        "season",
        "category",
        "loyalty_segment",
        "discount_applied",
        "purchase_amount",
    )


def customer_layout_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer-keyed layout and return the numbered purchase history of customers with delete requests."""
    layout = CustomerLayout(
        spark, f"{resolve_output_folder(spark, output_dir)}/by_customer"
    )
    layout.write(read_star(spark, data_dir))
    requests_df = read_table(spark, data_dir, "delete_requests")
    first_requests_df = requests_df.groupBy("customer_id").agg(
        F.min("request_id").alias("request_id")
    )
    customers_df = layout.read(CUSTOMERS).select("customer_id", "age", "gender")
    requesters_df = materialize(first_requests_df.join(customers_df, "customer_id"))
    purchases_df = layout.read(FACT).select(
        "purchase_id", "customer_id", "product_id", "season", "purchase_amount"
    )
    history_df = materialize(
        skew_aware_join(
            purchases_df,
            requesters_df,
            ["customer_id"],
            spread_by="purchase_id",
            how="inner",
        )
    )
    numbered_df = (
        prepare_ordered(history_df, ["customer_id", "purchase_id"])
        .row_number("purchase_number", ["customer_id"])
        .rows
    )
    detail_columns = ("age", "gender", "product_id", "season", "purchase_amount")
    return numbered_df.select(
        "purchase_id", "customer_id", "request_id", "purchase_number", *detail_columns
    )


def warehouse_adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = PAYMENT_MIX_SQL
) -> DataFrame:
    """Run a SQL query against the six warehouse tables. Defaults to the payment mix by location."""
    return run_sql(read_star(spark, data_dir), query)
