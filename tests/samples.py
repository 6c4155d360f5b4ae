"""Helpers for building small test datasets. All customers, products and locations are synthetic."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tillstar.sources.tables import SCHEMAS, read_star, table_path
from tillstar.warehouse.schema import FACT

HEADER = (
    "Customer ID,Age,Gender,Item Purchased,Category,Purchase Amount (USD),Location,Size,Color,Season,Review Rating,"
    "Subscription Status,Shipping Type,Discount Applied,Promo Code Used,Previous Purchases,Payment Method,"
    "Frequency of Purchases"
)
# Nine purchases covering every bucket boundary, both rating imputation cases and one repeat customer.
EXAMPLE_LINES = (
    "1,18,Male,Shirt,Clothing,100,Ohio,M,Red,Spring,1.0,Yes,Express,Yes,Yes,0,Card,Weekly",
    "2,25,Female,Shirt,Clothing,90,Utah,M,Blue,Summer,3.0,No,Standard,No,No,4,Cash,Bi-Weekly",
    "3,26,Male,Boots,Footwear,80,Ohio,L,Black,Spring,3.1,No,Express,No,No,5,Card,Fortnightly",
    "1,18,Male,Shirt,Clothing,30,Ohio,M,Red,Fall,5.0,Yes,Express,No,No,1,Card,Weekly",
    "4,40,Female,Boots,Footwear,80,Iowa,L,Black,Summer,4.0,Yes,Standard,Yes,Yes,14,Wallet,Monthly",
    "5,41,Non-Binary,Jeans,Clothing,60,Utah,S,Blue,Fall,4.1,No,Pickup,No,No,15,Cash,Quarterly",
    "6,60,Male,Sandals,Footwear,50,Ohio,L,Red,Summer,5.0,No,Express,Yes,Yes,29,Card,Every 3 Months",
    "7,61,Female,Jeans,Clothing,40,Iowa,S,Blue,Winter,,Yes,Standard,No,No,30,Wallet,Annually",
    "8,120,Other,Hat,Accessories,20,Utah,M,Green,Winter,,No,Pickup,No,No,100,Cash,Daily",
)

_DEFAULT_PURCHASE = {
    "customer_id": 1,
    "age": 30,
    "gender": "Female",
    "item_purchased": "Shirt",
    "category": "Tops",
    "purchase_amount": 10,
    "location": "Ohio",
    "size": "M",
    "color": "Red",
    "season": "Fall",
    "review_rating": 4.0,
    "subscription_status": "No",
    "shipping_type": "Express",
    "discount_applied": "No",
    "promo_code_used": "No",
    "previous_purchases": 1,
    "payment_method": "Card",
    "frequency_of_purchases": "Monthly",
}
_DEFAULT_CUSTOMER = {
    "age": 30,
    "age_group": "Adult",
    "gender": "Female",
    "subscription_status": False,
}
_DEFAULT_FACT = {
    **dict.fromkeys(
        ("customer_id", "product_id", "location_id", "shipping_id", "payment_id"), 1
    ),
    "size": "M",
    "color": "Red",
    "season": "Fall",
    "review_rating": 4,
    "review_rating_imputed": False,
    "discount_applied": False,
    "purchase_amount": 10,
    "previous_purchases": 1,
    "purchase_frequency_days": 30,
    "estimated_clv": 20,
    "estimated_annual_spend": 120,
    "sentiment_class": "Passive",
    "loyalty_segment": "New",
}
# A valid default row for each table, excluding its first column.
_DEFAULT_ROWS = {
    "raw_purchases": _DEFAULT_PURCHASE,
    "csv_lines": {"file_name": "export.csv"},
    "purchase_feed": {
        "batch_id": 1,
        "purchased_at": datetime(2025, 3, 1, 12),
        "sent_at": datetime(2025, 3, 1, 18),
        **_DEFAULT_PURCHASE,
    },
    "dim_customers": _DEFAULT_CUSTOMER,
    "dim_products": {"item_name": "Shirt", "category": "Tops"},
    "dim_locations": {"location_name": "Ohio"},
    "dim_shipping": {"shipping_type": "Express"},
    "dim_payment": {"payment_method": "Card"},
    FACT: _DEFAULT_FACT,
    "staged_customers": {"customer_id": 1, **_DEFAULT_CUSTOMER},
    "staged_purchases": {"purchase_id": 1, **_DEFAULT_FACT},
    "delete_requests": {},
    "discount_trial": {},
}


def table(spark, table_name, *rows):
    """Create a DataFrame for ``table_name``. Each row overrides a valid default row; default IDs start at 1."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def write_data_dir(data_dir, **tables):
    """Write all tables to ``data_dir``. Omitted dimensions get one default row; other omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        rows = tables.get(table_name, [{}] if table_name.startswith("dim_") else [])
        pq.write_table(
            _to_arrow_table(table_name, rows), table_path(str(data_dir), table_name)
        )
    return str(data_dir)


def create_star_schema(spark, base_dir, purchases, **dimensions):
    """Write a star schema with ``purchases`` as its fact rows and read it back."""
    return read_star(
        spark, write_data_dir(base_dir / "data", fact_purchases=purchases, **dimensions)
    )


def write_feed_file(input_dir, name, *rows):
    """Write purchase feed rows to a Parquet file in a streaming input directory."""
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table("purchase_feed", rows), input_dir / f"{name}.parquet"
    )


def write_csv_dir(csv_dir, **files):
    """Write ``<name>.csv`` with the given lines for each keyword argument."""
    csv_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (csv_dir / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(csv_dir)


def _to_arrow_table(table_name, rows):
    schema = StructType.fromDDL(SCHEMAS[table_name])
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    full_rows = [
        {schema.names[0]: row_id, **_DEFAULT_ROWS[table_name], **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    for row in full_rows:
        row.update(
            {
                column: Decimal(str(row[column]))
                for column in decimal_columns
                if row[column] is not None
            }
        )
    return pa.Table.from_pylist(full_rows, to_arrow_schema(schema))
