"""Delete dimension rows on request while preserving referential integrity.

Earlier versions and quarantine tables may still contain the deleted rows. For erasure requests, expire those too.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, lit, zeroifnull

from tillstar.errors import DataError
from tillstar.functions.arithmetic import money_or_zero, money_sum
from tillstar.operators.joins import (
    skew_aware_join,
    make_shared_salting,
    hint_shuffle_if_large,
)
from tillstar.storage import materialize
from tillstar.warehouse.members import (
    MEMBER_KEY,
    count_member_references,
    get_referenced_members,
)
from tillstar.warehouse.schema import CUSTOMERS, FACT, LOOKUP_DIMENSIONS
from tillstar.warehouse.star import Star
from tillstar.warehouse.versioned import Warehouse

CUSTOMER_LOG = "customer_deletions"
MEMBER_LOG = "member_deletions"


def delete_customers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete the requested customers and their purchases in one version, and return the deletion log."""
    star = warehouse.star
    request_counts = (
        requests.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(count("*").alias("request_count"))
    )
    request_counts = materialize(request_counts)
    customer_ids = request_counts.select("customer_id")
    salting = make_shared_salting(star.fact, ["customer_id"])
    purchases_by_customer = _filter_purchases(
        star, customer_ids, "left_semi", salting
    ).groupBy("customer_id")
    sales = purchases_by_customer.agg(
        count("*").alias("orders"), money_sum("purchase_amount").alias("spend")
    )
    matched_customers = _filter_customers(star, customer_ids, "left_semi").selectExpr(
        "customer_id", "'deleted' AS outcome"
    )
    log = (
        request_counts.join(
            hint_shuffle_if_large(matched_customers), "customer_id", "left"
        )
        .join(hint_shuffle_if_large(sales), "customer_id", "left")
        .select(
            "customer_id",
            "request_count",
            coalesce("outcome", lit("not_found")).alias("outcome"),
            zeroifnull("orders").alias("purchases_deleted"),
            money_or_zero("spend").alias("revenue_deleted"),
        )
    )
    warehouse.commit(
        replace={
            CUSTOMERS: _filter_customers(star, customer_ids, "left_anti"),
            FACT: _filter_purchases(star, customer_ids, "left_anti", salting),
            CUSTOMER_LOG: log,
        }
    )
    _verify_customers_deleted(warehouse.star, customer_ids, salting)
    return warehouse.read(CUSTOMER_LOG)


def delete_unused_members(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete the requested products, locations, shipping types and payment methods that no purchase references.

    Returns a log with each member's ``outcome``: ``deleted``, ``refused`` or ``not_found``.
    """
    star = warehouse.star
    existing_members = (
        star[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS member_id",
            "true AS found",
        )
        for table in LOOKUP_DIMENSIONS
    )
    log = materialize(
        get_referenced_members(requests)
        .distinct()
        .join(reduce(DataFrame.union, existing_members), MEMBER_KEY, "left")
        .join(count_member_references(star.fact), MEMBER_KEY, "left")
        .selectExpr(
            *MEMBER_KEY,
            "coalesce(uses, 0) AS blocking_purchases",
            "CASE WHEN found IS NULL THEN 'not_found' WHEN uses > 0 THEN 'refused' ELSE 'deleted' END AS outcome",
        )
    )
    updated_dimensions = {}
    for table in LOOKUP_DIMENSIONS:
        deleted_ids = (
            log.where(f"outcome = 'deleted' AND table_name = '{table.name}'")
            .select("member_id")
            .toDF(table.key)
        )
        updated_dimensions[table.name] = star[table.name].join(
            deleted_ids, table.key, "left_anti"
        )
    warehouse.commit(replace={**updated_dimensions, MEMBER_LOG: log})
    return warehouse.read(MEMBER_LOG)


def _filter_customers(star: Star, customer_ids: DataFrame, how: str) -> DataFrame:
    return star.customers.join(hint_shuffle_if_large(customer_ids), "customer_id", how)


def _filter_purchases(
    star: Star, customer_ids: DataFrame, how: str, salting: Callable[[], Column]
) -> DataFrame:
    filtered = skew_aware_join(
        star.fact,
        customer_ids,
        ["customer_id"],
        spread_by="purchase_id",
        how=how,
        growing=True,
        salting=salting,
    )
    return filtered.select(*star.fact.columns)


def _verify_customers_deleted(
    star: Star, customer_ids: DataFrame, salting: Callable[[], Column]
) -> None:
    customers = _filter_customers(star, customer_ids, "left_semi").select("customer_id")
    if remaining_count := customers.union(
        _filter_purchases(star, customer_ids, "left_semi", salting).select(
            "customer_id"
        )
    ).count():
        raise DataError(f"{remaining_count} rows of removed customers are still stored")
