"""Measures with subtotals and grand totals, using exact or approximate distinct customer counts."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    when,
)

from tillstar.errors import RequestError
from tillstar.measures.definitions import get_measure_expressions, get_measure_inputs
from tillstar.measures.tallies import (
    BASE_AGGREGATES,
    merge_partial_aggregates,
    aggregate_per_customer,
)
from tillstar.operators.groups import coalesce_for_sketching
from tillstar.session import get_shuffle_partitions
from tillstar.warehouse.schema import CUSTOMERS, LOAD_SCHEMA
from tillstar.warehouse.star import Star

# 2 ** 14 registers give a standard error of 0.8% in 16 KB per sketch.
SKETCH_PRECISION = 14
MAX_CELLS_PER_TASK_SETTING = "spark.tillstar.maxCellsPerTask"
MAX_CELLS_PER_TASK = 500_000


def compute_measures_with_subtotals(
    star: Star, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Measures for every subset of the ``by`` columns, each row worked out from its own purchases alone.

    A column that is totalled over is null and sets its bit of ``total_level``; the last column has bit 1.

    A cube with distinct counts would shuffle every purchase once per level. Here each customer's cells are
    brought together once, and all levels are formed where they lie. A customer's own attributes split nobody,
    so they are joined after that and totalled by plain addition. A task holds the cells that it forms in memory,
    so the number of tasks follows the number of purchases.
    """
    agg_names = get_measure_inputs(measures)
    if not BASE_AGGREGATES.keys() >= set(agg_names):
        raise RequestError(
            "subtotals are limited to measures that depend on a group's own purchases alone"
        )
    grouping_bits = {
        column: 2**position for position, column in enumerate(reversed(by))
    }
    customer_dims = {
        column: bit
        for column, bit in grouping_bits.items()
        if column in LOAD_SCHEMA[CUSTOMERS].columns
    }
    purchase_dims = {
        column: bit
        for column, bit in grouping_bits.items()
        if column not in customer_dims
    }

    max_cells = int(
        star.spark.conf.get(MAX_CELLS_PER_TASK_SETTING, str(MAX_CELLS_PER_TASK))
    )
    purchase_count = star.fact.count()
    min_tasks = min(
        star.spark.sparkContext.defaultParallelism, get_shuffle_partitions(star.spark)
    )
    num_salts, num_tasks = (
        max(math.ceil(purchase_count * fanout / max_cells), min_tasks)
        for fanout in (1, 2 ** len(purchase_dims))
    )

    # Salt and pre-aggregate to limit skew: even the most frequent customer is reduced to a few rows.
    salted = star.purchases(*purchase_dims).withColumn(
        "_share", pmod(F.hash("purchase_id"), num_salts)
    )
    partials = aggregate_per_customer(
        salted.repartitionById(num_salts, "_share"),
        ["_share", *purchase_dims],
        agg_names,
    )
    partials = partials.drop("_share").repartition(num_tasks, "customer_id")
    expanded = _expand_grouping_sets(
        partials.withColumn("total_level", lit(0)), purchase_dims
    )
    customers = expanded.groupBy("customer_id", "total_level", *purchase_dims).agg(
        *merge_partial_aggregates(agg_names, within_customer=True)
    )
    if customer_dims:
        customers = customers.join(star.customers.hint("merge"), "customer_id", "left")
    groups = customers.groupBy("total_level", *by).agg(
        *merge_partial_aggregates(agg_names)
    )
    totals = (
        _expand_grouping_sets(groups, customer_dims)
        .groupBy("total_level", *by)
        .agg(*merge_partial_aggregates(agg_names))
    )
    return totals.selectExpr("total_level", *by, *get_measure_expressions(measures))


def build_reach_sketches(star: Star, by: Sequence[str]) -> DataFrame:
    """Return the order count and HLL sketches of all and repeat customers per group, excluding null customer ids."""
    purchases = coalesce_for_sketching(
        star.purchases(*by, how="inner").where("customer_id IS NOT NULL")
    )
    repeat_customer_id = when(col("previous_purchases") > 0, col("customer_id"))
    return purchases.groupBy(*by).agg(
        count("*").alias("order_count"),
        hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
        hll_sketch_agg(repeat_customer_id, SKETCH_PRECISION).alias("repeat_customers"),
    )


def estimate_reach_with_subtotals(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate distinct customers for every grouping set of ``by``, merging sketches from any number of loads."""
    estimates = sketches.cube(*by).agg(
        grouping_id().cast("int").alias("total_level"),
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
        hll_sketch_estimate(hll_union_agg("repeat_customers")).alias(
            "repeat_customers_estimate"
        ),
    )
    return estimates.selectExpr("total_level", "* EXCEPT (total_level)")


def _expand_grouping_sets(df: DataFrame, bits: Mapping[str, int]) -> DataFrame:
    """Replicate each row per grouping set, nulling the rolled-up columns and adding their bits to ``total_level``."""
    grouping_ids = [
        sum(subset)
        for size in range(len(bits) + 1)
        for subset in combinations(bits.values(), size)
    ]
    exploded = df.withColumn("_totalled", explode(lit(grouping_ids)))
    masked_cols = {
        column: expr(f"if(_totalled & {bit} = 0, {column}, NULL)")
        for column, bit in bits.items()
    }
    return exploded.withColumns(
        {**masked_cols, "total_level": expr("total_level + _totalled")}
    )
