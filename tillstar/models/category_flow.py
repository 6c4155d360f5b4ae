"""Long-run purchase shares from a Markov chain of customers' observed category transitions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from tillstar.operators.matrices import TILE_SIZE, square_matrix_repeatedly
from tillstar.operators.ordering import prepare_ordered
from tillstar.storage import materialize
from tillstar.warehouse.star import Star

DAMPING_FACTOR = 0.99
TOLERANCE = 1e-12


def count_category_transitions(star: Star) -> DataFrame:
    """Count ``purchases`` per transition from ``source`` to ``category``. ``source`` is null for a first purchase."""
    purchases = star.purchases("category", how="inner").where("customer_id IS NOT NULL")
    ordered = prepare_ordered(
        purchases.select("customer_id", "purchase_id", "category"),
        ["customer_id", "purchase_id"],
    )
    transitions = ordered.previous("source", "category", within=["customer_id"]).rows
    return transitions.groupBy("source", "category").agg(count("*").alias("purchases"))


def compute_stationary_shares(star: Star, damping: float = DAMPING_FACTOR) -> DataFrame:
    """Return each category's outgoing transition count, current share of purchases and stationary share.

    The random walk follows an observed transition with probability ``damping``. Otherwise, or from a category with
    no outgoing transitions, it teleports to a uniformly random category, so the stationary distribution is unique.
    """
    transitions = materialize(count_category_transitions(star))
    outgoing = transitions.where("source IS NOT NULL")
    counts = transitions.selectExpr("category", "purchases", "0 AS moves_out").union(
        outgoing.selectExpr("source", "0", "purchases")
    )
    totals = materialize(
        counts.groupBy("category").agg(
            *(F.sum(name).alias(name) for name in counts.columns[1:])
        )
    )
    num_categories, total_purchases = totals.agg(count("*"), F.sum("purchases")).first()
    categories = materialize(
        prepare_ordered(totals, ["category"], num_categories).row_number("column").rows
    )
    transition_matrix = (
        outgoing.join(
            categories.selectExpr("category AS source", "column AS row", "moves_out"),
            "source",
        )
        .join(categories.select("category", "column"), "category")
        .select(
            "row",
            "column",
            (damping * col("purchases") / col("moves_out")).alias("value"),
        )
    )
    visits = materialize(
        _compute_expected_visits(transition_matrix, num_categories, damping)
    )
    return categories.join(visits, "column").select(
        "category",
        "moves_out",
        try_divide("purchases", lit(total_purchases).cast("double")).alias(
            "current_share"
        ),
        (col("value") / visits.agg(F.sum("value")).scalar()).alias("long_run_share"),
    )


def _compute_expected_visits(
    transition_matrix: DataFrame, num_categories: int, damping: float
) -> DataFrame:
    """Compute expected visits to each ``column`` before the first teleport, with one walk starting per category.

    Teleportation is uniform, so the stationary shares are proportional to these visits. An auxiliary state 0 has a
    self-loop and starts new walks at every step, so its row of the nth matrix power is the sum of the first n steps.
    Truncation omits a fraction ``damping ** n`` of the visits, so the number of squarings is independent of the data.
    """
    auxiliary_row = transition_matrix.sparkSession.range(num_categories + 1).selectExpr(
        "0L", "id", "1D"
    )
    num_squarings = math.ceil(math.log2(math.log(TOLERANCE, damping)))
    power = square_matrix_repeatedly(
        transition_matrix.union(auxiliary_row),
        num_squarings,
        min(num_categories + 1, TILE_SIZE),
    )
    return power.where("row = 0 AND column > 0")
