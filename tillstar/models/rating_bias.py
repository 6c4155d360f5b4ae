"""Product ratings that are corrected for how lenient their raters are.

A rating is modelled as the overall mean plus a customer effect plus a product effect, with a ridge penalty on
both. Given the product effects, each customer's has a closed form. Substituting it leaves a positive definite
system in the product effects alone, which conjugate gradients solve in far fewer passes than updating the two
sides in turn. All vectors are DataFrames; only their dot products leave the cluster.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillstar.errors import ConvergenceError
from tillstar.operators.joins import skew_aware_join
from tillstar.storage import cached, materialize

L2_PENALTY = 10.0
TOLERANCE = 1e-9
MAX_ITERATIONS = 1000
# What the solver keeps per product. The scale is the system's diagonal, which serves as the preconditioner.
_STATE_COLUMNS = (
    "rating_count",
    "mean_rating",
    "scale",
    "effect",
    "residual",
    "direction",
)


def compute_adjusted_ratings(
    fact: DataFrame, penalty: float = L2_PENALTY, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Each product's number and plain mean of given ratings, and the overall mean plus its own effect.

    The system's diagonal outweighs the rest of each row by the penalty, so no effect is further from the solution than
    the largest residual over the penalty. Raises ``ConvergenceError`` unless that falls to ``TOLERANCE``.
    """
    given = fact.where(
        "NOT review_rating_imputed AND customer_id IS NOT NULL AND product_id IS NOT NULL"
    )
    pairs = given.groupBy("customer_id", "product_id").agg(
        count("*").alias("ratings"),
        F.sum("review_rating").cast("double").alias("total"),
    )
    # From here on a customer has at most one row per product, however often it bought.
    customer = Window.partitionBy("customer_id")
    with cached(
        pairs.withColumn(
            "share", col("ratings") / (F.sum("ratings").over(customer) + penalty)
        )
    ) as pairs:
        mean = pairs.selectExpr("coalesce(sum(total) / sum(ratings), 0)").first()[0]
        state = materialize(_init_solver_state(pairs, mean, penalty))
        for _ in range(max_steps):
            state, residual = _conjugate_gradient_step(pairs, state, penalty)
            if residual <= TOLERANCE * penalty:
                break
        else:
            raise ConvergenceError(
                f"effects may still be off by {residual / penalty:g} after {max_steps} steps"
            )
    return state.select(
        "product_id",
        "rating_count",
        "mean_rating",
        (mean + col("effect")).alias("adjusted_rating"),
    )


def _init_solver_state(pairs: DataFrame, mean: float, penalty: float) -> DataFrame:
    excess = col("total") - mean * col("ratings")
    unexplained = excess - col("share") * F.sum(excess).over(
        Window.partitionBy("customer_id")
    )
    products = pairs.withColumn("unexplained", unexplained).groupBy("product_id")
    return products.agg(
        F.sum("ratings").alias("rating_count"),
        expr("sum(total) / sum(ratings) AS mean_rating"),
        (expr("sum(ratings * (1 - share))") + penalty).alias("scale"),
        lit(0.0).alias("effect"),
        F.sum("unexplained").alias("residual"),
    ).selectExpr("*", "residual / scale AS direction")


def _conjugate_gradient_step(
    pairs: DataFrame, state: DataFrame, penalty: float
) -> tuple[DataFrame, float]:
    """One conjugate gradient step, in one pass over the pairs. Also returns the largest residual before the step."""
    pulled = col("share") * F.sum(col("ratings") * col("direction")).over(
        Window.partitionBy("customer_id")
    )
    spread = skew_aware_join(
        pairs, state, ["product_id"], spread_by="customer_id"
    ).withColumn("pulled", pulled)
    products = spread.groupBy("product_id").agg(
        F.sum("pulled").alias("pulled"),
        *(expr(f"first({name}) AS {name}") for name in _STATE_COLUMNS),
    )
    image = (col("rating_count") + penalty) * col("direction") - col("pulled")
    applied = materialize(products.withColumn("image", image))
    dots = applied.selectExpr(
        "sum(residual * residual / scale) AS residual_residual",
        "sum(residual * image / scale) AS residual_image",
        "sum(image * image / scale) AS image_image",
        "sum(direction * image) AS curvature",
        "coalesce(max(abs(residual)), 0) AS largest_residual",
    ).first()
    if dots.largest_residual <= TOLERANCE * penalty:
        return applied, dots.largest_residual
    length = dots.residual_residual / dots.curvature
    # The next residual's norm follows from these sums, which saves a second job.
    turn = max(
        1
        - length
        * (2 * dots.residual_image - length * dots.image_image)
        / dots.residual_residual,
        0,
    )
    residual = col("residual") - length * col("image")
    moved = {
        "effect": col("effect") + length * col("direction"),
        "residual": residual,
        "direction": residual / col("scale") + turn * col("direction"),
    }
    return (
        applied.withColumns(moved).select("product_id", *_STATE_COLUMNS),
        dots.largest_residual,
    )
