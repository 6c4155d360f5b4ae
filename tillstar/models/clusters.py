"""K-means customer segmentation on recency, frequency and order value."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, max_by

from tillstar.errors import ConvergenceError
from tillstar.storage import materialize

# Customer features before standardization.
FEATURE_EXPRESSIONS = ("recency_days", "frequency", "ln(order_value)")
CANDIDATES_PER_CENTROID = 4
MAX_ITERATIONS = 300
# Squared distances below this threshold are treated as rounding error.
DISTANCE_EPSILON = 1e-20
_COORDINATE_COLUMNS = [f"x{axis}" for axis in range(len(FEATURE_EXPRESSIONS))]


@dataclass(frozen=True, eq=False)
class ClusteringResult:
    """Customers with their ``cluster_id``, and each cluster's size and centroid in the original units."""

    customers: DataFrame
    centres: DataFrame


def cluster_customers(
    fact: DataFrame,
    num_clusters: int = 6,
    tolerance: float = 0.01,
    seed: int = 0,
    max_passes: int = MAX_ITERATIONS,
) -> ClusteringResult:
    """Cluster customers with Lloyd's algorithm until at most a ``tolerance`` fraction would be reassigned.

    Centroids are initialized from all customers with greedy k-means++. Raises ``ConvergenceError`` if the algorithm
    does not converge within ``max_passes`` iterations.
    """
    customers = materialize(
        fact.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            avg("purchase_frequency_days").alias("recency_days"),
            F.max("previous_purchases").alias("frequency"),
            F.expr("double(sum(purchase_amount)) / count(*) AS order_value"),
        )
    )
    points, num_customers = _standardize_features(customers)
    centroids = (
        _init_centroids(points, num_clusters, seed)
        if num_customers
        else np.zeros((num_clusters, len(FEATURE_EXPRESSIONS)))
    )
    centroids = _fit_centroids(points, centroids, tolerance * num_customers, max_passes)

    assignments = points.selectExpr(
        *customers.columns, f"{_nearest_centroid_sql(centroids)} AS cluster_id"
    )
    cluster_summary = assignments.groupBy("cluster_id").agg(
        count("*").alias("customers"),
        avg("recency_days").alias("recency_days"),
        avg("frequency").alias("frequency"),
        F.expr("exp(avg(ln(order_value))) AS order_value"),
    )
    return ClusteringResult(assignments, cluster_summary)


def _standardize_features(customers: DataFrame) -> tuple[DataFrame, int]:
    num_customers, *moments = customers.selectExpr(
        "count(*)",
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in FEATURE_EXPRESSIONS),
    ).first()
    scaled_exprs = (
        (
            f"({expr} - {mean!r}D) / {stddev!r}D AS {name}"
            if (stddev or 0) ** 2 > DISTANCE_EPSILON
            else f"0D AS {name}"
        )
        for name, expr, (mean, stddev) in zip(
            _COORDINATE_COLUMNS, FEATURE_EXPRESSIONS, moments
        )
    )
    return customers.selectExpr("*", *scaled_exprs), num_customers


def _fit_centroids(
    points: DataFrame, centroids: np.ndarray, max_reassignments: float, max_passes: int
) -> np.ndarray:
    """Update centroids until at most ``max_reassignments`` points would change cluster. Runs one job per iteration."""
    prev_centroids = None
    for _ in range(max_passes):
        assignments = points.selectExpr(
            *_COORDINATE_COLUMNS,
            f"{_nearest_centroid_sql(centroids)} AS cluster",
            f"{'0' if prev_centroids is None else _nearest_centroid_sql(prev_centroids)} AS cluster_before",
            f"array_min({_squared_distances_sql(centroids)}) AS distance",
        )
        cluster_stats = assignments.groupBy("cluster").agg(
            array(*map(avg, _COORDINATE_COLUMNS)).alias("mean"),
            F.expr("count_if(cluster != cluster_before) AS arrivals"),
            F.max("distance").alias("reach"),
            array(*(max_by(name, "distance") for name in _COORDINATE_COLUMNS)).alias(
                "farthest"
            ),
        )
        cluster_stats = cluster_stats.collect()
        widest_cluster = max(cluster_stats, key=lambda row: row.reach, default=None)
        empty_clusters = set(range(1, len(centroids) + 1)) - {
            row.cluster for row in cluster_stats
        }
        if (
            empty_clusters
            and widest_cluster
            and widest_cluster.reach > DISTANCE_EPSILON
        ):
            prev_centroids = None
            centroids[min(empty_clusters) - 1] = widest_cluster.farthest
        elif (
            prev_centroids is not None
            and sum(row.arrivals for row in cluster_stats) <= max_reassignments
        ):
            return prev_centroids
        else:
            prev_centroids = centroids.copy()
            for row in cluster_stats:
                centroids[row.cluster - 1] = row.mean
    raise ConvergenceError(f"the clusters had not settled after {max_passes} passes")


def _squared_distances_sql(centroids: np.ndarray) -> str:
    diffs_by_centroid = (
        [f"({name} - {value!r}D)" for name, value in zip(_COORDINATE_COLUMNS, centroid)]
        for centroid in centroids.tolist()
    )
    return f"array({', '.join(' + '.join(f'{diff} * {diff}' for diff in diffs) for diffs in diffs_by_centroid)})"


def _nearest_centroid_sql(centroids: np.ndarray) -> str:
    distances_sql = _squared_distances_sql(centroids)
    return f"int(array_position({distances_sql}, array_min({distances_sql})))"


def _init_centroids(points: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    """Initialize centroids with greedy k-means++.

    Each round samples candidates weighted by squared distance to the nearest centroid, and keeps the one that
    minimizes the total cost. Sampling uses exponential variates derived from customer id hashes, so it does not
    depend on partitioning.
    """
    centroids = np.empty((0, len(FEATURE_EXPRESSIONS)))
    for centroid_idx in range(num_clusters):
        min_distance_sql = (
            f"array_min({_squared_distances_sql(centroids)})"
            if centroid_idx
            else "double(NULL)"
        )
        weighted_points = points.withColumn("gap", F.expr(min_distance_sql))
        hash_exprs = (
            f"xxhash64(customer_id, {seed}, {centroid_idx}, {candidate_idx})"
            for candidate_idx in range(CANDIDATES_PER_CENTROID)
        )
        uniform_exprs = (
            f"(pmod({hash_expr}, {2**52}) + 0.5D)" for hash_expr in hash_exprs
        )
        sampling_keys = (
            f"-ln({uniform_expr} / {2**52}) / (coalesce(gap, 1) + {DISTANCE_EPSILON}D)"
            for uniform_expr in uniform_exprs
        )
        candidates = np.array(
            weighted_points.selectExpr(
                *(
                    f"min_by(array({', '.join(_COORDINATE_COLUMNS)}), {key})"
                    for key in sampling_keys
                )
            ).first()
        )
        cost_exprs = (
            f"sum(least(gap, {_squared_distances_sql(candidate[None])}[0]))"
            for candidate in candidates
        )
        costs = weighted_points.selectExpr(*cost_exprs).first()
        centroids = np.vstack([centroids, candidates[np.argmin(costs)]])
    return centroids
