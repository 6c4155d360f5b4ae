"""Distributed connected components, implemented with DataFrame operations.

Large-star and small-star steps alternate until each component is a star centred on its smallest node. The number of
rounds is polylogarithmic in the component size (Kiveris et al., "Connected Components in MapReduce and Beyond").
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillstar.llm.frames import materialise
from tillstar.operators.joins import skew_aware_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column ``edge_list`` with its ``component``, the smallest node connected to it.

    The smallest node of each component is omitted, as are isolated nodes. Edges with a null endpoint are ignored.
    """
    src, dst = (edge_list[idx] for idx in range(2))
    oriented_edges = edge_list.where(src != dst).select(
        greatest(src, dst), least(src, dst)
    )
    edges = materialise(oriented_edges.toDF("node", "lower").distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    edges_with_min = skew_aware_join(edges, min_neighbours, ["lower"], spread_by="node")
    return edges_with_min.select("node", coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of those neighbours."""
    edges_with_min = skew_aware_join(
        edges, _min_neighbours(edges), ["node"], spread_by="lower"
    )
    upper_endpoint = when(col("lower") == col("lowest"), col("node")).otherwise(
        col("lower")
    )
    return (
        edges_with_min.select(upper_endpoint, "lowest").toDF("node", "lower").distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("lower", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("degree")
    )
    return degrees.where("is_upper = 1 AND degree > 1").count() == 0
