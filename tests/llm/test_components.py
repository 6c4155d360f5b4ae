"""Tests for connected components and bucketed similarity grouping against an all-pairs union-find reference."""

import itertools
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_rows
from tests.llm.corpus import reference_components
from tillstar.llm.buckets import PairComparator, group_similar
from tillstar.llm.components import connected_components


def expected_rows(nodes, edges):
    return sorted(
        (node, component)
        for node, component in reference_components(nodes, edges).items()
        if node != component
    )


def test_handles_long_chain_star_self_loops_and_nulls(spark):
    chain = list(itertools.pairwise(random.Random(1).sample(range(-30, 30), 60)))
    edges = [
        *chain,
        *chain[:5],
        *((leaf, 700) for leaf in range(100, 900)),
        (1000, 1000),
    ]
    result = connected_components(
        spark.createDataFrame([*edges, (5, None)], "a long, b long")
    )
    assert collect_sorted_rows(result) == expected_rows(range(-30, 1001), edges)


def test_finds_edges_between_non_leader_nodes_across_tiles(spark):
    rng = random.Random(2)
    values = {node: rng.randrange(400) for node in range(150)}
    buckets = [range(120), *(rng.sample(range(150), size) for size in (1, 2, 3, 40))]
    items = spark.createDataFrame(values.items(), "node long, content int").withColumn(
        "sketch", lit(0)
    )
    comparator = PairComparator(
        load=lambda nodes: items.join(nodes, "node"),
        plausible=lambda left, right: left == right,
        similar=lambda left, right: F.abs(left - right) <= 1,
    )
    members = [
        (bucket_id, node) for bucket_id, bucket in enumerate(buckets) for node in bucket
    ]
    result = group_similar(
        spark.createDataFrame(members, "bucket long, node long"),
        comparator,
        tile_side=7,
    )
    pairs = (pair for bucket in buckets for pair in itertools.combinations(bucket, 2))
    edges = [(src, dst) for src, dst in pairs if abs(values[src] - values[dst]) <= 1]
    assert collect_sorted_rows(
        result.where("node != component"), "node", "component"
    ) == expected_rows(values, edges)


def test_pooled_buckets_with_length_based_leaders_match_brute_force(spark):
    rng = random.Random(3)
    values = {node: rng.randrange(150) for node in range(200)}
    items = spark.createDataFrame(values.items(), "node long, content int").selectExpr(
        "*", "content DIV 5 AS sketch"
    )
    comparator = PairComparator(
        load=lambda nodes: items.join(nodes, "node"),
        plausible=lambda left, right: F.abs(left - right) <= 1,
        similar=lambda left, right: F.abs(left - right) <= 1,
        length=lambda sketch: sketch,
        exhaustive=True,
    )
    members = [
        (bucket_id, node)
        for node, value in values.items()
        for bucket_id in range(value, value + 30)
    ]
    result = group_similar(
        spark.createDataFrame(members, "bucket long, node long"),
        comparator,
        tile_side=7,
    )
    edges = [
        (src, dst)
        for src, dst in itertools.combinations(values, 2)
        if abs(values[src] - values[dst]) <= 1
    ]
    assert collect_sorted_rows(
        result.where("node != component"), "node", "component"
    ) == expected_rows(values, edges)
