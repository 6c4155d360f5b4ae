"""Cluster candidate buckets into groups of verified near duplicates without enumerating every pair.

Each member is first compared only with its bucket's leader, which connects a near-duplicate cluster in linear time.
After that, only pairs that span different groups can affect the result, and all of those are compared in tiles.
The resulting groups are identical to those from an all-pairs comparison within each bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillstar.llm.components import connected_components
from tillstar.llm.frames import materialise
from tillstar.operators.joins import skew_aware_join, drop_singleton_keys

TILE_SIZE = 256
# Verify a sample of one pair per node first if it is smaller than this fraction of the remaining pairs.
TRIAL_SHARE = 0.25
# A bucket with more members than this also gets a leader for each length.
LARGE_BUCKET_SIZE = 16
# Maximum number of preceding buckets tracked per member, used to skip pairs already generated in one of them.
MAX_TRACKED_BUCKETS = 8


@dataclass(frozen=True)
class PairComparator:
    """A two-stage comparison of nodes. A pair matches if both predicates, which must be symmetric, are true.

    Attributes:
        load: returns ``node``, a small ``sketch`` and the full ``content`` for a DataFrame of nodes.
        plausible: a cheap prefilter on two sketches.
        similar: the exact similarity check on two contents.
        length: extracts the length from a sketch, for clusters that span many lengths. Affects performance only.
        exhaustive: whether every matching pair shares a bucket, so that merging buckets cannot add matches.
    """

    load: Callable[[DataFrame], DataFrame]
    plausible: Callable[[Column, Column], Column]
    similar: Callable[[Column, Column], Column]
    length: Callable[[Column], Column] | None = None
    exhaustive: bool = False


def group_similar(
    members: DataFrame, comparison: PairComparator, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Group the similar nodes in ``members``, a DataFrame of ``bucket`` and ``node``.

    Returns the loaded rows of the nodes that share a bucket, each with its ``component``: the smallest node in its
    connected component.
    """
    candidates = materialise(
        drop_singleton_keys(members, ["bucket"], spread_by="node", size="size")
    )
    nodes = candidates.groupBy("node").agg(F.sum("size").alias("company"))
    leaders = _select_leaders(candidates.join(nodes, "node"), "bucket")
    non_leaders = materialise(
        skew_aware_join(candidates, leaders, ["bucket"], spread_by="node").where(
            "node != leader"
        )
    )

    node_data = materialise(comparison.load(nodes.select("node")))
    leader_pairs = non_leaders.select("node", "leader")
    if comparison.length:
        lengths = node_data.select(
            "node", comparison.length(col("sketch")).alias("length")
        )
        leader_pairs = leader_pairs.union(
            _pairs_by_length(
                candidates.where(col("size") > LARGE_BUCKET_SIZE).join(lengths, "node")
            )
        )
    groups = connected_components(_verify_pairs(leader_pairs, node_data, comparison))
    assignments = non_leaders.where("size > 2").join(groups, "node", "left")
    assignments = assignments.select(
        "bucket", "node", coalesce("component", "node").alias("group")
    )
    if comparison.exhaustive:
        assignments = _merge_buckets(assignments)
    remaining_pairs = _pairs_across_groups(
        assignments, node_data.select("node", "sketch"), comparison, tile_side
    )
    remaining_pairs = materialise(remaining_pairs.toDF("one", "other").distinct())
    # A cluster still fragmented after the leader pass has quadratically many edges, but a few are enough to connect it.
    sampled_pairs = materialise(_one_pair_per_node(remaining_pairs))
    if sampled_pairs.count() < TRIAL_SHARE * remaining_pairs.count():
        groups = connected_components(
            groups.union(_verify_pairs(sampled_pairs, node_data, comparison))
        )
        remaining_pairs = _filter_unconnected_pairs(remaining_pairs, groups)
    groups = connected_components(
        groups.union(_verify_pairs(remaining_pairs, node_data, comparison))
    )
    return node_data.join(groups, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def hamming_distance(left: Column, right: Column, bits: int) -> Column:
    """Count the differing bits between two arrays of longs, each ``bits`` bits long."""
    return sum(bit_count(left[idx].bitwiseXOR(right[idx])) for idx in range(bits // 64))


def _select_leaders(members: DataFrame, *keys: str) -> DataFrame:
    """Select the node with the most bucket collisions as each key's ``leader``, since it is likely the original."""
    return members.groupBy(*keys).agg(
        max_by("node", struct("company", "node")).alias("leader")
    )


def _pairs_by_length(members: DataFrame) -> DataFrame:
    """Pair each member with the leader for its bucket and length, and each leader with the next shorter one.

    Copies truncated at different lengths form a similarity chain, so no single leader matches most of them.
    """
    members = materialise(
        members.withColumn("company", F.sum("size").over(Window.partitionBy("node")))
    )
    leaders = _select_leaders(members, "bucket", "length")
    shorter_leader = lag("leader").over(Window.partitionBy("bucket").orderBy("length"))
    same_length_pairs = skew_aware_join(
        members, leaders, ["bucket", "length"], spread_by="node", growing=True
    ).select("node", "leader")
    return same_length_pairs.union(leaders.select("leader", shorter_leader)).where(
        "node != leader"
    )


def _find_multi_group_buckets(placed: DataFrame) -> DataFrame:
    """Return each multi-group bucket with its ``largest`` group, member count and count outside that group."""
    largest_group = F.max(struct("count", "group"))
    member_count = F.sum("count")
    outside_count = (member_count - largest_group["count"]).alias("outsiders")
    by_bucket = placed.groupBy("bucket", "group").count().groupBy("bucket")
    return by_bucket.agg(
        largest_group["group"].alias("largest"),
        member_count.alias("members"),
        outside_count,
    ).where("outsiders > 0")


def _merge_buckets(placed: DataFrame) -> DataFrame:
    """Merge buckets that have the same largest group, where doing so reduces the number of pairs to compare.

    Otherwise a node outside a large group would be compared with that group again in every bucket they share.
    """
    placed = materialise(placed)
    members_with_stats = materialise(
        skew_aware_join(
            placed,
            _find_multi_group_buckets(placed),
            ["bucket"],
            spread_by="node",
            how="inner",
            growing=True,
        )
    )
    nodes = members_with_stats.groupBy("largest", "node", "group").agg(
        F.sum("members").alias("partners")
    )
    is_outside_largest = col("group") != col("largest")
    should_merge = count_if(is_outside_largest) * count("*") < F.sum(
        when(is_outside_largest, col("partners"))
    )
    merged_bucket_ids = nodes.groupBy("largest").agg(
        when(should_merge, xxhash64("largest")).alias("pool")
    )
    merged = skew_aware_join(
        members_with_stats,
        merged_bucket_ids,
        ["largest"],
        spread_by="node",
        growing=True,
    )
    return materialise(
        merged.select(
            coalesce("pool", "bucket").alias("bucket"), "node", "group"
        ).distinct()
    )


def _pairs_across_groups(
    placed: DataFrame, sketches: DataFrame, comparison: PairComparator, tile_side: int
) -> DataFrame:
    """Return each bucket's prefiltered cross-group pairs. Pairs within its largest group are never generated."""
    tile_grids = _find_multi_group_buckets(placed).select(
        "bucket",
        "largest",
        ceil(col("outsiders") / tile_side).alias("rows"),
        ceil(col("members") / tile_side).alias("columns"),
    )
    candidates = skew_aware_join(
        placed, tile_grids, ["bucket"], spread_by="node", how="inner"
    ).join(sketches, "node")
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("bucket")
        .rowsBetween(-MAX_TRACKED_BUCKETS, -1)
    )
    candidates = materialise(
        candidates.withColumn("earlier", collect_list("bucket").over(preceding_window))
    )
    is_outside_largest = col("group") != col("largest")

    def assign_tiles(
        members: DataFrame, side: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return members.select(
            "bucket",
            pmod(xxhash64("node"), hash_axis).alias(hash_axis),
            explode(sequence(lit(0), col(replicate_axis) - 1)).alias(replicate_axis),
            struct(
                "node",
                "group",
                "sketch",
                "earlier",
                is_outside_largest.alias("outside"),
            ).alias(side),
        )

    tiles = assign_tiles(
        candidates.where(is_outside_largest), "one", "rows", "columns"
    ).join(
        assign_tiles(candidates, "other", "columns", "rows").hint("shuffle_hash"),
        ["bucket", "rows", "columns"],
    )
    pairs = tiles.where(
        "one.group != other.group AND (NOT other.outside OR one.node < other.node)"
    )
    passes_prefilter = comparison.plausible(col("one.sketch"), col("other.sketch"))
    # A pair is emitted for the first bucket its nodes share, so later buckets can skip it.
    return pairs.where(
        passes_prefilter & ~arrays_overlap("one.earlier", "other.earlier")
    ).select("one.node", "other.node")


def _one_pair_per_node(pairs: DataFrame) -> DataFrame:
    symmetric_pairs = pairs.selectExpr(
        "stack(2, one, other, other, one) AS (one, other)"
    )
    return symmetric_pairs.groupBy("one").agg(
        min_by("other", xxhash64("one", "other")).alias("other")
    )


def _filter_unconnected_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    with_groups = pairs
    for side, other_side in (("one", "other"), ("other", "one")):
        with_groups = skew_aware_join(
            with_groups,
            groups.toDF(side, f"{side}_group"),
            [side],
            spread_by=other_side,
            keys_from=pairs,
        )
    return with_groups.where(
        "coalesce(one_group, one) != coalesce(other_group, other)"
    ).select("one", "other")


def _verify_pairs(
    pairs: DataFrame, node_data: DataFrame, comparison: PairComparator
) -> DataFrame:
    """Return the ``pairs`` that match. Sketches are compared first because full content is shuffled once per pair."""
    matches = pairs = materialise(pairs.toDF("one", "other").distinct())
    for column, predicate in (
        ("sketch", comparison.plausible),
        ("content", comparison.similar),
    ):
        for side, other_side in (("one", "other"), ("other", "one")):
            side_data = node_data.select(
                col("node").alias(side), col(column).alias(f"{side}_item")
            )
            matches = skew_aware_join(
                matches,
                side_data,
                [side],
                spread_by=other_side,
                how="inner",
                keys_from=pairs,
            )
        matches = matches.where(predicate(col("one_item"), col("other_item"))).select(
            "one", "other"
        )
    return matches
