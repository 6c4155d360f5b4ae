"""Detect near-duplicate embeddings by cosine similarity, using random-hyperplane LSH.

Identical vectors are deduplicated first. In each hash table, a vector's bucket is given by the signs of its dot
products with random hyperplanes. Buckets are split into tiles of bounded size, and the exact similarities for a tile
pair take one matrix multiplication. Each tile pair emits only per-vector link counts and enough edges to preserve
connectivity, so matching pairs are never materialised as rows.

Vectors within half the threshold angle of a common centre are all linked to each other. These cliques are extracted
from oversized buckets and counted without pairwise comparison, so a large near-duplicate cluster takes linear time.
"""

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillstar.errors import RequestError
from tillstar.llm.batches import (
    matrix_to_list_array,
    find_run_starts,
    with_computed_columns,
)
from tillstar.llm.components import connected_components
from tillstar.llm.frames import wrap_in_struct, field, materialise
from tillstar.operators.joins import skew_aware_join, drop_singleton_keys

VECTORS_PER_TILE = 512
_PAIRS_PER_BATCH = 1 << 20
_BUCKET_KEYS = ["length", "table", "code"]


@dataclass(frozen=True)
class HyperplaneConfig:
    """LSH settings: ``tables`` hash tables, each with ``bits`` random hyperplanes (at most 31).

    A pair at angle a is missed with probability (1 - (1 - a / pi) ** bits) ** tables: by default 0.002 at a cosine of
    0.95, and 0.00002 at 0.97. Each additional bit roughly halves the comparisons between unrelated vectors.
    """

    tables: int = 48
    bits: int = 20
    seed: int = 0


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    hyperplanes: HyperplaneConfig = HyperplaneConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_vectors: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    Two rows that share a bucket or clique are linked if their double-precision cosine similarity is at least
    ``threshold``. Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor
    are vectors of different dimensions. Duplicate rows link to each other. A null id is used as the component id only
    if the component has no other id. Other columns are ignored, and empty input produces empty output.
    """
    if not (
        0 < hyperplanes.bits < 32 and hyperplanes.tables > 0 and -1 <= threshold <= 1
    ):
        raise RequestError(
            f"cannot search for a cosine of {threshold} with {hyperplanes}"
        )
    rows = wrap_in_struct(vectors).select(
        field(id_column).alias("id"), field(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = coalesce(
        is_finite & exists("vector", lambda value: value != 0), lit(False)
    )
    distinct = (
        rows.where(is_valid)
        .groupBy("vector")
        .agg(F.min("id").alias("first"), count("*").alias("copies"))
    )
    hashed = with_computed_columns(
        distinct,
        "vector",
        functools.partial(_compute_lsh_codes, hyperplanes),
        "codes array<int>",
    )
    nodes = materialise(hashed.withColumn("node", monotonically_increasing_id()))

    members = nodes.select(
        "node",
        size("vector").alias("length"),
        posexplode("codes").alias("table", "code"),
    )
    candidates = materialise(
        drop_singleton_keys(members, _BUCKET_KEYS, spread_by="node", size="size")
    )
    cliques = materialise(_assign_cliques(candidates, nodes, threshold, tile_vectors))
    tile_pairs = _build_tile_pairs(
        materialise(candidates.join(cliques.select("node", "clique"), "node", "left")),
        nodes,
        tile_vectors,
    )
    edges = tile_pairs.mapInArrow(
        functools.partial(_compare_tile_pairs, threshold),
        "node long, root long, links long",
    )
    clique_sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("rows"))
    clique_edges = skew_aware_join(
        cliques, clique_sizes, ["clique"], spread_by="node"
    ).selectExpr("node", "clique", "rows - copies")
    edges = materialise(
        edges.union(clique_edges)
        .groupBy("node", "root")
        .agg(F.sum("links").alias("links"))
    )
    clustered = (
        nodes.join(connected_components(edges.select("node", "root")), "node", "left")
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumns(
            {
                "group": coalesce("component", "node"),
                "n_links": zeroifnull("links") + col("copies") - 1,
            }
        )
    )
    clustered = materialise(
        clustered.select("vector", "node", "first", "group", "n_links")
    )
    component_ids = clustered.groupBy("group").agg(F.min("first").alias("component_id"))
    by_vector = skew_aware_join(
        clustered, component_ids, ["group"], spread_by="node"
    ).select("vector", "n_links", "component_id")
    valid_results = skew_aware_join(
        rows.where(is_valid), by_vector, ["vector"], spread_by="id"
    ).select("id", "n_links", "component_id")
    result = valid_results.union(rows.where(~is_valid).select("id", lit(0), "id"))
    is_kept = col("id").eqNullSafe(col("component_id"))
    return result.select(
        col("id").alias(id_column), "n_links", "component_id", is_kept.alias("kept")
    )


def _compute_lsh_codes(
    hyperplanes: HyperplaneConfig, vectors: pa.Array
) -> list[pa.Array]:
    """Compute each vector's bucket code in each hash table."""
    codes = np.empty((len(vectors), hyperplanes.tables), np.int32)
    for mask, unit_vectors in _group_by_dimension(vectors):
        shape = (unit_vectors.shape[1], hyperplanes.tables * hyperplanes.bits)
        signs = (
            unit_vectors @ np.random.default_rng(hyperplanes.seed).normal(size=shape)
            > 0
        )
        codes[mask] = signs.reshape(
            len(signs), hyperplanes.tables, -1
        ) @ 2 ** np.arange(hyperplanes.bits)
    return [matrix_to_list_array(codes)]


def _assign_cliques(
    candidates: DataFrame, nodes: DataFrame, threshold: float, max_bucket_size: int
) -> DataFrame:
    """Return ``node``, ``copies`` and ``clique``: the first oversized-bucket leader within half the threshold angle."""
    # Rank by a hash of the vector so that leader selection is deterministic.
    ranked = nodes.select("node", "copies", "vector", xxhash64("vector").alias("rank"))
    oversized_buckets = materialise(
        candidates.groupBy(*_BUCKET_KEYS).count().where(col("count") > max_bucket_size)
    )
    members = skew_aware_join(
        candidates, oversized_buckets, _BUCKET_KEYS, spread_by="node", how="left_semi"
    )
    leaders = (
        members.join(ranked, "node")
        .groupBy(*_BUCKET_KEYS)
        .agg(min_by("node", "rank").alias("leader"))
    )
    pairs = skew_aware_join(
        members, leaders, _BUCKET_KEYS, spread_by="node", keys_from=candidates
    ).select("node", "leader")
    pairs = materialise(pairs.distinct())
    centres = ranked.selectExpr("node AS leader", "vector AS centre", "rank")
    with_centres = skew_aware_join(
        pairs.join(nodes, "node"),
        centres,
        ["leader"],
        spread_by="node",
        keys_from=pairs,
    )
    # The margin far exceeds any rounding error, so no pair in a clique falls below the threshold.
    is_close = (
        arrow_udf(_cosine_similarities, "double")("vector", "centre")
        >= math.sqrt((1 + threshold) / 2) + 1e-9
    )
    return (
        with_centres.where(is_close)
        .groupBy("node", "copies")
        .agg(min_by("leader", "rank").alias("clique"))
    )


def _build_tile_pairs(
    members: DataFrame, nodes: DataFrame, tile_vectors: int
) -> DataFrame:
    """Split buckets into tiles, and pair each tile with itself (empty ``others``) and with every later tile.

    A bucket's largest clique gets dedicated ``inner`` tiles, which are paired only with the ``outer`` tiles.
    """
    largest_clique = F.max(when(isnotnull("clique"), struct("count", "clique")))
    inner_size = zeroifnull(largest_clique["count"])
    layouts = members.groupBy(*_BUCKET_KEYS, "clique").count().groupBy(*_BUCKET_KEYS)
    layouts = layouts.agg(
        largest_clique["clique"].alias("largest"),
        ceil(inner_size / tile_vectors).alias("inner"),
        ceil((F.sum("count") - inner_size) / tile_vectors).alias("outer"),
    )
    n_inner = col("inner")
    n_outer = col("outer")
    is_inner = col("clique") == col("largest")
    with_layout = skew_aware_join(
        members,
        materialise(layouts.where(n_outer > 0)),
        _BUCKET_KEYS,
        spread_by="node",
        how="inner",
    )
    # Give each vector without a clique a unique negative clique id.
    clique = coalesce("clique", -1 - col("node")).alias("clique")
    node_hash = xxhash64("node")
    assignments = with_layout.join(nodes, "node").select(
        *_BUCKET_KEYS,
        struct("node", "copies", clique, "codes", "vector").alias("member"),
        when(is_inner, n_outer + pmod(node_hash, n_inner))
        .otherwise(pmod(node_hash, n_outer))
        .alias("tile"),
        explode(
            sequence(lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1)
        ).alias("partner"),
    )
    is_left = col("tile") <= col("partner")
    tile_pairs = assignments.groupBy(
        *_BUCKET_KEYS, least("tile", "partner"), greatest("tile", "partner")
    ).agg(
        collect_list(when(is_left, col("member"))).alias("ones"),
        collect_list(when(~is_left, col("member"))).alias("others"),
        every(col("tile") == col("partner")).alias("with_itself"),
    )
    non_empty = tile_pairs.where("size(ones) > 0 AND (with_itself OR size(others) > 0)")
    return non_empty.select("length", "table", "ones", "others")


def _compare_tile_pairs(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare tile pairs, stacking those of the same shape to vectorise across the many small ones."""
    for batch in filter(len, batches):
        heights, widths = (
            pc.list_value_length(batch[side]).to_numpy() for side in ("ones", "others")
        )
        shape = (batch["length"].to_numpy(), heights, widths)
        order = np.lexsort(shape)
        for indices in np.split(
            order, find_run_starts(*(key[order] for key in shape))[1:]
        ):
            chunk_size = (
                1
                + _PAIRS_PER_BATCH // int(heights[indices[0]] + widths[indices[0]]) ** 2
            )
            for start in range(0, len(indices), chunk_size):
                yield _compare_stacked_tiles(
                    threshold, batch.take(indices[start : start + chunk_size])
                )


def _compare_stacked_tiles(
    threshold: float, tile_pairs: pa.RecordBatch
) -> pa.RecordBatch:
    left = tile_pairs["ones"].flatten()
    right = tile_pairs["others"].flatten()
    members = pa.concat_arrays([left, right])
    rows = np.arange(len(left)).reshape(len(tile_pairs), -1)
    columns = (
        np.arange(len(left), len(members)).reshape(len(tile_pairs), -1)
        if len(right)
        else rows
    )
    codes = members.field("codes").flatten().to_numpy().reshape(len(members), -1)

    # To avoid double counting, count a pair only in the first table in which it shares a bucket.
    pair_mask = rows[:, :, None] < columns[:, None, :]
    tables = tile_pairs["table"].to_numpy()[:, None]
    cliques = members.field("clique").to_numpy()
    pair_mask &= cliques[rows][:, :, None] != cliques[columns][:, None, :]
    for table in range(tables.max()):
        pair_mask &= (
            np.where(table < tables, codes[rows, table], -1)[:, :, None]
            != codes[columns, table][:, None, :]
        )
        if not pair_mask.any():
            break
    else:
        unit_vectors = _normalise_vectors(members.field("vector"))
        pair_mask &= (
            unit_vectors[rows] @ unit_vectors[columns].transpose(0, 2, 1) >= threshold
        )

    tile_pair, row, column = np.nonzero(pair_mask)
    src = rows[tile_pair, row]
    dst = columns[tile_pair, column]
    nodes, copies = (members.field(name).to_numpy() for name in ("node", "copies"))
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    edges = {
        "node": nodes,
        "root": nodes[_find_component_roots(src, dst, len(nodes))],
        "links": link_counts.astype(np.int64),
    }
    return pa.record_batch(edges).filter(link_counts > 0)


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _cosine_similarities(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Compute row-wise cosine similarities. Paired vectors must have the same dimension."""
    similarities = np.empty(len(ones))
    for mask, unit_vectors in _group_by_dimension(ones):
        similarities[mask] = np.vecdot(
            unit_vectors, _normalise_vectors(others.filter(mask))
        )
    return pa.array(similarities)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the matching unit vectors (see :func:`_normalise_vectors`) for each distinct dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        yield dimensions == dimension, _normalise_vectors(
            vectors.filter(dimensions == dimension)
        )


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalise vectors of equal dimension. Scaling them first prevents overflow and underflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
