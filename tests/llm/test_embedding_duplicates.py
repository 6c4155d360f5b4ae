"""Tests for embedding near-duplicate edges and components against a brute-force cosine similarity matrix."""

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import reference_components, add_conflicting_columns
from tillstar.llm.embedding_duplicates import (
    HyperplaneConfig,
    find_embedding_duplicates,
)
from tillstar.llm.queries import embedding_near_dedup
from tillstar.llm.tables import read_corpus_table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def create_vectors_df(spark, matrix):
    return spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)


def brute_force_duplicates(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, component, vec_id == component)
        for vec_id, component in components.items()
    ]


def rotate_vectors(unit_vectors, cosine, rng):
    """Rotate each unit vector in a random direction so its cosine similarity to the original equals ``cosine``."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + (
        1 - cosine**2
    ) ** 0.5 * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


@pytest.mark.parametrize("tile_vectors", [16, 512])
def test_counts_each_edge_once_regardless_of_tile_size(
    spark, either_size, tile_vectors
):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + rng.normal(scale=0.2, size=(120, 16))
    angles = np.arange(15)[:, None] * 0.2
    chain = np.hstack([np.cos(angles), np.sin(angles), np.zeros((15, 14))])
    matrix = rng.permutation(
        np.vstack(
            [cluster, cluster[:5], cluster[:1] * 7, chain, rng.normal(size=(100, 16))]
        )
    )
    result = find_embedding_duplicates(
        create_vectors_df(spark, matrix),
        0.95,
        HyperplaneConfig(tables=24, bits=6),
        tile_vectors=tile_vectors,
    )
    assert collect_sorted_rows(result) == brute_force_duplicates(matrix)


def test_counts_dense_clusters_as_cliques_including_external_edges(spark):
    rng = np.random.default_rng(3)
    centre, orthogonal = np.identity(16)[:2]
    cluster_specs = [
        (centre, 0.005, 1200),
        (centre + 0.31 * orthogonal, 0.01, 200),
        (centre, 0.07, 100),
    ]
    matrix = np.vstack(
        [
            mean + rng.normal(scale=scale, size=(count, 16))
            for mean, scale, count in cluster_specs
        ]
    )
    matrix = rng.permutation(np.vstack([matrix, matrix[:3]]))
    result = find_embedding_duplicates(
        create_vectors_df(spark, matrix),
        0.95,
        HyperplaneConfig(tables=24, bits=4),
        tile_vectors=100,
    )
    assert collect_sorted_rows(result) == brute_force_duplicates(matrix)


def test_default_lsh_config_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    unit_vectors = rng.normal(size=(800, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    matrix = np.vstack(
        [
            unit_vectors,
            rotate_vectors(unit_vectors[:400], 0.950001, rng),
            rotate_vectors(unit_vectors[400:], 0.949999, rng),
        ]
    )
    edge_counts = np.array(
        collect_sorted_rows(
            find_embedding_duplicates(create_vectors_df(spark, matrix)),
            "vec_id",
            "n_links",
        )
    )[:, 1]
    assert edge_counts[:400].mean() >= 0.98
    assert not edge_counts[400:800].any()


def test_handles_invalid_vectors_nulls_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e-300, 2e-300]),
        (21, [1e300, 2e300]),
        (21, [1e300, 2e300]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (None, [1.0, 2.0]), (None, [-1.0, 0.0])]
    vectors = add_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "vector", "codes", "kept"
    )
    assert collect_sorted_rows(find_embedding_duplicates(vectors)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (22, 0, 22, True),
        (None, 0, None, True),
        (None, 3, 20, False),
    ]


def test_empty_input(spark):
    assert (
        find_embedding_duplicates(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )


def test_query_matches_brute_force(spark, small_data):
    matrix = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                read_corpus_table(spark, small_data, "embeddings")
            )
        ]
    )
    assert collect_sorted_rows(
        embedding_near_dedup(spark, small_data)
    ) == brute_force_duplicates(matrix)
