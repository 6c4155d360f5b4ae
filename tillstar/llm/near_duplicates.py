"""Near-duplicate detection using the weighted Jaccard similarity of word shingle multisets.

Exact duplicates are collapsed first. The BagMinHash signature of each distinct text is split into LSH bands, and texts
that share a band become candidate pairs. A pair is linked only after its exact similarity has been verified.
"""

import itertools
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    unhex,
)

from tillstar.errors import RequestError
from tillstar.llm.bagminhash import Bags, bagminhash
from tillstar.llm.batches import (
    expand_run_lengths,
    matrix_to_list_array,
    counts_to_offsets,
    find_run_starts,
    slice_batches,
    with_computed_columns,
)
from tillstar.llm.buckets import PairComparator, group_similar, hamming_distance
from tillstar.llm.frames import (
    ROW_STRUCT_COLUMN,
    wrap_in_struct,
    field,
    null_to_empty,
    materialise,
    text_digest,
    unwrap_struct,
)
from tillstar.llm.hashing import splitmix64, rabin_karp, split_words
from tillstar.operators.joins import null_safe_join, skew_aware_join

PARITY_BITS = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Shingle size, similarity threshold and LSH parameters for near-duplicate detection.

    A pair of similarity s is missed with probability (1 - s ** rows) ** bands: by default 0.00006 at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 6
    seed: int = 0


def cluster_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``class_id`` (the smallest id in its connected component), ``class_size`` and ``kept``.

    Texts are split on ASCII whitespace, without normalisation or truncation. A text shorter than one shingle counts
    as a single shingle, so null, empty and blank texts form one cluster. Duplicate rows all count towards the cluster
    size and get the same result. ``class_id`` is null only if every id in the cluster is null. Other columns are
    ignored, and empty input gives empty output.
    """
    clusters_df = _assign_clusters(
        _add_dedup_keys(docs, id_column, text_column), text_column, resemblance
    )
    is_representative = col("id").eqNullSafe(col("class_id")) & (
        col("digest") == col("class_digest")
    )
    return clusters_df.select(
        col("id").alias(id_column),
        "class_id",
        "class_size",
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_near_duplicates` cluster, chosen by smallest id, with all its columns."""
    keyed_df = _add_dedup_keys(docs, id_column, text_column)
    representatives_df = (
        _assign_clusters(keyed_df, text_column, resemblance)
        .select("class_id", "class_digest")
        .toDF("id", "digest")
    )
    matched_df = null_safe_join(
        keyed_df,
        representatives_df.distinct().hint("shuffle_hash"),
        ["id", "digest"],
        "left_semi",
    )
    tiebreaker = to_json(col(ROW_STRUCT_COLUMN).dropFields(f"`{text_column}`"))
    rank = row_number().over(Window.partitionBy("digest").orderBy(tiebreaker))
    return unwrap_struct(matched_df.withColumn("rank", rank).where("rank = 1"))


def shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Return each text's shingle hashes in ascending order, weighted by their frequency in that text."""
    words = split_words(texts)
    shingle_counts = np.maximum(np.diff(words.first) - shingle_words + 1, 1)
    text_indices, positions = expand_run_lengths(shingle_counts)
    starts = words.first[text_indices] + positions
    shingles = rabin_karp(
        words.hashes(),
        starts,
        np.minimum(starts + shingle_words, words.first[text_indices + 1]),
    )
    for start, stop in itertools.pairwise(counts_to_offsets(shingle_counts).tolist()):
        shingles[start:stop].sort()
    run_starts = find_run_starts(text_indices, shingles)
    return Bags(
        len(texts),
        text_indices[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )


def weighted_jaccard(one: Bags, other: Bags) -> np.ndarray:
    """Return the weighted Jaccard similarity of each aligned pair of bags: sum(min weights) / sum(max weights)."""
    keys = (
        bags.element + splitmix64(bags.owner.view(np.uint64)) for bags in (one, other)
    )
    _, one_indices, other_indices = np.intersect1d(
        *keys, assume_unique=True, return_indices=True
    )
    intersection = np.bincount(
        one.owner[one_indices],
        np.minimum(one.weight[one_indices], other.weight[other_indices]),
        one.count,
    )
    return intersection / (
        np.bincount(one.owner, one.weight)
        + np.bincount(other.owner, other.weight)
        - intersection
    )


def _add_dedup_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    digest = unhex(text_digest(field(text_column)))
    return wrap_in_struct(docs).withColumns({"id": field(id_column), "digest": digest})


def _assign_clusters(
    keyed_df: DataFrame, text_column: str, resemblance: MinHashConfig
) -> DataFrame:
    """Return the ``id`` and ``digest`` of each row and of its cluster representative, plus the ``class_size``."""
    if (
        min(resemblance.shingle_words, resemblance.bands, resemblance.rows) < 1
        or not 0 < resemblance.threshold <= 1
    ):
        raise RequestError(
            f"sizes must be at least 1, and the threshold above 0 and at most 1: {resemblance}"
        )
    texts_df = keyed_df.select(
        "id", "digest", null_to_empty(field(text_column)).alias("content")
    )
    schema = "bands array<long>, parity array<long>, weight long"
    signatures_df = materialise(
        with_computed_columns(
            texts_df,
            "content",
            partial(_compute_signatures, resemblance),
            schema,
            keep_column=False,
        )
    )
    distinct_df = signatures_df.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        any_value("bands").alias("bands"),
        any_value(struct("parity", "weight")).alias("sketch"),
    )
    nodes_df = materialise(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )

    def load_texts(candidates_df: DataFrame) -> DataFrame:
        # Including the id in the join key avoids skew by spreading a heavily duplicated text across all tasks.
        matched_df = null_safe_join(
            texts_df,
            nodes_df.join(candidates_df, "node").hint("shuffle_hash"),
            ["id", "digest"],
            "inner",
        )
        return matched_df.select("node", "sketch", "content").dropDuplicates(["node"])

    jaccard_udf = arrow_udf(
        lambda one, other: _jaccard_similarities(one, other, resemblance.shingle_words),
        "double",
    )
    comparator = PairComparator(
        load_texts,
        partial(_passes_parity_filter, resemblance.threshold),
        lambda *pair: jaccard_udf(*pair) >= resemblance.threshold,
    )
    components_df = group_similar(
        nodes_df.select(explode("bands").alias("bucket"), "node"), comparator
    )
    assigned_df = nodes_df.join(
        components_df.select("node", "component"), "node", "left"
    )
    assigned_df = assigned_df.withColumn("group", coalesce("component", "node"))
    representative = F.min(struct(isnull("id"), "id", "digest"))
    clusters_df = assigned_df.groupBy("group").agg(
        representative["id"].alias("class_id"),
        representative["digest"].alias("class_digest"),
        F.sum("copies").alias("class_size"),
    )
    digest_clusters_df = skew_aware_join(
        assigned_df.select("digest", "group"),
        clusters_df,
        ["group"],
        spread_by="digest",
    )
    return skew_aware_join(
        signatures_df.select("id", "digest"),
        digest_clusters_df,
        ["digest"],
        spread_by="id",
    )


def _compute_signatures(resemblance: MinHashConfig, texts: pa.Array) -> list[pa.Array]:
    """Return each text's LSH band keys, shingle count parity in ``PARITY_BITS`` buckets, and total shingle count."""
    bags = shingle_bags(texts, resemblance.shingle_words)
    signatures = bagminhash(
        bags, resemblance.rows * resemblance.bands, resemblance.seed
    )
    band_keys = splitmix64(np.arange(resemblance.bands, dtype=np.uint64))
    for row in np.hsplit(signatures, resemblance.rows):
        band_keys = splitmix64(band_keys ^ row)
    buckets = bags.owner * PARITY_BITS + (bags.element % PARITY_BITS).view(np.int64)
    counts = (
        np.bincount(buckets, bags.weight, bags.count * PARITY_BITS)
        .astype(np.int64)
        .reshape(bags.count, -1)
    )
    parity = np.packbits(counts & 1, axis=1)
    return [
        matrix_to_list_array(band_keys.view(np.int64)),
        matrix_to_list_array(parity.view(np.int64)),
        pa.array(counts.sum(axis=1)),
    ]


def _passes_parity_filter(threshold: float, one: Column, other: Column) -> Column:
    """Prefilter pairs with no false negatives: each differing parity bit implies at least one unmatched shingle."""
    min_unmatched = greatest(
        hamming_distance(one["parity"], other["parity"], PARITY_BITS),
        F.abs(one["weight"] - other["weight"]),
    )
    return min_unmatched <= ceil(
        (one["weight"] + other["weight"]) * (1 - threshold) / (1 + threshold)
    )


def _jaccard_similarities(
    left_texts: pa.Array, right_texts: pa.Array, shingle_words: int
) -> pa.Array:
    batches = slice_batches(
        [pa.record_batch([left_texts, right_texts], ["one", "other"])], "one"
    )
    similarities = [
        weighted_jaccard(
            *(shingle_bags(texts, shingle_words) for texts in batch.columns)
        )
        for batch in batches
    ]
    return pa.chunked_array(similarities, pa.float64()).combine_chunks()
