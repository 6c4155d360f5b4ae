"""Top-k recommendation of new items per basket, using a blocked matrix product that keeps only each row's top scores.

Exploding candidates into rows would produce many times more rows than the baskets have items. Instead, baskets are
hashed into shards of bounded size, and a shard receives each item's weights once, however many baskets contain it.
Weights are streamed one tile of candidates at a time, and tiles that cannot improve a basket's top k are pruned.
"""

import itertools
import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, pmod, struct

from tillstar.operators.joins import skew_aware_join
from tillstar.storage import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These affect performance only, not results. A task holds one shard and one tile of weights for that shard's items.
MEMBERS_PER_SHARD = 250_000
TILE_WIDTH = 128
BASKETS_PER_BATCH = 2048
_NO_SCORE = -1


def rank_top_items(
    members: DataFrame, items: DataFrame, weights: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` items not in each basket, as ``basket``, ``rank`` and ``item``. Lower ids win ties.

    An item's score is its base score plus its weights from the basket's items. Both are non-negative integers.

    Args:
        members: distinct ``basket`` and ``anchor`` pairs, where ``anchor`` is the ``place`` of an item in the basket.
        items: each ``item``, its ``base`` score and its ``place`` (1-based rank by base descending, item ascending).
        weights: the 32-bit ``weight`` that an ``anchor`` contributes to the item at ``place``.
    """
    shards = max(
        math.ceil(members.count() / MEMBERS_PER_SHARD),
        members.sparkSession.sparkContext.defaultParallelism,
    )
    members = members.withColumn("shard", pmod(F.hash("basket"), shards))
    tile = expr(f"place DIV {TILE_WIDTH} AS tile")
    column = expr(f"smallint(place % {TILE_WIDTH}) AS column")
    vectors = weights.groupBy("anchor", tile).agg(
        collect_list(struct(column, "weight")).alias("cells")
    )
    vectors = materialize(
        vectors.selectExpr(
            "anchor", "tile", "cells.column AS columns", "cells.weight AS weights"
        )
    )
    tile_items = items.groupBy(tile).agg(
        collect_list(struct(column, "item", "base")).alias("shelf")
    )

    anchors = materialize(members.select("shard", "anchor").distinct())
    shard_weights = vectors.hint("merge").join(anchors, "anchor")
    # An unweighted item ranks on base score alone, so it only qualifies if among the first items not in the basket.
    last_tile = expr(f"(max(count) + {count}) DIV {TILE_WIDTH} AS last")
    tile_limits = (
        members.groupBy("shard", "basket").count().groupBy("shard").agg(last_tile)
    )
    tiles = shard_weights.select("shard", "tile").union(
        tile_limits.selectExpr("shard", "explode(sequence(0, last))")
    )
    candidates = skew_aware_join(
        materialize(tiles.distinct()),
        tile_items,
        ["tile"],
        spread_by="shard",
        how="inner",
    )

    combined = members.withColumn("tile", lit(-1)).unionByName(
        shard_weights, allowMissingColumns=True
    )
    combined = combined.unionByName(candidates, allowMissingColumns=True)
    ordered = (
        combined.repartitionById(shards, "shard")
        .sortWithinPartitions("tile")
        .drop("shard")
    )
    return ordered.mapInArrow(
        partial(_rank_shard, count), "basket bigint, rank int, item bigint"
    )


def _rank_shard(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank the items for one shard. The basket membership rows must come first in ``batches``."""
    tiles = _rebatch_by_tile(batches)
    if members := next(tiles, None):
        accumulator = _TopKAccumulator(
            members["basket"].to_numpy(), members["anchor"].to_numpy(), count
        )
        for tile in tiles:
            accumulator.offer(tile)
        yield accumulator.result()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by tile into one batch per tile."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1
            for start, stop in itertools.pairwise(
                [0, *boundaries.tolist(), len(batch)]
            ):
                yield batch.slice(start, stop - start)

    for _, chunks in itertools.groupby(
        split_batches(), lambda chunk: chunk["tile"][0].as_py()
    ):
        yield pa.concat_batches(list(chunks))


class _TopKAccumulator:
    """Tracks the running top-k items for each basket in a shard."""

    def __init__(self, baskets: np.ndarray, anchors: np.ndarray, count: int):
        order = np.argsort(baskets)
        self.baskets, self.starts, self.sizes = np.unique(
            baskets[order], return_index=True, return_counts=True
        )
        self.anchors, self.members = np.unique(anchors[order], return_inverse=True)
        self.largest_first = np.argsort(-self.sizes)
        self.scores = np.full((len(self.baskets), count), _NO_SCORE)
        self.items = np.zeros_like(self.scores)

    def offer(self, tile: pa.RecordBatch) -> None:
        """Score a tile's items and update the top k, skipping baskets for which none of them can qualify."""
        columns, item_ids, base_scores = (
            values.to_numpy() for values in tile["shelf"].flatten().flatten()
        )
        vectors = tile.filter(tile["anchor"].is_valid())
        rows = np.searchsorted(self.anchors, vectors["anchor"].to_numpy())
        rows = np.repeat(rows, vectors["columns"].value_lengths().to_numpy())
        weights = np.zeros((len(self.anchors), TILE_WIDTH), dtype=np.int32)
        weights[rows, vectors["columns"].flatten().to_numpy()] = (
            vectors["weights"].flatten().to_numpy()
        )
        weights = weights.take(columns, axis=1)
        is_same_item = self.anchors[:, None] == tile["tile"][
            0
        ].as_py() * TILE_WIDTH + columns.astype(np.int64)

        max_scores = (
            np.add.reduceat(
                weights.max(axis=1)[self.members], self.starts, dtype=np.int64
            )
            + base_scores.max()
        )
        eligible = self.largest_first[
            (max_scores[:, None] >= self.scores[:, -1:]).any(axis=1)[self.largest_first]
        ]
        for start in range(0, len(eligible), BASKETS_PER_BATCH):
            baskets = eligible[start : start + BASKETS_PER_BATCH]
            starts = self.starts[baskets]
            sizes = self.sizes[baskets]
            scores = np.tile(base_scores.astype(np.int64), (len(baskets), 1))
            in_basket = np.zeros(scores.shape, dtype=bool)
            for offset in range(sizes[0]):
                members = self.members[starts[sizes > offset] + offset]
                scores[: len(members)] += weights[members]
                in_basket[: len(members)] |= is_same_item[members]
            scores[in_basket] = _NO_SCORE
            meets_threshold = scores.max(axis=1) >= self.scores[baskets, -1]
            self._merge(baskets[meets_threshold], scores[meets_threshold], item_ids)

    def result(self) -> pa.RecordBatch:
        """Return the top items as one row per basket and rank."""
        rows, ranks = np.nonzero(self.scores != _NO_SCORE)
        baskets = self.baskets[rows].astype(np.int64)
        return pa.record_batch(
            {
                "basket": baskets,
                "rank": ranks.astype(np.int32) + 1,
                "item": self.items[rows, ranks],
            }
        )

    def _merge(
        self, baskets: np.ndarray, scores: np.ndarray, item_ids: np.ndarray
    ) -> None:
        count = self.scores.shape[1]
        items = np.hstack(
            [self.items[baskets], np.broadcast_to(item_ids, scores.shape)]
        )
        scores = np.hstack([self.scores[baskets], scores])
        rows, columns = np.nonzero(
            scores >= np.partition(scores, -count, axis=1)[:, [-count]]
        )
        items = items[rows, columns]
        scores = scores[rows, columns]
        row_starts = np.searchsorted(rows, np.arange(len(baskets)))
        top_indices = np.lexsort((items, -scores, rows))[
            row_starts[:, None] + np.arange(count)
        ]
        self.items[baskets], self.scores[baskets] = (
            items[top_indices],
            scores[top_indices],
        )
