"""Item co-occurrence counts across baskets, computed as a block matrix product.

A basket of n items contains about n * n / 2 pairs, too many to explode into rows and shuffle. Instead, items are
indexed and split into tiles. Each basket is shuffled as short arrays, one row per tile pair it spans, and tasks
accumulate those arrays into a fixed-size count matrix. Only pairs that meet the minimum support are emitted as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.session import get_shuffle_partitions

TILE_WIDTH = 512
MAX_CELLS_PER_BATCH = 2_000_000
SHARDS_PER_PARTITION = 2


def count_cooccurrences(
    df: DataFrame,
    basket_column: str,
    item_column: str,
    min_support: int = 1,
    tile_width: int = TILE_WIDTH,
) -> DataFrame:
    """Return exact ``baskets`` counts for pairs ``item_a`` < ``item_b`` that share at least ``min_support`` baskets.

    ``df`` must be unique on (basket, item), with contiguous item indices starting at 0 or 1. Indexing
    items by descending frequency keeps most baskets within a few tiles.
    """
    by_tile = df.groupBy(basket_column, expr(f"{item_column} DIV {tile_width} AS tile"))
    basket_tiles = by_tile.agg(
        expr(f"collect_list(int({item_column} % {tile_width})) AS places")
    )
    blocks = basket_tiles.toDF(basket_column, "tile_a", "places_a").join(
        basket_tiles.toDF(basket_column, "tile_b", "places_b"), basket_column
    )
    # Blocks of frequent items receive the most baskets, so give them the most shards to reduce skew.
    max_shards = SHARDS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    shard = expr(
        f"pmod(xxhash64({basket_column}), ceil({max_shards} / ((tile_a + 1) * (tile_b + 1))))"
    )
    sharded = (
        blocks.where("tile_a <= tile_b").withColumn("shard", shard).drop(basket_column)
    )
    partial_counts = sharded.groupBy("tile_a", "tile_b", "shard").applyInArrow(
        _make_block_counter(tile_width),
        "item_a bigint, tile_b bigint, places array<int>, counts array<bigint>",
    )
    by_stripe = partial_counts.repartition("item_a", "tile_b").sortWithinPartitions(
        "item_a", "tile_b"
    )
    return by_stripe.mapInArrow(
        _make_stripe_reducer(tile_width, min_support),
        "item_a bigint, item_b bigint, baskets bigint",
    )


def _make_block_counter(tile_width: int):
    """Build an Arrow UDF that counts co-occurrences in one shard of a block and emits a sparse stripe per item."""
    max_cells = MAX_CELLS_PER_BATCH

    def iter_cell_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield flat indices into the count matrix for the batch's item pairs, in chunks of bounded size.

        Each item in a basket's first tile produces a run of indices, one per item in its second tile.
        """
        rows = batch["places_a"]
        columns = batch["places_b"]
        row_counts = rows.value_lengths().to_numpy()
        column_counts = columns.value_lengths().to_numpy()
        row_offsets = rows.flatten().to_numpy() * tile_width
        column_indices = columns.flatten().to_numpy()
        run_lengths = np.repeat(column_counts, row_counts)
        column_starts = np.repeat(np.cumsum(column_counts) - column_counts, row_counts)
        chunk_size = max(max_cells // int(column_counts.max()), 1)
        for start in range(0, len(run_lengths), chunk_size):
            chunk = slice(start, start + chunk_size)
            repeats = run_lengths[chunk]
            gather_indices = np.arange(repeats.sum()) + np.repeat(
                column_starts[chunk] - (np.cumsum(repeats) - repeats), repeats
            )
            yield np.repeat(row_offsets[chunk], repeats) + column_indices[
                gather_indices
            ]

    def count_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile_a, tile_b = key[0].as_py(), key[1].as_py()
        counts = np.zeros((tile_width, tile_width), dtype=np.int64)
        for batch in batches:
            for cell_indices in iter_cell_indices(batch):
                np.add.at(counts.reshape(-1), cell_indices, 1)
        if tile_a == tile_b:
            counts = np.triu(counts, 1)
        row_indices, column_indices = np.nonzero(counts)
        items, row_starts = np.unique(row_indices, return_index=True)
        offsets = np.append(row_starts, len(row_indices)).astype(np.int32)
        yield pa.record_batch(
            {
                "item_a": items + tile_a * tile_width,
                "tile_b": np.full(len(items), tile_b),
                "places": pa.ListArray.from_arrays(
                    offsets, column_indices.astype(np.int32)
                ),
                "counts": pa.ListArray.from_arrays(
                    offsets, counts[row_indices, column_indices]
                ),
            }
        )

    return count_block


def _make_stripe_reducer(tile_width: int, min_support: int):
    """Build an Arrow UDF that sums sorted partial stripes and emits the pairs that meet ``min_support``."""

    def get_frequent_pairs(keys: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        stripe_indices, column_indices = np.nonzero(totals >= min_support)
        items_b = keys[stripe_indices, 1] * tile_width + column_indices
        return pa.record_batch(
            {
                "item_a": keys[stripe_indices, 0],
                "item_b": items_b,
                "baskets": totals[stripe_indices, column_indices],
            }
        )

    def reduce_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_key = np.empty((0, 2), dtype=np.int64)
        pending_total = np.empty((0, tile_width), dtype=np.int64)
        for batch in batches:
            batch_keys = np.column_stack(
                [batch["item_a"].to_numpy(), batch["tile_b"].to_numpy()]
            )
            keys, key_indices = np.unique(
                np.vstack([pending_key, batch_keys]), axis=0, return_inverse=True
            )
            totals = np.zeros((len(keys), tile_width), dtype=np.int64)
            totals[: len(pending_key)] = pending_total
            stripe_indices = np.repeat(
                key_indices[len(pending_key) :],
                batch["places"].value_lengths().to_numpy(),
            )
            cell_indices = (
                stripe_indices * tile_width + batch["places"].flatten().to_numpy()
            )
            np.add.at(
                totals.reshape(-1), cell_indices, batch["counts"].flatten().to_numpy()
            )
            # Buffer the last stripe, since it may continue in the next batch.
            yield get_frequent_pairs(keys[:-1], totals[:-1])
            pending_key = keys[-1:]
            pending_total = totals[-1:]
        yield get_frequent_pairs(pending_key, pending_total)

    return reduce_stripes
