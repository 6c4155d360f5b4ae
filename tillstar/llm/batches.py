"""Helpers for running vectorised code over size-limited slices of Arrow batches."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_SIZE = 1 << 19
# Fixed per-row overhead, which limits the number of rows in a slice even when the texts are empty.
_ROW_SIZE = 128


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, target_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_size`` bytes or list items in ``column``."""
    for batch in filter(len, batches):
        values = batch.column(column)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        for start, stop in chunk_ranges_by_size(
            length_fn(values).fill_null(0).to_numpy() + _ROW_SIZE, target_size
        ):
            yield batch.slice(start, stop - start)
    # Workers are reused across tasks, so their pools would otherwise retain peak memory until the application ends.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Apply :func:`slice_batches` to a single array of texts."""
    return (
        batch[0] for batch in slice_batches([pa.record_batch([texts], ["text"])], 0)
    )


def chunk_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose ``sizes``, excluding the last item, sum to less than ``target_size``."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return itertools.pairwise([*find_run_starts(chunk_ids).tolist(), len(sizes)])


def with_computed_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    *,
    keep_column: bool = True,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to ``column``, replacing any with the same name."""
    computed_schema = StructType.fromDDL(schema)
    source_idx = df.columns.index(column)
    passthrough_indices = [
        idx
        for idx, name in enumerate(df.columns)
        if name.lower() not in computed_schema.names
    ]
    passthrough_indices = [
        idx for idx in passthrough_indices if keep_column or idx != source_idx
    ]
    fields = [*(df.schema[idx] for idx in passthrough_indices), *computed_schema]
    output_schema = StructType()
    for idx, field in enumerate(fields):
        output_schema.add(str(idx), field.dataType)

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, source_idx, slice_size):
            yield pa.record_batch(
                [
                    *batch.select(passthrough_indices).columns,
                    *compute(batch.column(source_idx)),
                ],
                output_schema.names,
            )

    positional_df = df.toDF(*map(str, range(len(df.columns))))
    return positional_df.mapInArrow(append_columns, output_schema).toDF(
        *(field.name for field in fields)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data``, split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the equal-length ``keys`` starts a new run of values."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)
