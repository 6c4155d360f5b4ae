"""Assemble multiline CSV records, whose quoted fields contain line breaks.

Whether a line starts inside quotes depends on all preceding lines. To avoid reading a whole file in one task, the first
pass evaluates each file split for both initial quote states, and a table of one row per split resolves the actual state.
A second pass concatenates lines within each split. Only fragments needed to complete cross-split records are shuffled.
"""

import itertools
import operator
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from tillstar.errors import DataError
from tillstar.operators.joins import fits_broadcast
from tillstar.sources.csv_text import ends_in_quotes, with_sequence
from tillstar.storage import write_parquet

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum bytes the first pass retains from the start of each split. A longer continuation requires an extra pass.
MAX_CONTINUATION_BYTES = 2**14
_SPLIT_KEYS = ["file_id", "split"]
_SPLIT_DDL = "file_id bigint, split bigint"
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")
Batches = Iterator[pa.RecordBatch]


def assemble_multiline_records(
    lines: DataFrame, files: DataFrame, scratch_dir: str
) -> DataFrame:
    """Merge physical lines (``file_id``, ``split``, ``line``) into complete records with the same schema.

    Each split's lines must be contiguous and ordered, and its records will be too. A record belongs to the split of
    its first line. Raises ``DataError``, with the ``file_name`` from ``files``, if a file ends inside quotes.
    """
    line = col("line")
    quote_states = (
        ends_in_quotes(text).alias(name)
        for name, text in zip(_QUOTE_STATE_COLUMNS, (line, concat(lit('"'), line)))
    )
    lines = lines.select(*_SPLIT_KEYS, line.cast("binary").alias("text"), *quote_states)

    splits = lines.mapInArrow(
        _scan_split_boundaries,
        f"{_SPLIT_DDL}, from_outside boolean, from_inside boolean, opening binary",
    )
    file_window = Window.partitionBy("file_id").orderBy("split")
    ends_inside = col("from_outside")
    split_states = _propagate_quote_state(splits, file_window).select(
        *_SPLIT_KEYS,
        lag(ends_inside, 1, False).over(file_window).alias("starts_inside"),
        ends_inside.alias("ends_inside"),
        when(ends_inside, lead("opening").over(file_window)).alias("rest"),
        (ends_inside & lead("split").over(file_window).isNull()).alias("unclosed"),
    )
    split_states = write_parquet(split_states, f"{scratch_dir}/starts")
    if unclosed := split_states.where("unclosed").join(files, "file_id").first():
        raise UnclosedQuoteError(unclosed.file_name)

    lines_with_state = _with_split_values(
        lines, split_states.select(*_SPLIT_KEYS, "starts_inside")
    )
    fragments = lines_with_state.mapInArrow(
        _iter_record_fragments,
        f"{_SPLIT_DDL}, text binary, continues boolean, unfinished boolean",
    )
    remainders = _find_record_remainders(
        split_states, fragments, f"{scratch_dir}/rests"
    )
    records = _with_split_values(
        fragments.where("NOT continues"), remainders, only="unfinished"
    )
    text_columns = (col(name).cast("string") for name in ("text", "rest"))
    return records.select(*_SPLIT_KEYS, concat_ws("\n", *text_columns).alias("line"))


class UnclosedQuoteError(DataError):
    """Raised when the file at ``path`` ends inside a quoted field."""

    def __init__(self, path: str):
        super().__init__(f"a quote in {path} never closes")
        self.path = path


def _with_split_values(
    df: DataFrame, split_values: DataFrame, only: str = "true"
) -> DataFrame:
    """Left-join ``split_values`` to the rows matching ``only``, keeping each split's rows contiguous and ordered."""
    split_values = split_values.withColumnsRenamed(
        {"file_id": "of_file", "split": "of_split"}
    )
    join_condition = expr(f"file_id = of_file AND split = of_split AND {only}")
    if fits_broadcast(split_values):
        joined = df.join(broadcast(split_values), join_condition, "left")
    else:
        joined = (
            with_sequence(df)
            .join(split_values, join_condition, "left")
            .sortWithinPartitions("sequence")
        )
    return joined.drop("of_file", "of_split", "sequence")


def _find_record_remainders(
    split_states: DataFrame, fragments: DataFrame, output_path: str
) -> DataFrame:
    """For each split that ends mid-record, return that record's remainder (``rest``) from the following splits.

    ``split_states`` has the short remainders. If any are missing, all are rebuilt from ``fragments`` at ``output_path``.
    """
    known_remainders = split_states.where("ends_inside").select(*_SPLIT_KEYS, "rest")
    if known_remainders.where("rest IS NULL").isEmpty():
        return known_remainders
    file_window = Window.partitionBy("file_id").orderBy("split", desc("continues"))
    origin_split = F.max(when(~col("continues"), col("split"))).over(file_window)
    continuations = (
        fragments.where("continues OR unfinished")
        .withColumn("origin", origin_split)
        .where("continues")
    )
    sorted_fragments = sort_array(
        collect_list(struct("split", col("text").cast("string").alias("text")))
    )
    remainders = continuations.groupBy("file_id", "origin").agg(
        array_join(sorted_fragments["text"], "\n")
    )
    return write_parquet(remainders.toDF(*_SPLIT_KEYS, "rest"), output_path)


def _scan_split_boundaries(batches: Batches) -> Batches:
    """Yield each split's final quote state for both initial states, and its leading continuation (``opening``)."""
    for (file_id, offset), split_batches in _group_by_split(batches):
        end_states, leading_batches, leading_bytes = [False, True], [], 0
        for batch in split_batches:
            end_states = [
                bool(_compute_line_quote_states(batch, state)[-1])
                for state in end_states
            ]
            if leading_bytes < MAX_CONTINUATION_BYTES:
                leading_batches.append(batch)
                leading_bytes += batch["text"].nbytes
        continuation = pa.array(
            [
                (
                    _extract_leading_continuation(pa.concat_batches(leading_batches))
                    if offset
                    else None
                )
            ],
            leading_batches[0]["text"].type,
        )
        columns = [[value] for value in (file_id, offset, *end_states)]
        yield pa.record_batch(
            [*columns, continuation], [*_SPLIT_KEYS, *_QUOTE_STATE_COLUMNS, "opening"]
        )


def _extract_leading_continuation(lines: pa.RecordBatch) -> bytes | None:
    """Return the text that completes the previous record, assuming ``lines`` start inside quotes.

    Returns None if the record does not end within ``lines`` or the text exceeds ``MAX_CONTINUATION_BYTES``.
    """
    end_indices = np.flatnonzero(~_compute_line_quote_states(lines, True))
    if not len(end_indices):
        return None
    texts = lines["text"][: end_indices[0] + 1]
    return (
        b"\n".join(texts.to_pylist())
        if texts.nbytes <= MAX_CONTINUATION_BYTES
        else None
    )


def _iter_record_fragments(batches: Batches) -> Batches:
    """Yield each split's record fragments. The first may continue an earlier record, and the last may be incomplete."""
    for split_key, split_batches in _group_by_split(batches):
        first_batch = next(split_batches)
        is_continuation = in_quotes = first_batch["starts_inside"][0].as_py()
        buffer = []
        for batch in itertools.chain([first_batch], split_batches):
            states = _compute_line_quote_states(batch, in_quotes)
            texts = batch["text"]
            in_quotes = bool(states[-1])
            end_offsets = np.flatnonzero(~states) + 1
            if len(end_offsets):
                yield _build_fragment_batch(
                    split_key,
                    [*buffer, texts],
                    end_offsets + sum(map(len, buffer)),
                    is_continuation,
                    False,
                )
                buffer = []
                texts = texts[end_offsets[-1] :]
                is_continuation = False
            buffer.append(texts)
        if in_quotes:
            yield _build_fragment_batch(
                split_key,
                buffer,
                np.array([sum(map(len, buffer))]),
                is_continuation,
                True,
            )


def _build_fragment_batch(
    split_key: tuple,
    texts: list[pa.Array],
    end_offsets: np.ndarray,
    is_continuation: bool,
    is_incomplete: bool,
) -> pa.RecordBatch:
    """Build a batch of record fragments by concatenating the lines up to each exclusive end offset."""
    lines = pa.concat_arrays(texts)
    grouped = pa.ListArray.from_arrays(
        pa.array(np.append(0, end_offsets), pa.int32()), lines
    )
    return pa.record_batch(
        {
            **{
                name: np.full(len(end_offsets), value)
                for name, value in zip(_SPLIT_KEYS, split_key)
            },
            "text": pc.binary_join(grouped, pa.scalar(b"\n", lines.type)),
            "continues": (np.arange(len(end_offsets)) == 0) & is_continuation,
            "unfinished": np.full(len(end_offsets), is_incomplete),
        }
    )


def _group_by_split(batches: Batches) -> Iterator[tuple[tuple, Batches]]:
    """Yield each split's key (``file_id``, offset) with an iterator over its batches."""

    def slice_batches() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in _SPLIT_KEYS])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in itertools.pairwise(
                [0, *boundaries.tolist(), len(batch)]
            ):
                yield tuple(keys[start].tolist()), batch.slice(start, stop - start)

    for split_key, group in itertools.groupby(slice_batches(), operator.itemgetter(0)):
        yield split_key, (batch for _, batch in group)


def _compute_line_quote_states(
    lines: pa.RecordBatch, initial_state: bool
) -> np.ndarray:
    """Return whether each consecutive line ends inside quotes, using the logic of :func:`_propagate_quote_state`."""
    from_outside, from_inside = (
        lines[name].to_numpy(zero_copy_only=False) for name in _QUOTE_STATE_COLUMNS
    )
    flips = np.cumsum(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset < 0, initial_state, from_outside[last_reset] - flips[last_reset]
        )
        + flips
    ) % 2 == 1


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the cumulative quote state after each row in ``window``, for both initial states.

    A row preserves, flips or resets the state, so the current state is the last reset value plus later flips, modulo 2.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    with_flips = transitions.withColumn(
        "flips", count_if(from_outside & ~from_inside).over(window)
    )
    last_reset = last(
        when(from_outside == from_inside, from_outside.cast("int") - col("flips")),
        ignorenulls=True,
    ).over(window)
    initial_states = enumerate(_QUOTE_STATE_COLUMNS)
    end_states = {
        name: (coalesce(last_reset, lit(state)) + col("flips")) % 2 == 1
        for state, name in initial_states
    }
    return with_flips.withColumns(end_states).drop("flips")
