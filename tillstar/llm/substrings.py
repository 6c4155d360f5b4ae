"""Exact substring deduplication: remove passages that are repeated verbatim anywhere in a corpus.

Each sliding window of words gets two Rabin-Karp hashes. One selects its shuffle bucket, and the other identifies it
within that bucket. For typical text, a bucket holds under a million windows regardless of corpus size, so the collision
probability per window is about 1 in 10^13. Duplicate windows are then shuffled by document and merged into spans.
Windows are shuffled as packed arrays, taking about ten bytes each for up to a few thousand buckets.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    isnull,
    octet_length,
    when,
    xxhash64,
)

from tillstar.errors import RequestError
from tillstar.llm.batches import (
    to_binary_array,
    expand_run_lengths,
    to_list_array,
    find_run_starts,
    slice_batches,
    utf8_bytes,
)
from tillstar.llm.frames import (
    ROW_STRUCT_COLUMN,
    wrap_in_struct,
    field,
    materialise,
    unwrap_struct,
)
from tillstar.llm.hashing import HASH_BASES, splitmix64, rabin_karp, split_words
from tillstar.session import get_shuffle_partitions

TEXT_BYTES_PER_BUCKET = 4 << 20
# Hashing more text per slice packs more windows into each shuffled row.
_PACKING_BYTES = 4 << 20

_PACKED_SCHEMA = "bucket int, hashes binary, places binary"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier, ordered by document id and then position.

    Returns every row with its deduplicated text, ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the
    maximal spans of removed words as zero-based, end-exclusive positions. Existing columns with these names are
    overwritten. Words are split on ASCII whitespace and compared without normalisation, and all windows are evaluated
    against the original input. Each span is removed with its leading whitespace; all other whitespace is preserved.

    Texts are never truncated. Null texts and texts shorter than a window are unchanged. Ids must be integers, and rows
    with a null id are excluded from deduplication. Rows that share an id are treated as copies of one document, and
    each has those of the document's spans removed that fit within its text. Empty input gives empty output.
    """
    if window < 1:
        raise RequestError(f"a window needs at least one word, not {window}")
    rows = wrap_in_struct(docs).withColumn("id", field(id_column).cast("long"))
    spans = materialise(
        find_repeated_spans(
            rows.select("id", field(text_column).alias("text")).dropna(), window
        )
    )
    # A hash join avoids sorting the texts. Rows with a null id get no spans and are hashed only to avoid skew.
    join_key = when(isnull("id"), xxhash64(field(text_column))).otherwise(col("id"))
    joined = rows.join(
        spans.toDF("owner", "spans").hint("shuffle_hash"),
        join_key == col("owner"),
        "left",
    )
    remove_spans_udf = arrow_udf(
        _remove_spans,
        f"text string, n_words long, n_removed long, removed_spans {_SPANS_TYPE}",
    )
    result = joined.select(
        ROW_STRUCT_COLUMN,
        remove_spans_udf(field(text_column), when(isnotnull("id"), col("spans"))).alias(
            "cut"
        ),
    )
    removal_stats = {
        name: col("cut")[name] for name in ("n_words", "n_removed", "removed_spans")
    }
    return unwrap_struct(result, **{text_column: col("cut.text")}, **removal_stats)


def find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Given ``id`` and ``text`` columns, return each id with duplicate windows and the maximal ``spans`` they cover."""
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    buckets = n_partitions * math.ceil(
        text_bytes / TEXT_BYTES_PER_BUCKET / n_partitions
    )

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        return packed.repartitionById(n_partitions, "bucket").groupBy("bucket")

    windows = texts.mapInArrow(partial(_pack_windows, window, buckets), _PACKED_SCHEMA)
    duplicates = group_by_bucket(windows).applyInArrow(
        lambda bucket: _find_duplicate_windows(bucket, buckets), _PACKED_SCHEMA
    )
    return group_by_bucket(duplicates).applyInArrow(
        lambda bucket: _merge_windows(bucket, window), f"id long, spans {_SPANS_TYPE}"
    )


def _pack_windows(
    window: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash the windows in each slice of documents and pack them into one row per bucket.

    Only the first occurrence of a window in a slice is sent to the window's bucket. The rest are known duplicates and
    are sent to their document's bucket without a hash, so a very common passage does not skew a single bucket.
    """
    for batch in slice_batches(batches, "text", _PACKING_BYTES):
        hashed_chunks = (
            _hash_windows(chunk, window)
            for chunk in slice_batches([batch.sort_by("id")], "text")
        )
        ids, starts, hashes, bucket_hashes = map(np.concatenate, zip(*hashed_chunks))
        is_duplicate = _mark_duplicates(hashes, ids, starts)
        yield _pack_by_bucket(
            bucket_hashes[~is_duplicate] % buckets,
            ids[~is_duplicate],
            starts[~is_duplicate],
            hashes[~is_duplicate],
        )
        yield _pack_by_document(buckets, ids[is_duplicate], starts[is_duplicate])


def _hash_windows(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Return the document id, start position and two hashes of every window."""
    words = split_words(batch["text"])
    row_indices, starts = expand_run_lengths(
        np.maximum(np.diff(words.first) - window + 1, 0)
    )
    word_offsets = words.first[row_indices] + starts
    word_hashes = words.hashes()
    hashes = (
        rabin_karp(word_hashes, word_offsets, word_offsets + window, base)
        for base in HASH_BASES
    )
    return batch["id"].to_numpy()[row_indices], starts.astype(np.int32), *hashes


def _find_duplicate_windows(bucket: pa.Table, buckets: int) -> pa.Table:
    """Return the duplicate windows in one bucket, repacked by document."""
    candidates = bucket.drop_null()
    known_duplicates = bucket.filter(pc.is_null(bucket["hashes"]))
    ids, starts = _unpack_positions(candidates["places"])
    is_duplicate = _mark_duplicates(
        utf8_bytes(candidates["hashes"].combine_chunks())[0].view(np.uint64),
        ids,
        starts,
    )
    ids, starts = map(
        np.concatenate,
        zip(
            (ids[is_duplicate], starts[is_duplicate]),
            _unpack_positions(known_duplicates["places"]),
        ),
    )
    return pa.table(_pack_by_document(buckets, ids, starts))


def _mark_duplicates(
    hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of all but the first occurrence of each hash, ordered by document id and start position."""
    order = np.argsort(hashes)
    counts = np.diff(find_run_starts(hashes[order]), append=len(order))
    repeated, counts = order[np.repeat(counts > 1, counts)], counts[counts > 1]

    def min_per_group(values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.minimum.reduceat(values, np.cumsum(counts) - counts), counts
        )

    in_first_document = ids[repeated] == min_per_group(ids[repeated])
    first_start = min_per_group(
        np.where(in_first_document, starts[repeated], np.iinfo(np.int32).max)
    )
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[repeated] = ~in_first_document | (starts[repeated] > first_start)
    return is_duplicate


def _merge_windows(bucket: pa.Table, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent duplicate windows into spans."""
    ids, starts = _unpack_positions(bucket["places"])
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    span_offsets = find_run_starts(ids, np.cumsum(np.diff(starts, prepend=0) > window))
    ends = starts[np.append(span_offsets[1:], len(starts)) - 1] + window
    spans = pa.StructArray.from_arrays([starts[span_offsets], ends], ["start", "end"])
    doc_offsets = find_run_starts(ids[span_offsets])
    return pa.table(
        {
            "id": ids[span_offsets][doc_offsets],
            "spans": to_list_array(spans, np.append(doc_offsets, len(span_offsets))),
        }
    )


def _pack_by_document(
    buckets: int, ids: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    return _pack_by_bucket(splitmix64(ids.view(np.uint64)) % buckets, ids, starts, None)


def _pack_by_bucket(
    bucket_ids: np.ndarray,
    ids: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray | None,
) -> pa.RecordBatch:
    # Downcast the bucket ids, as NumPy uses radix sort for narrow integer types.
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bounds = np.append(find_run_starts(bucket_ids[order]), len(order))
    positions = [
        _pack_positions(ids[indices], starts[indices])
        for indices in np.split(order, bounds[1:])[:-1]
    ]
    hashes = (
        pa.nulls(len(positions))
        if hashes is None
        else to_binary_array(hashes[order].view(np.uint8), 8 * bounds)
    )
    columns = [
        bucket_ids[order[bounds[:-1]]].astype(np.int32),
        hashes.cast(pa.binary()),
        pa.array(positions, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "hashes", "places"])


def _pack_positions(ids: np.ndarray, starts: np.ndarray) -> bytes:
    """Serialise id deltas and start positions by byte plane. Most planes are zero and compress well in the shuffle."""
    id_deltas = np.diff(ids, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.hstack(
        [id_deltas, starts.astype("<i4").view(np.uint8).reshape(-1, 4)]
    ).T.tobytes()


def _unpack_positions(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    ids = [np.empty(0, np.int64)]
    starts = [np.empty(0, np.int32)]
    for buffer in packed.to_pylist():
        planes = np.frombuffer(buffer, np.uint8).reshape(12, -1)
        ids.append(np.cumsum(planes[:8].T.flatten().view("<i8")))
        starts.append(planes[8:].T.flatten().view("<i4"))
    return np.concatenate(ids), np.concatenate(starts)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts, n_words, removed_spans = [], [], []
    for batch in slice_batches(
        [pa.record_batch([texts, spans], ["text", "spans"])], "text"
    ):
        words, (_, offsets) = split_words(batch["text"]), utf8_bytes(batch["text"])
        keep_mask = np.ones(len(words.data), bool)
        for row, row_spans in enumerate(batch["spans"].to_pylist()):
            ends = words.ends[words.first[row] : words.first[row + 1]]
            n_words.append(len(ends))
            removed_spans.append(
                [
                    (span["start"], span["end"])
                    for span in row_spans or ()
                    if span["end"] <= len(ends)
                ]
            )
            for start, end in removed_spans[-1]:
                keep_mask[
                    ends[start - 1] if start else offsets[row] : ends[end - 1]
                ] = False
        offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        cleaned_texts.append(
            to_binary_array(words.data[keep_mask], offsets).cast(pa.string())
        )
    n_removed = [
        sum(end - start for start, end in row_spans) for row_spans in removed_spans
    ]
    cleaned_texts = pc.if_else(texts.is_valid(), pa.concat_arrays(cleaned_texts), None)
    columns = [cleaned_texts, n_words, n_removed, pa.array(removed_spans, spans.type)]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "removed_spans"]
    )
