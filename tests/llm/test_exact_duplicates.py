"""Tests that Misra-Gries meets its error bound and exact deduplication is independent of the detected heavy hitters."""

import hashlib
import random
from collections import Counter

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_query_matches_sql,
    add_conflicting_columns,
)
from tillstar.llm.exact_duplicates import drop_copies, mark_exact_duplicates
from tillstar.llm.heavy_hitters import misra_gries
from tillstar.llm.queries import exact_dedup


def test_misra_gries_respects_size_and_error_bounds(spark):
    keys = [1] * 1000 + [None] * 400 + [2] * 310 + list(range(10, 1300))
    random.Random(1).shuffle(keys)
    estimates = dict(
        misra_gries(
            spark.createDataFrame([(key,) for key in keys], "key long"),
            "key",
            counters=9,
        ).collect()
    )
    assert {1, None, 2} <= estimates.keys() and len(estimates) <= 9
    assert all(
        count - len(keys) / 10 <= estimates.get(key, 0) <= count
        for key, count in Counter(keys).items()
    )


@pytest.mark.parametrize("counters", [1, 3, None])
def test_keeps_largest_id_per_text(spark, counters):
    long_text = "x" * 3_000_000
    texts = (
        ["hot"] * 300
        + ["warm", "Warm", "warm ", "warm", None, "", f"{long_text}a", f"{long_text}b"]
        + list("abcdefgh") * 2
    )
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    texts = [text or "" for text in texts]
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    assert collect_sorted_rows(mark_exact_duplicates(docs, counters=counters)) == [
        (
            doc_id,
            max_id_by_text[text],
            texts.count(text),
            doc_id == max_id_by_text[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(drop_copies(docs, counters=counters), "doc_id") == [
        (doc_id,) for doc_id in sorted(max_id_by_text.values())
    ]


def test_keeps_one_row_per_text_with_null_ids_and_duplicate_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "winner", "copies", "rank", "kept"
    )
    assert collect_sorted_rows(mark_exact_duplicates(docs).drop("text_sha256")) == [
        (1, 1, 3, False),
        (1, 1, 3, True),
        (None, 1, 3, False),
        (None, None, 2, False),
        (None, None, 2, True),
    ]
    deduped = drop_copies(docs)
    assert deduped.columns == docs.columns and collect_sorted_rows(
        deduped, "doc_id", "text"
    ) == [(1, "a"), (None, "b")]


def test_empty_input(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    assert mark_exact_duplicates(docs).collect() == drop_copies(docs).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    assert_query_matches_sql(spark, exact_dedup, medium_data)
