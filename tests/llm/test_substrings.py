"""Tests for substring deduplication against a brute-force comparison of word n-grams."""

import hashlib
import random

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_query_matches_sql,
    random_text,
    add_conflicting_columns,
    tokenize_words,
)
from tillstar.errors import RequestError
from tillstar.llm.queries import substring_dedup
from tillstar.llm.substrings import remove_repeated_passages
from tillstar.llm.tables import read_corpus_table


def brute_force_substring_dedup(rows, window):
    seen_ngrams, retained_words_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_indices = tokenize_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen_ngrams:
                removed_indices.update(range(start, start + window))
            seen_ngrams.add(ngram)
        retained_words_by_doc[doc_id] = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
    return retained_words_by_doc


@pytest.mark.parametrize("window", [1, 3, 8])
def test_deduplication_matches_brute_force(spark, window):
    rng = random.Random(window)
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), 60)]
    rows = [
        (doc_id, random_text(rng.randrange(40), seed, vocabulary=3))
        for seed, doc_id in enumerate(doc_ids)
    ]
    actual = remove_repeated_passages(
        spark.createDataFrame(rows, DOCS_SCHEMA).repartition(3), window
    ).collect()
    assert {
        row.doc_id: tokenize_words(row.text) for row in actual
    } == brute_force_substring_dedup(rows, window)
    for row in actual:
        assert row.n_words - row.n_removed == len(tokenize_words(row.text))
        assert all(
            left.end < right.start
            for left, right in zip(row.removed_spans, row.removed_spans[1:])
        )


def test_preserves_whitespace_and_compares_words_without_normalisation(spark):
    rows = [
        (1, "a b c"),
        (2, "x\n\na\tb  c\ny a b c z"),
        (3, "A b c"),
        (4, "a b c"),
        (5, "ä ä ä ä"),
    ]
    deduplicated_df = remove_repeated_passages(
        spark.createDataFrame(rows, DOCS_SCHEMA), window=3
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "removed_spans") == [
        (1, "a b c", []),
        (2, "x\ny z", [(1, 4), (5, 8)]),
        (3, "A b c", []),
        (4, "a b c", []),
        (5, "ä", [(1, 4)]),
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c"),
        (2, "z"),
        (3, None),
        (4, ""),
        (None, "a b c"),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "starts", "owner", "n_words"
    )
    assert collect_sorted_rows(
        remove_repeated_passages(docs, window=3),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        "starts",
    ) == [
        (1, "a b c", 3, 0, "mine"),
        (1, "a b c", 3, 0, "mine"),
        (2, "", 3, 3, "mine"),
        (2, "z", 1, 0, "mine"),
        (3, None, 0, 0, "mine"),
        (4, "", 0, 0, "mine"),
        (None, "a b c", 3, 0, "mine"),
    ]


def test_removes_common_passage_across_documents_and_at_end_of_long_text(spark):
    passage = random_text(25, seed=-1)
    long_word = "x" * 5000
    rows = [(doc_id, f"start{doc_id} {passage} end{doc_id}") for doc_id in range(600)]
    rows += [(600, f"{random_text(1_000_000, seed=2)} {passage}")]
    rows += [(601, f"{long_word}a " * 20), (602, f"{long_word}b " * 20)]
    deduplicated_df = remove_repeated_passages(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert [
        count
        for _, count in collect_sorted_rows(deduplicated_df, "doc_id", "n_removed")
    ] == [0, *[25] * 600, 0, 0]


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert (
        remove_repeated_passages(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
    )
    with pytest.raises(RequestError):
        remove_repeated_passages(spark.createDataFrame([], DOCS_SCHEMA), window=0)


def test_query_returns_sha256_of_retained_words(spark, medium_data):
    rows = collect_sorted_rows(
        read_corpus_table(spark, medium_data, "documents"), "doc_id", "text"
    )
    retained_words_by_doc = brute_force_substring_dedup(rows, 20)
    expected = [
        (doc_id, hashlib.sha256(" ".join(words).encode()).hexdigest())
        for doc_id, words in retained_words_by_doc.items()
    ]
    assert (
        collect_sorted_rows(
            substring_dedup(spark, medium_data), "doc_id", "kept_sha256"
        )
        == expected
    )


def test_query_matches_sql(spark, small_data):
    assert_query_matches_sql(spark, substring_dedup, small_data)
