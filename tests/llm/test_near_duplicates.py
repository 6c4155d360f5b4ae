"""Tests that BagMinHash is unbiased and near-duplicate clusters match a brute-force pairwise comparison."""

import itertools
from collections import Counter

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    replace_random_words,
    random_text,
    reference_components,
    weighted_jaccard,
    add_conflicting_columns,
    tokenize_words,
)
from tillstar.llm.bagminhash import Bags, bagminhash
from tillstar.llm.hashing import splitmix64
from tillstar.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tillstar.llm.queries import minhash_near_dedup
from tillstar.llm.tables import read_corpus_table


def counters_to_bags(*counters):
    entries = [
        (bag_id, *entry)
        for bag_id, counter in enumerate(counters)
        for entry in counter.items()
    ]
    bag_ids, elements, weights = np.array(entries).T
    return Bags(len(counters), bag_ids, splitmix64(elements.astype(np.uint64)), weights)


def brute_force_clusters(rows):
    bags = {}
    for doc_id, text in rows:
        words = tokenize_words(text)
        bags[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    edges = [
        pair
        for pair in itertools.combinations(bags, 2)
        if weighted_jaccard(*map(bags.get, pair)) >= 0.8
    ]
    return sorted(reference_components(bags, edges).items())


@pytest.mark.parametrize(
    "one, other",
    [
        ({1: 1}, {1: 1}),
        ({1: 1}, {2: 1}),
        ({1: 3}, {1: 4}),
        ({1: 1100}, {1: 1900}),
        ({1: 5, 2: 1, 3: 70}, {1: 7, 2: 9, 3: 41, 4: 2}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(one, other):
    signatures = np.hstack(
        [bagminhash(counters_to_bags(one, other), 256, seed) for seed in range(40)]
    )
    similarity = weighted_jaccard(Counter(one), Counter(other))
    standard_error = (similarity * (1 - similarity) / signatures.shape[1]) ** 0.5
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=4 * standard_error
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bag = {1: 37, 2: 1}
    other_bags = [dict.fromkeys(range(size), 2) for size in (1, 50, 20_000)]
    assert (
        bagminhash(counters_to_bags(bag), 64)[0]
        == bagminhash(counters_to_bags(*other_bags, bag), 64)[-1]
    ).all()


def test_clusters_near_threshold_match_brute_force(spark, either_size):
    originals = [random_text(200, seed) for seed in range(6)]
    texts = [
        replace_random_words(text, n_changes, seed)
        for text in originals
        for seed, n_changes in enumerate([0, 0, 1, 3, 4, 5, 6, 9])
    ]
    texts += itertools.accumulate(
        range(12),
        lambda text, seed: replace_random_words(text, 3, seed),
        initial=random_text(200, 99),
    )
    # These three texts share the same shingle set, but only the last two have similar shingle counts.
    texts += ["a b c d e " * repeats for repeats in (10, 40, 44)]
    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert collect_sorted_rows(
        clusters_df, "doc_id", "class_id"
    ) == brute_force_clusters(rows)


def test_handles_large_clusters_and_long_texts(spark):
    base_text = random_text(120, seed=1)
    long_text = random_text(150_000, seed=2)
    texts = [replace_random_words(base_text, 1, seed) for seed in range(700)] + [
        random_text(30, seed=3)
    ] * 700
    texts += [
        long_text,
        replace_random_words(long_text, 500, seed=4),
        f"{long_text} {random_text(60_000, seed=5)}",
    ]
    clusters_df = cluster_near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    )
    assert collect_sorted_rows(clusters_df.where("kept"), "class_id", "class_size") == [
        (0, 700),
        (700, 700),
        (1400, 2),
        (1402, 1),
    ]


def test_handles_nulls_short_texts_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (5, "a  b"),
        (None, "a b"),
        (None, "c"),
        (6, "b a"),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "class_id", "content", "rank"
    )
    assert collect_sorted_rows(cluster_near_duplicates(docs)) == [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 1, 3, False),
        (4, 4, 4, True),
        (4, 4, 4, True),
        (5, 4, 4, False),
        (6, 6, 1, True),
        (None, 4, 4, False),
        (None, None, 1, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, None),
        (4, "a b"),
        (6, "b a"),
        (None, "c"),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, small_data):
    rows = collect_sorted_rows(
        read_corpus_table(spark, small_data, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        minhash_near_dedup(spark, small_data), "doc_id", "class_id"
    ) == brute_force_clusters(rows)
