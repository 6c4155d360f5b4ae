"""Tests for fuzzy line deduplication against a bit-by-bit SimHash reference and brute-force pairwise comparison."""

import itertools
import random
import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import array, col, expr, lit, xxhash64

from tests.compare import collect_sorted_rows, count_shuffled_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    replace_random_words,
    random_text,
    reference_components,
    add_conflicting_columns,
)
from tillstar.llm import buckets, fuzzy_lines, packing
from tillstar.llm.buckets import group_similar
from tillstar.llm.fuzzy_lines import remove_repeated_lines
from tillstar.llm.queries import fuzzy_line_dedup
from tillstar.llm.simhash import simhash
from tillstar.storage import new_scratch_path


def reference_fingerprints(spark, lines):
    words = spark.createDataFrame(
        [(word,) for word in set(" ".join(lines).split())], "word string"
    )
    hash_array = array(*(xxhash64(xxhash64("word"), lit(i)) for i in range(4)))
    bits_by_word = {
        word: unpack_bits(hashes)
        for word, hashes in words.select("word", hash_array).collect()
    }
    return [
        np.mean([bits_by_word[word] for word in set(line.split())], axis=0) > 0.5
        for line in lines
    ]


def unpack_bits(packed_longs):
    return np.unpackbits(
        np.array(packed_longs, "<i8").view(np.uint8), bitorder="little"
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


@pytest.mark.parametrize("lane_bits", [16, 32])
def test_simhash_matches_bitwise_majority_for_each_lane_width(spark, lane_bits):
    lines = [
        " ".join(f"w{i}" for i in range(size)) for size in (1, 2, 3, 4, 128, 32_767)
    ]
    df = spark.createDataFrame(
        list(enumerate(map(str.split, ["", *lines]))), "node long, words array<string>"
    )
    actual = [
        unpack_bits(fingerprint)
        for _, fingerprint in collect_sorted_rows(simhash(df, 256, lane_bits))
    ]
    assert np.array_equal(actual, reference_fingerprints(spark, lines))


def test_deduplication_matches_brute_force(spark, either_size):
    originals = [random_text(size, seed=size) for size in (8, 20, 40, 60, 150)]
    lines = [
        replace_random_words(line, num_edits, seed)
        for line in originals
        for seed, num_edits in enumerate([0, 0, 1, 1, 1, 2, 3, 7])
    ]
    # Reversed lines have the same words as their source line but a large edit distance from it.
    lines += [" ".join(reversed(line.split())) for line in lines[24:28]]

    def is_near_duplicate(i, j):
        words = lines[i].split(), lines[j].split()
        return 5 * edit_distance(*words) <= max(map(len, words))

    edges = [
        pair
        for pair in itertools.combinations(range(len(lines)), 2)
        if is_near_duplicate(*pair)
    ]
    canonical_indices = sorted(
        set(reference_components(range(len(lines)), edges).values())
    )
    rows = [
        (start, "\n".join(lines[start : start + 3]))
        for start in range(0, len(lines), 3)
    ]
    deduped_rows = collect_sorted_rows(
        remove_repeated_lines(spark.createDataFrame(rows, DOCS_SCHEMA)),
        "doc_id",
        "text",
    )
    assert [line for _, text in deduped_rows for line in text.splitlines()] == [
        lines[i] for i in canonical_indices
    ]
    assert len(canonical_indices) < len(set(lines)) - 8


def test_finds_all_pairs_at_similarity_threshold_and_none_below(spark):
    cases = []
    for size, offset, edit_type in itertools.product(
        (5, 10, 20, 50, 200), range(5), ("replaced", "dropped", "beyond")
    ):
        # Worst case: evenly spaced edits on the longest words invalidate as many blocking keys as possible.
        words = [
            f"p{len(cases)}w{i}" + "long" * 3 * (i % 5 == offset) for i in range(size)
        ]
        variant = [
            (
                word
                if "long" not in word
                else "" if edit_type == "dropped" else f"{word}er"
            )
            for word in words
        ]
        if edit_type == "beyond":
            variant[offset - 1] += "extra"
        cases.append(
            (" ".join(words) + "\n" + " ".join(variant), int(edit_type != "beyond"))
        )
    texts, expected = zip(*cases)
    deduped = remove_repeated_lines(
        spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    )
    assert collect_sorted_rows(deduped, "doc_id", "n_removed") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("percent", [40, 60, 80, 100])
def test_finds_all_matches_with_repeated_words_at_each_threshold(spark, percent):
    rng, line_pairs = random.Random(percent), []
    for pair_id in range(150):
        vocabulary = [f"f{pair_id}" + "x" * length for length in range(6)]
        original = rng.choices(vocabulary, k=rng.randint(1, 40))
        variant = list(original)
        for _ in range(rng.randint(0, len(original) * (110 - percent) // 40)):
            position = rng.randrange(len(variant) + 1)
            variant[position : position + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        line_pairs.append((original, variant or original))
    expected = [
        int(100 * edit_distance(*pair) <= (100 - percent) * max(map(len, pair)))
        for pair in line_pairs
    ]
    rows = [
        (doc_id, f"{' '.join(left)}\n{' '.join(right)}.")
        for doc_id, (left, right) in enumerate(line_pairs)
    ]
    deduped = remove_repeated_lines(
        spark.createDataFrame(rows, DOCS_SCHEMA), percent / 100
    )
    assert collect_sorted_rows(deduped, "doc_id", "n_removed") == list(
        enumerate(expected)
    )


def test_handles_nulls_blank_lines_duplicate_rows_and_conflicting_columns(spark):
    first_text = "Größe: XL!\n\n---\nsize xl"
    rows = [
        (1, first_text),
        (1, first_text),
        (2, "  GRÖßE -- xl\r\n\n---\nnew\nNew."),
        (3, None),
        (4, ""),
        (None, "new\nlast"),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "line", "lines", "document", "n_lines"
    )
    assert collect_sorted_rows(
        remove_repeated_lines(docs), "doc_id", "text", "n_lines", "n_removed", "lines"
    ) == [
        (1, first_text, 4, 0, "mine"),
        (1, first_text, 4, 0, "mine"),
        (2, "\n---\nnew", 5, 2, "mine"),
        (3, None, 0, 0, "mine"),
        (4, "", 1, 0, "mine"),
        (None, "last", 2, 1, "mine"),
    ]


def test_deduplicates_many_footer_variants_and_very_long_document(spark):
    footer = random_text(300, seed=1)
    rows = [
        (
            doc_id,
            f"own line {doc_id}\n{replace_random_words(footer, min(doc_id, 1), doc_id)}",
        )
        for doc_id in range(500)
    ]
    rows += [(500, "\n".join([*(f"entry{i}" for i in range(50_000)), footer]))]
    removed_counts = dict(
        collect_sorted_rows(
            remove_repeated_lines(spark.createDataFrame(rows, DOCS_SCHEMA)),
            "doc_id",
            "n_removed",
        )
    )
    assert (removed_counts[0], removed_counts[500], max(removed_counts.values())) == (
        0,
        1,
        1,
    )
    assert sum(removed_counts.values()) == 500


def test_deduplicates_very_long_lines_with_substitutions_or_inserted_prefix(spark):
    huge_line = random_text(100_000, seed=1, vocabulary=10**9)
    long_line = random_text(3000, seed=2)
    shifted_line = " ".join([*long_line.split()[-300:], long_line])
    rows = list(
        enumerate(
            [
                huge_line,
                replace_random_words(huge_line, 20, seed=3),
                long_line,
                shifted_line,
            ]
        )
    )
    removed_counts = collect_sorted_rows(
        remove_repeated_lines(spark.createDataFrame(rows, DOCS_SCHEMA)),
        "doc_id",
        "n_removed",
    )
    assert removed_counts == [(0, 0), (1, 1), (2, 0), (3, 1)]


def test_prunes_coincidental_ngram_matches_before_pairwise_comparison(
    spark, monkeypatch
):
    lines = [random_text(60, seed, vocabulary=30) for seed in range(500)]
    rows = list(enumerate([*lines, replace_random_words(lines[0], 12, seed=1)]))
    candidate_counts = []

    def spy_group_similar(members, comparator):
        candidate_counts.append(members.select("node").distinct().count())
        return group_similar(members, comparator)

    monkeypatch.setattr(fuzzy_lines, "group_similar", spy_group_similar)
    deduped = remove_repeated_lines(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert collect_sorted_rows(deduped.where("n_removed > 0"), "doc_id") == [(500,)]
    assert 2 <= sum(candidate_counts) < 10
    assert not list(
        Path(urlparse(new_scratch_path(spark, "any")).path).parent.glob("brief-*")
    )


def test_near_duplicates_with_many_shared_ngrams_use_one_bucket(
    spark, monkeypatch, either_size
):
    line = random_text(200, seed=1)
    membership_counts = []

    def spy_group_similar(members, comparator):
        membership_counts.append(members.count())
        return group_similar(members, comparator)

    monkeypatch.setattr(fuzzy_lines, "group_similar", spy_group_similar)
    deduped = remove_repeated_lines(
        spark.createDataFrame(
            [(0, line), (1, replace_random_words(line, 2, seed=2))], DOCS_SCHEMA
        )
    )
    assert collect_sorted_rows(deduped, "doc_id", "n_removed") == [(0, 0), (1, 1)]
    assert membership_counts == [2]


def test_prefilter_prunes_dissimilar_repetitive_lines_before_edit_distance(
    spark, monkeypatch
):
    # Synthetic lines that repeat each word 50 times. Only the last two are similar, exactly at the threshold.
    phrases = [f"of the {random_text(3, seed)}" for seed in range(30)] + [
        "of the very same end",
        "of the very same",
    ]
    rows = list(
        enumerate("".join(f"{word} " * 50 for word in text.split()) for text in phrases)
    )
    pair_counts = []

    def spy_group_similar(members, comparator):
        items = comparator.load(members.select("node").distinct())
        pairs = items.alias("one").join(
            items.alias("other"), expr("one.node < other.node")
        )
        pair_counts.append(
            pairs.where(
                comparator.plausible(col("one.sketch"), col("other.sketch"))
            ).count()
        )
        return group_similar(members, comparator)

    monkeypatch.setattr(fuzzy_lines, "group_similar", spy_group_similar)
    deduped = remove_repeated_lines(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert collect_sorted_rows(deduped.where("n_removed > 0"), "doc_id") == [(31,)]
    assert 1 <= sum(pair_counts) < len(phrases)


def test_clusters_truncated_variants_without_enumerating_all_pairs(
    spark, monkeypatch, either_size
):
    line = random_text(100, seed=1)
    pair_counts = []
    original_pairs_across_groups = buckets._pairs_across_groups
    variants = [" ".join([*line.split()[: 20 + i % 80], f"end{i}"]) for i in range(400)]
    rows = list(enumerate([*variants, replace_random_words(line, 22, seed=2)]))

    def spy_pairs_across_groups(*args):
        pairs = original_pairs_across_groups(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(buckets, "_pairs_across_groups", spy_pairs_across_groups)
    deduped = remove_repeated_lines(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert collect_sorted_rows(deduped.where("n_removed = 0"), "doc_id") == [
        (0,),
        (400,),
    ]
    assert sum(pair_counts) < len(rows)


def test_finds_all_matches_when_every_ngram_is_treated_as_frequent(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "KEY_SAMPLE_FRACTION", 1.0)
    line = random_text(40, seed=1)
    rows = list(
        enumerate(
            [
                line,
                replace_random_words(line, 8, seed=2),
                replace_random_words(line, 9, seed=3),
            ]
        )
    )
    deduped = remove_repeated_lines(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert collect_sorted_rows(deduped, "doc_id", "n_removed") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_counts_ngrams_without_shuffling_one_row_per_ngram(spark):
    lines = [random_text(2000, seed) for seed in range(200)]
    docs = spark.createDataFrame(
        list(enumerate([*lines, replace_random_words(lines[0], 400, seed=1)])),
        DOCS_SCHEMA,
    )
    removed_counts = []
    num_shuffled_rows = count_shuffled_rows(
        spark,
        lambda: removed_counts.extend(
            collect_sorted_rows(remove_repeated_lines(docs), "doc_id", "n_removed")
        ),
    )
    assert removed_counts == [(doc_id, int(doc_id == 200)) for doc_id in range(201)]
    assert 0 < num_shuffled_rows < 2000 * 200 / 10


def test_finds_all_matches_across_cells_and_tasks_with_irregular_whitespace(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "CELL_ENTRIES", 16)
    monkeypatch.setattr(packing, "TASK_ENTRIES", 256)
    lines = [random_text(30, seed) for seed in range(100)]
    variants = [
        replace_random_words(line, 6 + seed % 2, seed)
        for seed, line in enumerate(lines)
    ]
    rows = list(
        enumerate(
            [
                *lines,
                *(
                    f"{'-' * 20} {variant.replace(' ', '   ')} , "
                    for variant in variants
                ),
            ]
        )
    )
    original_settings = spark.conf.getAll
    deduped = remove_repeated_lines(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert collect_sorted_rows(deduped.where("n_removed > 0"), "doc_id") == [
        (doc_id,) for doc_id in range(100, 200, 2)
    ]
    assert spark.conf.getAll == original_settings


def test_empty_input(spark):
    assert remove_repeated_lines(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []


def test_query_output_has_no_duplicate_lines(spark, small_data):
    deduped_rows = fuzzy_line_dedup(spark, small_data).collect()
    lines = [
        words
        for row in deduped_rows
        for line in row.text.split("\n")
        if (words := re.findall(r"[^\W_]+", line.lower()))
    ]
    assert len(lines) == len(set(map(tuple, lines)))
    assert (
        0
        < sum(row.n_removed for row in deduped_rows)
        < sum(row.n_lines for row in deduped_rows) / 2
    )
