"""Tests for language identification on synthetic languages and held-out documents."""

import random

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, add_conflicting_columns
from tillstar.llm.language import identify_language, train_language_model
from tillstar.llm.queries import language_id
from tillstar.llm.tables import read_corpus_table

LABELLED_SCHEMA = "text string, lang string"
NORTH = "sk ør en vi gå"
SOUTH = "la qu ía os do"
SOUTH_CYRILLIC = "ла жи ко ст ву"
UNSEEN = "ξε ψη λο πα θυ"


def generate_text(syllables, seed, words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    language_specs = [(NORTH, "north"), (SOUTH, "south"), (SOUTH_CYRILLIC, "south")]
    rows = [
        (generate_text(syllables, seed), language)
        for syllables, language in language_specs
        for seed in range(30)
    ]
    return spark.createDataFrame(
        [*rows, *rows[:3], (None, "x"), ("123", "x"), (generate_text(UNSEEN, 0), None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_learns_centroid_per_script_and_rejects_unseen_languages(spark, model):
    texts = [
        generate_text(syllables, seed=99)
        for syllables in (NORTH, SOUTH, SOUTH_CYRILLIC, UNSEEN)
    ]
    predictions = collect_sorted_rows(
        identify_language(
            spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA), model
        )
    )
    assert [row[2] for row in predictions] == ["north", "south", "south", "und"]
    # A single centroid midway between two scripts would have a cosine similarity of at most 0.71 to either.
    assert min(row[4] for row in predictions[:3]) > 0.85


def test_handles_nulls_duplicates_very_long_text_and_conflicting_columns(spark, model):
    mixed_language_text = (
        f"{generate_text(SOUTH, 1, words=300)} {generate_text(NORTH, 2, words=400_000)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + \u0301?"),
        (4, "SKØR"),
        (4, "SKØR"),
        (None, mixed_language_text),
    ]
    predictions = identify_language(
        add_conflicting_columns(
            spark.createDataFrame(rows, DOCS_SCHEMA), "score", "found"
        ),
        model,
    )
    assert collect_sorted_rows(
        predictions.selectExpr("doc_id", "nearest_language", "score > 0", "found")
    ) == [
        *((doc_id, "und", False, "mine") for doc_id in (1, 2, 3)),
        *((doc_id, "north", True, "mine") for doc_id in (4, 4, None)),
    ]


def test_sampled_model_is_independent_of_partitioning(labelled):
    left, right = (
        train_language_model(labelled.repartition(num_partitions), max_examples=25)
        for num_partitions in (1, 7)
    )
    assert left.languages == right.languages and np.array_equal(
        left.centroids, right.centroids
    )


def test_empty_input(spark, model):
    assert (
        identify_language(spark.createDataFrame([], DOCS_SCHEMA), model).collect() == []
    )
    empty_model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_language(spark.createDataFrame([(1, "a")], DOCS_SCHEMA), empty_model)
    ) == [(1, "a", "und", "und", 0)]


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    predictions = language_id(spark, medium_data).join(
        read_corpus_table(spark, medium_data, "documents"), "doc_id"
    )
    assert (
        np.mean(
            [
                row.lang_pred == row.lang
                for row in predictions.where("held_out").collect()
            ]
        )
        > 0.98
    )
