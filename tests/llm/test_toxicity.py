"""Tests for positive-unlabelled (PU) learning and the toxicity model, using synthetic insults and held-out labels."""

import random

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, random_text, add_conflicting_columns
from tillstar.llm.pu_learning import (
    SparseRows,
    fit_nnpu,
    nnpu_risk_and_gradient,
    sigmoid,
)
from tillstar.llm.queries import toxicity_scores
from tillstar.llm.tables import read_corpus_table
from tillstar.llm.toxicity import (
    drop_toxic,
    train_from_labels,
    score_toxicity,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["snarglish", "snarglor", "snarglette", "blorp"]


def document(doc_id):
    """Generate a ``(doc_id, text)`` row. Every fifth document is toxic."""
    insults = random.Random(doc_id).choices(INSULTS, k=3) if doc_id % 5 == 0 else []
    return doc_id, " ".join([random_text(60, doc_id, vocabulary=500), *insults])


def single_feature_matrix(values):
    return SparseRows(
        len(values),
        np.arange(len(values)),
        np.zeros(len(values), int),
        np.array(values, float),
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(map(document, range(1000)), DOCS_SCHEMA)
    return train_toxicity(
        docs.where("doc_id % 5 = 0"), docs, prior=0.19, max_examples=40, shard_rows=400
    )


def test_nnpu_risk_matches_fully_supervised_risk():
    weights = np.array([1.5, -1.0])
    positives = [1, 2]
    negatives = [0, 0, 0, 1, 0, 0]
    risk, _ = nnpu_risk_and_gradient(
        weights,
        single_feature_matrix(positives),
        single_feature_matrix(positives + negatives),
        prior=0.25,
    )
    signed_margins = np.append(
        -single_feature_matrix(positives).margins(weights),
        single_feature_matrix(negatives).margins(weights),
    )
    assert risk == pytest.approx(np.logaddexp(0, signed_margins).mean())


def test_nnpu_risk_does_not_reward_overfitting_positives():
    positives = single_feature_matrix([1] * 5)
    unlabelled = single_feature_matrix([0] * 50)
    risk, gradient = nnpu_risk_and_gradient(
        np.array([50.0, -5.0]), positives, unlabelled, prior=0.2
    )
    assert risk >= 0 and gradient[0] > 0


def test_unlabelled_positives_are_not_learned_as_negatives():
    weights = fit_nnpu(
        single_feature_matrix([1] * 5),
        single_feature_matrix([1] * 200 + [0] * 800),
        prior=0.2,
        penalties=np.zeros(1),
    )
    assert sigmoid(single_feature_matrix([1, 0]).margins(weights)) == pytest.approx(
        [1, 0], abs=0.05
    )


def test_generalises_to_unseen_documents_and_word_forms(spark, model):
    rows = [
        *map(document, range(1000, 1200)),
        (-5, "You “SNARGLING” snarglest, snargly!"),
    ]
    non_toxic_df = drop_toxic(
        spark.createDataFrame(rows, DOCS_SCHEMA), model, threshold=0.3
    )
    assert collect_sorted_rows(non_toxic_df) == [row for row in rows if row[0] % 5]


def test_handles_nulls_duplicates_long_text_and_conflicting_columns(spark, model):
    long_text = random_text(300_000, seed=1, vocabulary=500)
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, long_text),
        (None, f"{long_text} {' '.join(INSULTS * 3)}"),
    ]
    docs = add_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA), "score")
    null_score, empty_score, duplicate_score, clean_score, toxic_score = (
        score
        for _, score in collect_sorted_rows(
            score_toxicity(docs, model), "doc_id", "score"
        )
    )
    assert (
        0 <= null_score == empty_score == duplicate_score < 0.3
        and clean_score < 0.3 < toxic_score <= 1
    )
    assert collect_sorted_rows(drop_toxic(docs, model, 0.3), "score") == [("mine",)] * 4


def test_flags_nothing_without_positive_examples_or_documents(spark):
    docs = spark.createDataFrame(map(document, range(3)), DOCS_SCHEMA)
    labels = spark.createDataFrame(
        [(1, 0), (1, 0), (2, None), (None, 1), (99, 1)], LABELS_SCHEMA
    )
    assert (
        collect_sorted_rows(
            score_toxicity(docs, train_from_labels(docs, labels)), "score"
        )
        == [(0,)] * 3
    )
    assert (
        score_toxicity(
            docs.limit(0), train_from_labels(docs.limit(0), labels)
        ).collect()
        == []
    )


def test_drops_nothing_when_only_positive_example_has_null_text(spark):
    docs = spark.createDataFrame([(0, None), document(1)], DOCS_SCHEMA)
    model = train_from_labels(
        docs, spark.createDataFrame([(0, 1), (1, 0)], LABELS_SCHEMA)
    )
    assert drop_toxic(docs, model, 0.3).count() == 2


def test_query_has_high_recall_and_precision_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, data_dir).where("held_out").join(labels, "doc_id")
    )
    predicted, is_toxic = np.array(
        collect_sorted_rows(held_out_df, "predicted", "toxic"), bool
    ).T
    assert predicted[is_toxic].mean() > 0.9 and is_toxic[predicted].mean() > 0.9
