"""Tests for source mixing against hand-computed target sizes and copy counts."""

from collections import Counter

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import assert_query_matches_sql, add_conflicting_columns
from tillstar.errors import RequestError
from tillstar.llm.mixing import mix_sources, plan_mix, weights_by_name, cyclic_weights
from tillstar.llm.queries import source_mix

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def create_corpus(spark, doc_counts_by_source):
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return spark.createDataFrame(
        [(doc_id, "two\twords", source) for doc_id, source in enumerate(sources)],
        SOURCE_DOCS_SCHEMA,
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, either_size):
    # Of 10,000 words, B is capped at 300. The null source's 5/8 of the rest exceeds its cap of 4,200, leaving 5,500.
    docs = create_corpus(spark, {"B": 50, "a": 1250, "é": 3000, None: 700})
    plan_df = plan_mix(docs, cyclic_weights([5, 2, 1]))
    targets = dict(plan_df.select("source", "target").distinct().collect())
    assert targets == pytest.approx(
        {"B": 300, "a": 5500 * 2 / 3, "é": 5500 / 3, None: 4200}
    )
    assert set(collect_sorted_rows(plan_df, "source", "copies")) == {
        ("B", 3),
        ("a", 1),
        ("a", 2),
        ("é", 0),
        ("é", 1),
        (None, 3),
    }
    sampled_counts = Counter(
        row.source for row in mix_sources(docs, cyclic_weights([5, 2, 1])).collect()
    )
    assert {
        source: 2 * count for source, count in sampled_counts.items()
    } == pytest.approx(targets, rel=0.08)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = create_corpus(spark, {"a": 200})
    weights = weights_by_name({"a": 1})
    baseline_rows = collect_sorted_rows(mix_sources(docs, weights, share=0.5))
    assert baseline_rows == collect_sorted_rows(
        mix_sources(docs.repartition(5), weights, share=0.5)
    )
    assert baseline_rows != collect_sorted_rows(
        mix_sources(docs, weights, share=0.5, seed=1)
    )


def test_handles_nulls_duplicates_long_text_and_conflicting_columns(spark):
    rows = [
        (1, "x", "a"),
        (1, "x", "a"),
        (None, "y", "a"),
        (2, None, "a"),
        (3, "", "b"),
        (4, "w " * 500_000, "c"),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, SOURCE_DOCS_SCHEMA),
        "size",
        "copies",
        "draw",
        "_salt",
        "col",
    )
    weights = weights_by_name({"a": 1, "b": 1})
    assert collect_sorted_rows(
        plan_mix(docs, weights), "doc_id", "size", "source_size", "copies"
    ) == [
        (1, 1, 3, 3),
        (1, 1, 3, 3),
        (2, 0, 3, 3),
        (3, 0, 0, 0),
        (4, 500_000, 500_000, 0),
        (None, 1, 3, 3),
    ]
    mixed_df = mix_sources(docs, weights)
    assert (
        mixed_df.columns == docs.columns
        and collect_sorted_rows(mixed_df, "copies") == [("mine",)] * 12
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(create_corpus(spark, {}), cyclic_weights([1])).collect() == []
    with pytest.raises(RequestError):
        weights_by_name({"a": -1})


def test_query_matches_sql(spark, medium_data):
    assert_query_matches_sql(spark, source_mix, medium_data)
