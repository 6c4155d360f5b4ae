"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import replace_random_words, random_text, add_conflicting_columns
from tillstar.llm.pieces import decode, load_model
from tillstar.sources.tables import table_path


def write_data_dir(spark, data_dir, documents, labels):
    docs = spark.createDataFrame(documents, "doc_id long, text string, source string")
    docs = add_conflicting_columns(
        docs, "score", "size", "copies", "kept", "key", "n_tokens"
    )
    docs.write.parquet(table_path(data_dir, "documents"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        table_path(data_dir, "labels")
    )
    return str(data_dir)


def test_applies_every_stage(spark, tmp_path):
    clean_texts = {doc_id: random_text(100, doc_id) for doc_id in range(200)}
    toxic_texts = {
        doc_id: f"{random_text(100, doc_id)} blorp blorp blorp"
        for doc_id in range(200, 240)
    }
    edge_cases = {
        300: clean_texts[0],
        301: replace_random_words(clean_texts[1], 1, seed=1),
        302: "",
        303: None,
        None: "no id",
    }
    texts = clean_texts | toxic_texts | edge_cases
    documents = [
        (doc_id, text, "rare" if doc_id == 2 else None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in toxic_texts)) for doc_id in range(0, 240, 2)]

    result_df = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, documents + documents[:5], labels)
    )
    rows = decode(result_df, load_model()).collect()
    doc_ids = [row.doc_id for row in rows]
    assert not {*toxic_texts, 0, 301, 302} & set(doc_ids)
    assert (
        doc_ids.count(2) == 3
        and len(doc_ids) - len(set(doc_ids)) == 2
        and len(doc_ids) == pytest.approx(202, abs=6)
    )
    assert all(
        row.text == texts[row.doc_id] and row.score == row.copies == "mine"
        for row in rows
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )
