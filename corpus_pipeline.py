"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is materialised to
Parquet before the next stage starts, so losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.exact_duplicates import drop_copies
from tillstar.llm.frames import materialise
from tillstar.llm.mixing import mix_sources, cyclic_weights
from tillstar.llm.near_duplicates import drop_near_duplicates
from tillstar.llm.pieces import encode, load_model
from tillstar.llm.queries import SOURCE_WEIGHTS, TOXICITY_THRESHOLD
from tillstar.llm.tables import read_corpus_table
from tillstar.llm.toxicity import drop_toxic, train_from_labels
from tillstar.session import build_session
from tillstar.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model from the ``labels`` table and drop the documents it scores as toxic."""
    return drop_toxic(
        docs,
        train_from_labels(docs, read_corpus_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its target weight. Upsampled rows keep their original id."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token ids and record whether they decode back to the original."""
    return encode(docs, load_model(), verify=True, keep_text=False)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``.

    Extra columns are passed through, and empty input produces empty output. See each stage's operator for how it
    handles nulls, ties and duplicate rows.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in PIPELINE_STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
