"""Queries that run the corpus operators on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    zeroifnull,
)

from tillstar.llm.embedding_duplicates import find_embedding_duplicates
from tillstar.llm.exact_duplicates import mark_exact_duplicates
from tillstar.llm.frames import WORD_PATTERN, materialise, text_digest
from tillstar.llm.fuzzy_lines import remove_repeated_lines
from tillstar.llm.language import identify_language, train_language_model
from tillstar.llm.mixing import replicate_rows, plan_mix, cyclic_weights
from tillstar.llm.near_duplicates import cluster_near_duplicates
from tillstar.llm.pieces import encode, load_model
from tillstar.llm.substrings import remove_repeated_passages
from tillstar.llm.tables import read_corpus_table
from tillstar.llm.toxicity import train_from_labels, score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the document retained from that group."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near duplicates of earlier lines removed."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word windows and return each document's word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    kept_words = array_join(regexp_extract_all("text", lit(WORD_PATTERN), 0), " ")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest(kept_words).alias("kept_sha256")
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's degree and connected component, linking pairs with cosine similarity >= 0.95."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the nearest language for all of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_language(docs, train_language_model(docs.where(~held_out)))
    rejected = (col("language") != col("nearest_language")).alias("rejected")
    return predictions.select(
        "doc_id",
        held_out,
        col("nearest_language").alias("lang_pred"),
        "score",
        rejected,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on three quarters of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_from_labels(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights of 5, 2 and 1, and return the number of words sampled from each document."""
    columns = ["doc_id", "size", "source_size", "target"]
    plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    plan = materialise(
        plan.select(
            *columns, "source", "copies", monotonically_increasing_id().alias("entry")
        )
    )
    sampled = replicate_rows(plan).groupBy("entry").agg(F.sum("size").alias("taken"))
    return plan.join(sampled, "entry", "left").select(
        *columns, zeroifnull("taken").alias("taken"), "source", "copies"
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, token count, and whether the ids decode back to its text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, load_model(model_path), verify=True, keep_text=False)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")
