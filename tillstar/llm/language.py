"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalised TF-IDF vector of hashed character 1-, 2- and 3-grams. Spherical k-means
fits several centroids per language to cover different scripts and domains. A text is assigned the language of the
centroid with the highest cosine similarity, unless that similarity is below the rejection threshold.
"""

import functools
import itertools
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_distinct,
    floor,
    log1p,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillstar.errors import DataError
from tillstar.llm.batches import (
    to_list_array,
    matrix_to_list_array,
    counts_to_offsets,
    find_run_starts,
    slice_batches,
    slice_texts,
    with_computed_columns,
)
from tillstar.llm.frames import wrap_in_struct, field, materialise, unwrap_struct

UNDETERMINED_LANGUAGE = "und"
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
# Caps the model size, since each centroid takes 256 KB.
MAX_LANGUAGES = 500

_PREDICTION_SCHEMA = "language string, nearest_language string, score double"


class _SparseVectors(NamedTuple):
    """CSR matrix: row n holds the ``features`` and ``values`` from ``offsets[n]`` to ``offsets[n + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        spans = itertools.starmap(slice, itertools.pairwise(self.offsets.tolist()))
        return np.array(
            [
                self.values[span] @ matrix.take(self.features[span], axis=0)
                for span in spans
            ]
        )


@dataclass(frozen=True, eq=False)
class _Vectoriser:
    """Hashing TF-IDF vectoriser. ``alphabet`` maps letter code points to lower case and everything else to 0."""

    alphabet: np.ndarray
    idf: np.ndarray

    def counts(self, texts: pa.Array) -> _SparseVectors:
        """Count hashed n-grams: each letter's unigram, the bigram ending at it, and the trigram centred on it."""
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *strings, " "]).encode("utf-32-le"), "<u4"
        )
        codes = self.alphabet.take(code_points, mode="clip")
        is_letter = codes[1:-1] > 0
        row_prefixes = np.repeat(
            np.arange(len(strings), dtype=np.uint32) << FEATURE_BITS,
            [len(text) + 1 for text in strings],
        )
        row_prefixes = row_prefixes[is_letter]
        ngram_hash = np.uint32(0)
        keys = []
        for characters in (codes[1:-1], codes[:-2], codes[2:]):
            ngram_hash = (
                (ngram_hash ^ ngram_hash >> 15) + characters[is_letter] + 1
            ) * np.uint32(0x9E3779B1)
            keys.append(row_prefixes | ngram_hash >> 32 - FEATURE_BITS)
        keys = np.sort(np.concatenate(keys))
        run_starts = find_run_starts(keys)
        offsets = np.searchsorted(
            keys[run_starts] >> FEATURE_BITS, np.arange(len(strings) + 1)
        )
        return _SparseVectors(
            offsets,
            (keys[run_starts] % NUM_FEATURES).astype(np.int32),
            np.diff(run_starts, append=len(keys)),
        )

    def unit_vectors(self, texts: pa.Array) -> _SparseVectors:
        counts = self.counts(texts)
        weights = counts.values * self.idf[counts.features]
        row_indices = counts.rows()
        return counts._replace(
            values=(
                weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
            ).astype(np.float32)
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Classifier with one ``centroids`` column and one ``min_cosines`` rejection threshold per ``languages`` entry."""

    vectoriser: _Vectoriser
    centroids: np.ndarray
    languages: tuple[str, ...]
    min_cosines: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        # Append a zero column as a sentinel for the undetermined language. It never outscores a real centroid.
        similarities = np.pad(
            self.vectoriser.unit_vectors(texts).times(self.centroids), ((0, 0), (0, 1))
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        nearest = np.where(has_letter, similarities.argmax(axis=1), -1)
        scores = (
            similarities[np.arange(len(texts)), nearest].astype(np.float64).clip(0, 1)
        )
        predicted = np.where(
            scores >= np.append(self.min_cosines, 0)[nearest], nearest, -1
        )
        labels = np.array([*self.languages, UNDETERMINED_LANGUAGE], object)
        columns = [labels[predicted], labels[nearest], scores]
        return pa.StructArray.from_arrays(
            columns, ["language", "nearest_language", "score"]
        )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``nearest_language``, ``score`` (its cosine similarity) and ``language`` (``und`` if below the threshold).

    Existing columns with these names are replaced. Texts are never truncated. If the text is null or has no letters,
    or the model is empty, both language columns are ``und`` and the score is 0. Ties go to the language that sorts
    first. Rows are scored independently, so duplicates get the same result and empty input gives empty output.
    """
    identify_udf = arrow_udf(
        lambda texts: pa.concat_arrays(map(model.identify, slice_texts(texts))),
        _PREDICTION_SCHEMA,
    )
    predictions_df = wrap_in_struct(docs).withColumn(
        "found", identify_udf(field(text_column))
    )
    return unwrap_struct(
        predictions_df,
        **{
            name: col("found")[name]
            for name in predictions_df.schema["found"].dataType.names
        },
    )


def train_language_model(
    labelled_df: DataFrame,
    *,
    max_centroids: int = 4,
    max_examples: int = 1000,
    min_similarity_ratio: float = 0.3,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model on the rows that have a language label and contain at least one letter.

    Document frequencies and rejection thresholds use all of these rows. Up to ``max_centroids`` centroids per language
    are fitted on a hash-based sample of at most ``max_examples`` distinct texts. A prediction is rejected if its score
    is below ``min_similarity_ratio`` times the mean score of the training texts with the same nearest language.
    """
    train_df = (
        labelled_df.select(text_column, language_column)
        .toDF("text", "lang")
        .dropna()
        .where(r"text RLIKE '\\p{L}'")
    )
    vectoriser = _Vectoriser(_build_alphabet(), np.ones(NUM_FEATURES))
    vectoriser = replace(
        vectoriser, idf=_inverse_document_frequencies(train_df, vectoriser)
    )

    def vectorise(texts: pa.Array) -> list[pa.Array]:
        offsets, *arrays = vectoriser.unit_vectors(texts)
        return [to_list_array(values, offsets) for values in arrays]

    schema = "features array<int>, weights array<float>"
    vectors_df = with_computed_columns(
        _sample_per_language(train_df, max_examples),
        "text",
        vectorise,
        schema,
        keep_column=False,
    )
    centroids = vectors_df.groupBy("lang").applyInArrow(
        lambda examples: _fit_centroids(examples, max_centroids),
        "lang string, centroid array<float>",
    )
    centroids = centroids.toArrow().sort_by("lang")
    languages = tuple(centroids["lang"].to_pylist())
    centroid_matrix = (
        pc.list_flatten(centroids["centroid"])
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
        .T.copy()
    )
    model = LanguageModel(
        vectoriser, centroid_matrix, languages, np.zeros(len(languages))
    )

    mean_scores = dict(
        identify_language(train_df, model)
        .groupBy("nearest_language")
        .avg("score")
        .collect()
    )
    return replace(
        model,
        min_cosines=min_similarity_ratio
        * np.array([mean_scores.get(language, 0) for language in languages]),
    )


@functools.cache
def _build_alphabet() -> np.ndarray:
    """Build the lower-case lookup table for letters and combining marks. Only Unicode planes 0-3 contain letters."""
    characters = map(chr, range(0x40000))
    return np.array(
        [
            ord(char.lower()[0]) * (unicodedata.category(char)[0] in "LM")
            for char in characters
        ],
        np.uint32,
    )


def _inverse_document_frequencies(df: DataFrame, vectoriser: _Vectoriser) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in slice_batches(batches, "text"):
            doc_counts[:-1] += np.bincount(
                vectoriser.counts(batch["text"]).features, minlength=NUM_FEATURES
            )
            doc_counts[-1] += len(batch)
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "documents": doc_counts[doc_counts > 0],
            }
        )

    totals = (
        df.mapInArrow(count_doc_frequencies, "feature long, documents long")
        .groupBy("feature")
        .sum("documents")
        .toArrow()
    )
    doc_counts = np.bincount(
        *(column.to_numpy() for column in totals.columns), NUM_FEATURES + 1
    )
    return 1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))


def _sample_per_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language by smallest hash. Only sampled texts are shuffled.

    The hash cutoff comes from a log-scale histogram (each bin is 4% wider than the last), which avoids sorting the
    texts of each language.
    """
    hashed_df = df.withColumn("key", shiftrightunsigned(xxhash64("text"), 1))
    bins = hashed_df.groupBy("lang", floor(25 * log1p("key")))
    histogram_df = bins.agg(
        count_distinct("key").alias("texts"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    fits_in_sample = (
        F.sum("texts").over(Window.partitionBy("lang").orderBy("low")) <= sample_size
    )
    cutoff = coalesce(F.max(when(col("fits"), col("high"))), F.min("low")).alias(
        "limit"
    )
    cutoffs_df = materialise(
        histogram_df.withColumn("fits", fits_in_sample).groupBy("lang").agg(cutoff)
    )
    if (num_languages := cutoffs_df.count()) > MAX_LANGUAGES:
        raise DataError(
            f"the labels name {num_languages} languages, and a model can hold {MAX_LANGUAGES}"
        )
    return (
        hashed_df.join(broadcast(cutoffs_df), "lang")
        .where("key <= limit")
        .dropDuplicates(["lang", "key"])
    )


def _fit_centroids(examples: pa.Table, max_centroids: int) -> pa.Table:
    """Run spherical k-means from a round-robin assignment until the mean cosine similarity converges.

    Each centroid after the first requires ten examples.
    """
    features, weights = examples.sort_by("key").select(["features", "weights"]).columns
    offsets = counts_to_offsets(pc.list_value_length(features).to_numpy())
    vectors = _SparseVectors(
        offsets,
        pc.list_flatten(features).to_numpy(),
        pc.list_flatten(weights).to_numpy(),
    )
    num_clusters = min(max_centroids, 1 + len(examples) // 10)
    row_indices = vectors.rows()
    assignments = np.arange(len(examples)) % num_clusters
    score = -1.0
    while True:
        sums = np.bincount(
            vectors.features * num_clusters + assignments[row_indices],
            vectors.values,
            NUM_FEATURES * num_clusters,
        )
        sums = (
            sums.reshape(NUM_FEATURES, num_clusters)
            .astype(np.float32)
            .take(np.unique(assignments), axis=1)
        )
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=0), np.finfo(np.float32).tiny
        )
        similarities = vectors.times(centroids)
        prev_score = score
        assignments = similarities.argmax(axis=1)
        score = similarities.max(axis=1).mean()
        if score < prev_score + 1e-5:
            return pa.table(
                {
                    "lang": examples["lang"][: centroids.shape[1]],
                    "centroid": matrix_to_list_array(centroids.T),
                }
            )
