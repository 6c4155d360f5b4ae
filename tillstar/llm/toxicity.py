"""A toxicity classifier trained on confirmed toxic texts and an unlabelled corpus, with no negative examples.

Terms are words and word stems. Those significantly more frequent in the toxic texts than in the corpus are selected as
features. The corpus is then split into shards, one classifier is trained per shard with non-negative positive-unlabelled
(nnPU) learning, and the weights are averaged. Each term has both a count and a density feature, so that explicit abuse
is not diluted in a long document, while an ambiguous word only matters when it is frequent.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillstar.errors import RequestError
from tillstar.llm.batches import (
    expand_run_lengths,
    to_list_array,
    counts_to_offsets,
    slice_batches,
    slice_texts,
    with_computed_columns,
)
from tillstar.llm.frames import (
    ROW_STRUCT_COLUMN,
    wrap_in_struct,
    field,
    null_to_empty,
    materialise,
    unwrap_struct,
)
from tillstar.llm.hashing import span_hashes, split_words
from tillstar.llm.pu_learning import SparseRows, fit_nnpu, sigmoid

MAX_EXAMPLES = 5000
STEM_BYTE_LENGTHS = range(4, 9)
MAX_CANDIDATES = 300_000
MAX_TERMS = 2048
# Minimum G statistic (twice the log-likelihood ratio) for a term's frequency in toxic texts versus the corpus.
MIN_EVIDENCE = 12.0
MIN_TOXIC_SHARE = 0.3
# Cap on a term's count per text. Further occurrences only increase its density.
MAX_TERM_FREQUENCY = 5
TYPICAL_TEXT_BYTES = 2000

_WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear model holding the hashes of the selected ``terms`` and the feature ``weights``, with the intercept last."""

    terms: pd.Index
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        return sigmoid(
            _build_features(
                _count_terms(texts, self.terms)[1], sizes, len(self.terms)
            ).margins(self.weights)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column between 0 and 1, where higher means more likely to be toxic.

    Texts are never truncated, and null is scored as an empty string. Rows are scored independently, so duplicate rows
    get the same score and empty input gives empty output.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(model.scores, slice_texts(texts)), pa.float64()
        ).combine_chunks()

    return unwrap_struct(
        wrap_in_struct(docs), score=arrow_udf(score_texts, "double")(field(text_column))
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, returning only the input columns."""
    scored = score_toxicity(
        wrap_in_struct(docs).withColumn("text", field(text_column)), model
    )
    return unwrap_struct(
        scored.where(col("score") < threshold).select(ROW_STRUCT_COLUMN)
    )


def train_from_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Run :func:`train_toxicity` on ``docs`` (``doc_id``, ``text``), given ``labels`` (``toxic`` 1 or 0) for a subset.

    The positive examples are a hash sample of at most ``max_examples`` documents labelled 1. Labels of 0 are only used
    to estimate the class prior, so the labelled documents should be a random sample. Null labels, null ids and ids with
    no matching document are ignored. If a document has conflicting labels, 1 takes precedence.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = materialise(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    n_toxic, n_labelled = doc_labels.agg(
        count_if(col("toxic") == 1), count("*")
    ).first()
    # An overestimated prior leaves false positives unpenalised, so lower the estimate by two standard errors.
    prior = n_toxic / n_labelled / (1 + 2 / math.sqrt(n_toxic)) if n_toxic else 0.0
    sampled = (
        doc_labels.where("toxic = 1").orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    return train_toxicity(
        docs.join(broadcast(sampled), "doc_id", "left_semi"),
        docs,
        prior,
        max_examples=max_examples,
    )


def train_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    *,
    max_examples: int = MAX_EXAMPLES,
    shard_rows: int = 25_000,
    text_column: str = "text",
) -> ToxicityModel:
    """Train on ``toxic`` texts and all ``unlabelled`` texts, where ``prior`` is the toxic fraction of the latter.

    The toxic texts are deduplicated and hash-sampled down to at most ``max_examples``. If either DataFrame is empty or
    the prior is 0, the model scores every text as 0.
    """
    if not 0 <= prior < 1:
        raise RequestError(f"the prior must be at least 0 and below 1, not {prior}")
    text = null_to_empty(text_column)
    toxic, corpus = (
        df.select(text.alias("text"), xxhash64(text).alias("key"))
        for df in (toxic, unlabelled)
    )
    examples = _sample_texts(toxic, max_examples)
    n_examples = examples.count()
    n_corpus = corpus.count()
    if not (n_examples and n_corpus and prior):
        return ToxicityModel(pd.Index([], np.int64), np.array([0, -np.inf]))

    candidates = (
        _compute_term_stats(examples)
        .where("documents > 1")
        .orderBy(desc("uses"), "term")
        .limit(MAX_CANDIDATES)
    )
    observed = _as_series(candidates.select("term", "uses"))
    corpus_counts = _as_series(
        _compute_term_stats(corpus, observed.index).select("term", "uses")
    )
    expected = (
        (corpus_counts.reindex(observed.index, fill_value=0) + 0.5)
        * n_examples
        / n_corpus
    )
    evidence = 2 * (observed * np.log(observed / expected) - observed + expected)
    is_informative = (evidence >= MIN_EVIDENCE) & (
        observed / expected >= max(MIN_TOXIC_SHARE / prior, 1)
    )
    evidence = evidence[is_informative].nlargest(MAX_TERMS)
    # Terms with weaker evidence get stronger regularisation.
    penalties = (prior / n_examples * (MIN_EVIDENCE / evidence) ** 2).to_numpy()

    positive = _build_feature_matrix(
        _vectorise_texts(examples, evidence.index).toArrow(), len(evidence)
    )
    fit = partial(_fit_shard, positive, prior, penalties)
    # Deduplicate first to avoid skew, as all copies of a frequent text would hash to the same shard.
    distinct = _vectorise_texts(corpus, evidence.index).dropDuplicates(["key"])
    shards = distinct.groupBy(pmod("key", lit(math.ceil(n_corpus / shard_rows))))
    shard_weights = shards.applyInArrow(
        lambda shard: fit(shard), "feature long, weight double, rows long"
    )
    mean_weights = shard_weights.groupBy("feature").agg(
        expr("sum(weight * rows) / sum(rows)")
    )
    return ToxicityModel(
        evidence.index, _as_series(mean_weights).sort_index().to_numpy(np.float32)
    )


def _sample_texts(texts: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` distinct texts with the smallest hash keys."""
    distinct = materialise(texts.dropDuplicates(["key"]))
    max_key = (
        distinct.select("key").orderBy("key").limit(size).agg(F.max("key")).first()[0]
    )
    return distinct.where(col("key") <= max_key)


def _compute_term_stats(texts: DataFrame, terms: pd.Index | None = None) -> DataFrame:
    """Compute document frequency (``documents``) and capped count (``uses``) per term, limited to ``terms`` if given."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            _count_terms(batch["text"], terms)
            for batch in slice_batches(batches, "text")
        )
        if terms is None:
            yield from (
                _aggregate_term_counts(batch_terms, [counts])
                for batch_terms, counts in batch_counts
            )
        else:
            yield _aggregate_term_counts(terms, (counts for _, counts in batch_counts))

    partial_counts = texts.mapInArrow(
        count_partition, "term long, documents long, uses long"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("uses").alias("uses")
    )


def _aggregate_term_counts(
    terms: pd.Index, batch_counts: Iterable[SparseRows]
) -> pa.RecordBatch:
    doc_freq, term_freq = np.zeros((2, len(terms)), np.int64)
    for counts in batch_counts:
        np.add.at(doc_freq, counts.column, 1)
        np.add.at(
            term_freq, counts.column, np.minimum(counts.value, MAX_TERM_FREQUENCY)
        )
    return pa.record_batch(
        {"term": terms.to_numpy(), "documents": doc_freq, "uses": term_freq}
    ).filter(term_freq > 0)


def _count_terms(
    texts: pa.Array, terms: pd.Index | None
) -> tuple[pd.Index, SparseRows]:
    """Return the vocabulary (``terms``, or all observed terms if None) and a sparse document-term count matrix."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "),
        _WORD_BYTES,
    )
    word_ids, hashes = pd.factorize(words.hashes())
    starts = np.empty(len(hashes), np.int64)
    lengths = np.empty(len(hashes), np.int64)
    starts[word_ids], lengths[word_ids] = words.starts, words.ends - words.starts
    # Expand each distinct word into terms: variant 0 is the full word, and the rest are its stems.
    term_word_ids, variant = expand_run_lengths(
        1 + np.clip(lengths - STEM_BYTE_LENGTHS[0] + 1, 0, len(STEM_BYTE_LENGTHS))
    )
    stem_hashes = ~span_hashes(
        words.data,
        starts[term_word_ids],
        starts[term_word_ids] + STEM_BYTE_LENGTHS[0] + variant - 1,
    )
    term_hashes = np.where(variant == 0, hashes[term_word_ids], stem_hashes).view(
        np.int64
    )

    terms = pd.Index(term_hashes).unique() if terms is None else terms
    columns = terms.get_indexer(term_hashes)
    terms_per_word = np.bincount(term_word_ids[columns >= 0], minlength=len(hashes))
    occurrence, term_offset = expand_run_lengths(terms_per_word[word_ids])
    columns = columns[columns >= 0][
        counts_to_offsets(terms_per_word)[word_ids[occurrence]] + term_offset
    ]
    rows = np.repeat(np.arange(len(texts)), np.diff(words.first))[occurrence]
    cells, counts = np.unique(rows << 32 | columns, return_counts=True)
    return terms, SparseRows(len(texts), cells >> 32, cells & 0xFFFFFFFF, counts)


def _build_features(
    counts: SparseRows, text_bytes: np.ndarray, n_terms: int
) -> SparseRows:
    """Build count and density features for each term, plus a text length feature that can only lower the score."""
    length_norms = 1 + text_bytes / TYPICAL_TEXT_BYTES
    capped_counts = np.minimum(counts.value, MAX_TERM_FREQUENCY)
    densities = counts.value / length_norms[counts.row]
    return SparseRows(
        counts.count,
        np.concatenate([counts.row, counts.row, np.arange(counts.count)]),
        np.concatenate(
            [counts.column, n_terms + counts.column, np.full(counts.count, 2 * n_terms)]
        ),
        np.concatenate(
            [np.log1p(capped_counts), np.log1p(densities), -np.log(length_norms)]
        ),
    )


def _vectorise_texts(texts: DataFrame, terms: pd.Index) -> DataFrame:
    """Return each text's ``key``, size in ``bytes``, and sparse term vector as indices (``terms``) and ``counts``."""

    def vectorise_batch(batch: pa.Array) -> list[pa.Array]:
        _, counts = _count_terms(batch, terms)
        offsets = counts_to_offsets(np.bincount(counts.row, minlength=counts.count))
        return [
            to_list_array(values.astype(np.int32), offsets)
            for values in (counts.column, counts.value)
        ]

    with_sizes = texts.select("key", octet_length("text").alias("bytes"), "text")
    return with_computed_columns(
        with_sizes,
        "text",
        vectorise_batch,
        "terms array<int>, counts array<int>",
        keep_column=False,
    )


def _build_feature_matrix(vectors: pa.Table, n_terms: int) -> SparseRows:
    """Build a feature matrix from term vectors, sorted by key so that sums do not depend on input row order."""
    terms, counts, sizes = (
        vectors.sort_by("key").select(["terms", "counts", "bytes"]).columns
    )
    entries = (
        array.to_numpy()
        for array in (
            pc.list_parent_indices(terms),
            *map(pc.list_flatten, (terms, counts)),
        )
    )
    return _build_features(
        SparseRows(len(vectors), *entries), sizes.to_numpy(), n_terms
    )


def _fit_shard(
    positive: SparseRows, prior: float, penalties: np.ndarray, shard: pa.Table
) -> pa.Table:
    weights = fit_nnpu(
        positive,
        _build_feature_matrix(shard, len(penalties)),
        prior,
        np.hstack([penalties, penalties, 0]),
    )
    return pa.table(
        {
            "feature": np.arange(len(weights)),
            "weight": weights,
            "rows": np.full(len(weights), len(shard)),
        }
    )


def _as_series(pairs: DataFrame) -> pd.Series:
    keys, values = (column.to_numpy() for column in pairs.toArrow().columns)
    return pd.Series(values, keys)
