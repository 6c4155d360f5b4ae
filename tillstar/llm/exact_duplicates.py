"""Exact deduplication that avoids skew by keeping hot keys out of the shuffle.

A Misra-Gries summary identifies the hot digests. Their exact counts and ids to keep are then computed and
broadcast, so their duplicates are dropped map-side. All other rows are shuffled by digest, and none of those
groups holds more than 1 / (counters + 1) of the rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
)

from tillstar.llm.frames import (
    ROW_STRUCT_COLUMN,
    wrap_in_struct,
    field,
    materialise,
    text_digest,
    unwrap_struct,
)
from tillstar.llm.heavy_hitters import misra_gries
from tillstar.session import get_shuffle_partitions

MIN_COUNTERS = 255


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical, regardless of length; null is treated as an empty string. Each group
    keeps the row with the largest id, with null ids ranked lowest. Exactly one row per group is ``kept``, even if
    entire rows are duplicated. Other columns are ignored, and empty input produces empty output.

    Args:
        counters: the maximum number of digests to broadcast. It affects work distribution, never the result. With
            the default, no shuffled group exceeds one shuffle partition's share of the rows.
    """
    digests = _compute_digests(docs, id_column, text_column)
    rows = digests.join(_resolve_hot_digests(digests, counters), "digest", "left")
    is_hot = isnotnull("copies")
    digest_window = Window.partitionBy("digest")
    hot_rows = rows.where(is_hot).selectExpr(
        "id", "winner.id", "copies", "entry = winner.entry", "digest"
    )
    shuffled_rows = rows.where(~is_hot).select(
        "id",
        F.max("id").over(digest_window),
        count("*").over(digest_window),
        row_number().over(digest_window.orderBy(desc("id"))) == 1,
        "digest",
    )
    return hot_rows.union(shuffled_rows).toDF(
        id_column, "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_copies(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return the full rows that :func:`mark_exact_duplicates` keeps, breaking ties on id by the other columns."""
    hot_digests = _resolve_hot_digests(
        _compute_digests(docs, id_column, text_column), counters
    )
    rows = (
        wrap_in_struct(docs)
        .withColumn("digest", text_digest(field(text_column)))
        .join(hot_digests, "digest", "left")
    )
    tiebreaker = to_json(col(ROW_STRUCT_COLUMN).dropFields(f"`{text_column}`"))
    rank = row_number().over(
        Window.partitionBy("digest").orderBy(field(id_column).desc(), tiebreaker)
    )
    candidates = rows.where(
        isnull("copies") | field(id_column).eqNullSafe(col("winner.id"))
    )
    return unwrap_struct(candidates.withColumn("rank", rank).where("rank = 1"))


def _compute_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each row's ``id`` and ``digest``, plus a surrogate key ``entry`` that distinguishes duplicate rows."""
    columns = (
        field(id_column),
        text_digest(field(text_column)),
        monotonically_increasing_id(),
    )
    return materialise(
        wrap_in_struct(docs).select(*columns).toDF("id", "digest", "entry")
    )


def _resolve_hot_digests(digests: DataFrame, counters: int | None) -> DataFrame:
    """Build a broadcast lookup of at most ``counters`` hot digests with their exact ``copies`` and ``winner``."""
    counters = counters or max(
        MIN_COUNTERS, get_shuffle_partitions(digests.sparkSession)
    )
    candidates = misra_gries(digests, "digest", counters).select(
        col("key").alias("digest")
    )
    hot_rows = digests.join(broadcast(candidates), "digest", "left_semi")
    winner = F.max(struct("id", "entry")).alias("winner")
    digest_stats = hot_rows.groupBy("digest").agg(winner, count("*").alias("copies"))
    return broadcast(materialise(digest_stats.where("copies > 1")))
