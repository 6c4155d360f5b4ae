"""Mix corpus sources to target weights by upsampling or downsampling whole documents."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat_ws,
    conv,
    count_if,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    md5,
    regexp_count,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from tillstar.errors import RequestError
from tillstar.llm.frames import (
    ROW_STRUCT_COLUMN,
    WORD_PATTERN,
    wrap_in_struct,
    field,
    null_to_empty,
    materialise,
    unwrap_struct,
)
from tillstar.operators.joins import skew_aware_join
from tillstar.operators.ordering import prepare_ordered

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_DRAW_HEX_DIGITS = 13


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source in ``weights``, falling back to ``default_weight``."""
    _require_finite_non_negative([*weights.values(), default_weight])
    weight = lit(float(default_weight))
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), float(value)).otherwise(weight)
    return lambda sources_df: sources_df.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``cycle`` round-robin to sources in code point order, nulls last."""
    _require_finite_non_negative(cycle)

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        keyed_df = sources_df.withColumn("unnamed", isnull("source").cast("int"))
        numbered_df = (
            prepare_ordered(keyed_df, ["unnamed", "source"]).row_number("place").rows
        )
        cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
        return numbered_df.select(
            *sources_df.columns,
            get(lit([float(value) for value in cycle]), cycle_index).alias("weight"),
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    *,
    share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how many times the row appears in the mix).

    A document's size is its uncapped word count, or 0 for null or empty text. A budget of ``share`` times the total
    word count is allocated to sources by weight. Each target is capped at ``max_rate`` times the source's size, and
    the excess is redistributed to the other sources by weight. A source's sampling rate is its target divided by its
    size. Each document gets floor(rate) copies, plus one more with probability equal to the rate's fractional part.

    Sampling is deterministic: it hashes ``seed`` with the id, or with the text if the id is null. Duplicate rows are
    all counted and get the same number of copies. A null source is treated as its own source. Sources with no weight
    or no words get zero copies, and empty input gives empty output. Existing columns with these names are replaced.
    """
    _require_finite_non_negative([share, max_rate])
    sized_df = wrap_in_struct(docs).select(
        ROW_STRUCT_COLUMN,
        field(source_column).alias("source"),
        regexp_count(null_to_empty(field(text_column)), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        _deterministic_uniform(
            seed, coalesce(field(id_column).cast("string"), field(text_column))
        ).alias("draw"),
    )
    sources_df = materialise(
        weights(
            materialise(
                sized_df.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
    )
    target = least(
        col("weight") * _words_per_weight(sources_df, share, max_rate),
        col("source_size") * max_rate,
    )
    targets_df = sources_df.withColumn(
        "target", when(col("weight") > 0, target).otherwise(0.0)
    )
    rate = least(zeroifnull(try_divide("target", "source_size")), lit(max_rate))
    return unwrap_struct(
        skew_aware_join(
            sized_df, targets_df, ["source"], spread_by="draw", match_nulls=True
        ),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=floor(rate) + (col("draw") < rate - floor(rate)).cast("long"),
    )


def replicate_rows(plan_df: DataFrame) -> DataFrame:
    """Repeat each row of a :func:`plan_mix` result ``copies`` times."""
    return unwrap_struct(
        wrap_in_struct(plan_df).select(
            ROW_STRUCT_COLUMN,
            explode(array_repeat(lit(0), field("copies").cast("int"))),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    **options: float,
) -> DataFrame:
    """Return the mixed corpus with the same columns as ``docs``. See :func:`plan_mix` for the rules and ``options``."""
    keyed_df = wrap_in_struct(docs).select(
        ROW_STRUCT_COLUMN, field(id_column), field(text_column), field(source_column)
    )
    return unwrap_struct(
        replicate_rows(
            plan_mix(
                keyed_df.toDF(ROW_STRUCT_COLUMN, "doc_id", "text", "source"),
                weights,
                **options,
            )
        )
    )


def _words_per_weight(sources_df: DataFrame, share: float, max_rate: float) -> float:
    """Return words per unit of weight after redistributing the excess of capped sources; infinity if all are capped."""
    capacity = col("source_size") * max_rate
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * words_per_weight >= capacity)
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        if num_capped <= prev_num_capped:
            return words_per_weight
        words_per_weight = (share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _deterministic_uniform(seed: int, key: Column) -> Column:
    """Hash ``seed`` and ``key`` to a deterministic uniform value in [0, 1)."""
    hex_digits = substring(
        md5(concat_ws(":", lit(str(seed)), key)), 1, _DRAW_HEX_DIGITS
    )
    return conv(hex_digits, 16, 10).cast("long") / 16**_DRAW_HEX_DIGITS


def _require_finite_non_negative(numbers: Sequence[float]) -> None:
    if not numbers or not all(0 <= number < math.inf for number in numbers):
        raise RequestError(
            f"weights, share and rate must be finite numbers of at least 0, not {list(numbers)}"
        )
