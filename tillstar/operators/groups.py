"""Per-group deduplication, top-N selection and aggregation helpers."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, struct, when
from pyspark.sql.types import BooleanType, NumericType

from tillstar.functions.text import sql_name
from tillstar.operators.joins import estimate_size_bytes
from tillstar.session import get_shuffle_partitions

SKETCHES_PER_CORE = 4
MAX_BYTES_PER_SKETCH = 2**32


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key. Null is treated as a regular key.

    Rows are partially aggregated before the shuffle, so a hot key costs only one shuffled row per task.
    """
    return _deduplicate_by_key(df, keys, "min_by", order_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key."""
    return _deduplicate_by_key(df, keys, "max_by", order_by)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``rank_column``. Spark limits each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= n)


def most_frequent(value: str, count: str) -> Column:
    """Build an aggregate for the non-null mode of pre-counted values. Ties are broken by the lowest value."""
    return F.min(
        when(col(value).isNotNull(), struct(-col(count), col(value).alias("value")))
    )["value"]


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``df`` into multiple rows per group in one pass. Each row spec maps column names to SQL expressions."""
    structs = (
        ", ".join(f"{sql} AS {sql_name(name)}" for name, sql in spec.items())
        for spec in row_specs
    )
    rows_array = expr(f"array({', '.join(f'struct({fields})' for fields in structs)})")
    return df.groupBy(*by).agg(rows_array.alias("_rows")).select(*by, inline("_rows"))


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to a partition count based on cluster size, keeping more if each would exceed 4 GB.

    Every task emits one sketch per group it sees, and a single task then merges all the sketches for a group.
    """
    spark = df.sparkSession
    partitions_by_size = min(estimate_size_bytes(df) // MAX_BYTES_PER_SKETCH, 2**31 - 1)
    partitions_by_cores = SKETCHES_PER_CORE * spark.sparkContext.defaultParallelism
    return df.coalesce(
        max(partitions_by_size, partitions_by_cores, get_shuffle_partitions(spark))
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, order_by: str
) -> DataFrame:
    order_sql = sql_name(order_by)
    value_types = {
        sql_name(field.name): field.dataType
        for field in df.schema
        if field.name not in keys
    }
    if all(
        isinstance(data_type, (NumericType, BooleanType))
        for data_type in value_types.values()
    ):
        # Aggregating fixed-width columns individually allows a hash aggregate; a struct forces a sort aggregate.
        deduped = df.groupBy(*keys).agg(
            *(
                expr(f"{agg_func}({name}, {order_sql}) AS {name}")
                for name in value_types
            )
        )
    else:
        row = expr(
            f"{agg_func}(struct({', '.join(value_types)}), {order_sql}) AS _picked"
        )
        deduped = df.groupBy(*keys).agg(row).select(*keys, "_picked.*")
    return deduped.selectExpr(*map(sql_name, df.columns))
