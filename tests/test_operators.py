"""Test distributed operators against Spark's single-task equivalents and brute-force results."""

import itertools
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    ntile,
    row_number,
    spark_partition_id,
)

from tests.compare import assert_same_rows, collect_sorted_rows
from tillstar.functions.arithmetic import money_sum
from tillstar.operators.cooccurrence import count_cooccurrences
from tillstar.operators.groups import first_per_key, last_per_key, most_frequent
from tillstar.operators.joins import (
    null_safe_join,
    skew_aware_join,
    drop_singleton_keys,
)
from tillstar.operators.ordering import prepare_ordered, ntiles
from tillstar.operators.quantiles import ValueCounts
from tillstar.operators.ranges import RANGE, KeyRanges
from tillstar.operators.sequences import compute_running_sums_at, compute_rolling_sums
from tillstar.session import overridden

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def create_skewed_df(spark, size):
    """Create a DataFrame with sparse 64-bit ids, a hot key on about half the rows, null keys and null amounts."""
    rng = random.Random(size)
    ids = rng.sample(range(-(2**62), 2**62 - 1), size)
    groups = ["hot"] * 5 + [None, "", 'é"\\', "a", "b"]
    amounts = [None, *(Decimal(cents) / 100 for cents in (-150, 0, 1, 999, 123456))]
    rows = [(row_id, rng.choice(groups), rng.choice(amounts)) for row_id in ids]
    return spark.createDataFrame(
        rows, "id bigint, label string, amount decimal(10,2)"
    ).checkpoint()


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("size", [0, 1, 5, 200])
def test_running_sums_and_row_numbers_match_window_functions(spark, as_if_large, size):
    df = create_skewed_df(spark, size)
    ordered = (
        prepare_ordered(df, ["id"])
        .row_number("number")
        .running_sums({"total": "amount"})
    )
    actual = ordered.running_sums({"label_total": "amount"}, within=["label"]).rows
    total = F.sum(coalesce("amount", lit(0)))
    global_window = Window.orderBy("id")
    label_window = Window.partitionBy("label").orderBy("id")
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        df.select(
            "*",
            row_number().over(global_window),
            total.over(global_window),
            total.over(label_window),
        )
    )


@pytest.mark.parametrize("order_by", [["label", "id"], ["id"]])
def test_row_number_and_lag_handle_groups_spanning_ranges(spark, either_size, order_by):
    df = create_skewed_df(spark, 200)
    actual = (
        prepare_ordered(df, order_by)
        .row_number("number", ["label"])
        .previous("before", "amount", ["label"])
        .rows
    )
    window = Window.partitionBy("label").orderBy("id")
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        df.select("*", row_number().over(window), lag("amount").over(window))
    )


@pytest.mark.parametrize("size", [0, 1, 3, 4, 6, 201])
def test_ntiles_match_spark_ntile(spark, as_if_large, size):
    df = create_skewed_df(spark, size).withColumn("negated", -col("amount"))
    columns = ["amount", "negated"]
    expected = (ntile(4).over(Window.orderBy(column, "id")) for column in columns)
    assert collect_sorted_rows(
        df.select("id", *ntiles(df, columns, ["id"], 4, size))
    ) == collect_sorted_rows(df.select("id", *expected))


def test_hot_key_is_split_across_ranges(spark, as_if_large):
    df = spark.range(20_000).selectExpr("if(id % 10 = 0, id, 1) AS customer", "id")
    range_sizes_df = KeyRanges.sample(df, 20_000).assign(df).groupBy(RANGE).count()
    assert range_sizes_df.agg(F.max("count")).first()[0] < 1_000


@pytest.mark.parametrize("span", [0, 100, 5_000])
def test_rolling_sums_handle_block_boundaries_and_id_gaps(spark, span):
    ids = [
        -(2**63),
        -4097,
        -3,
        -1,
        *range(3_990, 4_250, 3),
        8_191,
        8_192,
        8_292,
        8_293,
        2**63 - 1,
    ]
    df = spark.createDataFrame(
        [(row_id, row_id % 7) for row_id in ids], "id bigint, value int"
    )
    window_values = {
        row_id: [
            other_id % 7 for other_id in ids if row_id - span <= other_id <= row_id
        ]
        for row_id in ids
    }
    expected = [
        (row_id, len(values), sum(values)) for row_id, values in window_values.items()
    ]
    assert (
        collect_sorted_rows(compute_rolling_sums(df, "id", "value", span)) == expected
    )
    target_ids_df = df.where("id IN (-1, 4098, 8292)").select("id")
    assert collect_sorted_rows(
        compute_rolling_sums(df, "id", "value", span, target_ids_df)
    ) == [row for row in expected if row[0] in (-1, 4098, 8292)]


def test_running_sums_at_target_ids_match_window_sum(spark, either_size):
    df = spark.range(-20_000, 60_000, 7).selectExpr("id", "id % 11 AS value")
    target_ids_df = df.where("id % 1000 = 0").select("id")
    expected = df.select("id", F.sum("value").over(Window.orderBy("id"))).join(
        target_ids_df, "id"
    )
    assert collect_sorted_rows(
        compute_running_sums_at(df, "id", "value", target_ids_df)
    ) == collect_sorted_rows(expected)


def test_quantiles_interpolate_like_numpy(spark, either_size):
    rng = random.Random(1)
    groups = {
        "many": [rng.uniform(-5, 5) for _ in range(101)],
        "ties": [1.0, 1.0, 2.0, 9.0],
        None: [7.0],
        "none": [],
    }
    rows = [
        (label, value) for label, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "label string, x double")
    probabilities = {"low": 0.0, "third": 1 / 3, "half": 0.5, "high": 1.0}
    expected = [
        (
            label,
            *(
                np.quantile(values, list(probabilities.values())).tolist()
                if values
                else [None] * 4
            ),
        )
        for label, values in groups.items()
    ]
    assert_same_rows(
        ValueCounts.of(df, "x", ["label"]).quantiles(probabilities).collect(), expected
    )
    expected_overall = np.quantile(
        list(itertools.chain(*groups.values())), list(probabilities.values())
    )
    assert_same_rows(
        ValueCounts.of(df, "x").quantiles(probabilities).collect(), [expected_overall]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, match_nulls):
    df = spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 50 END AS key", "id"
    )
    lookup_df = spark.range(30).selectExpr("nullif(id, 0) AS key", "string(id) AS name")
    expected = (
        null_safe_join(df, lookup_df, ["key"], how)
        if match_nulls
        else df.join(lookup_df, "key", how)
    )
    assert collect_sorted_rows(
        skew_aware_join(
            df, lookup_df, ["key"], spread_by="id", how=how, match_nulls=match_nulls
        )
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    ("row_type", "table_type"), [("int", "bigint"), ("bigint", "int")]
)
def test_salted_join_matches_int_and_bigint_keys(
    spark, as_if_large, row_type, table_type
):
    df = spark.range(3_000).selectExpr(f"CAST(id % 2 AS {row_type}) AS key", "id")
    lookup_df = spark.range(2).selectExpr(f"CAST(id AS {table_type}) AS key")
    assert (
        skew_aware_join(df, lookup_df, ["key"], spread_by="id", how="inner").count()
        == 3_000
    )


def test_salted_join_distributes_single_hot_key(spark, as_if_large):
    df = spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 1, id) AS key")
    with overridden(spark, AQE_DISABLED_CONF):
        assert (
            max_partition_size(
                skew_aware_join(
                    df, spark.range(40_000).toDF("key"), ["key"], spread_by="id"
                )
            )
            < 10_000
        )


def test_salted_join_distributes_multiple_moderately_skewed_keys(spark, as_if_large):
    df = spark.range(240_000).selectExpr("id", "if(id % 2 = 0, id % 24, id) AS key")
    with overridden(
        spark, {**AQE_DISABLED_CONF, "spark.sql.shuffle.partitions": "120"}
    ):
        joined_df = skew_aware_join(
            df, spark.range(240_000).toDF("key"), ["key"], spread_by="id", how="inner"
        )
        assert joined_df.count() == 240_000
        assert max_partition_size(joined_df) < 4_000


def test_first_and_last_per_key_preserve_nulls(spark):
    rows = [(None, 2, "b", 1), (None, 1, None, None), (7, 3, "c", 3)]
    df = spark.createDataFrame(rows, "k int, at int, s string, n int")
    assert collect_sorted_rows(first_per_key(df, ["k"], "at")) == [
        (7, 3, "c", 3),
        (None, 1, None, None),
    ]
    assert collect_sorted_rows(first_per_key(df.drop("s"), ["k"], "at")) == [
        (7, 3, 3),
        (None, 1, None),
    ]
    assert collect_sorted_rows(last_per_key(df, ["k"], "at")) == [
        (7, 3, "c", 3),
        (None, 2, "b", 1),
    ]


def test_most_frequent_skips_null_and_breaks_ties_by_code_point(spark):
    counts_df = spark.createDataFrame(
        [(None, 9), ("a", 2), ("Z", 2), ("B", 1)], "color string, n int"
    )
    assert counts_df.agg(most_frequent("color", "n")).first()[0] == "Z"


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_cooccurrences_match_brute_force_pair_counts(spark, min_baskets):
    rng = random.Random(2)
    baskets = [
        range(40),
        range(40),
        *(rng.sample(range(40), rng.randint(1, 9)) for _ in range(60)),
    ]
    items_df = spark.createDataFrame(
        [(b, i) for b, items in enumerate(baskets) for i in items], "b bigint, i bigint"
    )
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(sorted(items), 2)
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_sorted_rows(
            count_cooccurrences(items_df, "b", "i", min_baskets, tile_width=16)
        )
    assert actual == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_money_sum_does_not_wrap_on_64_bit_overflow(spark):
    amounts_df = spark.range(2).selectExpr("CAST(9e16 AS decimal(20,2)) AS amount")
    with pytest.raises(ArithmeticException):
        amounts_df.agg(money_sum("amount")).collect()
    with overridden(spark, {"spark.sql.ansi.enabled": "false"}):
        assert amounts_df.agg(money_sum("amount")).first()[0] == 18 * 10**16


def test_drop_singleton_keys_preserves_and_distributes_hot_key_rows(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id < 10000, -1, if(id < 10100, id DIV 2, id)) AS key"
    )
    with overridden(spark, AQE_DISABLED_CONF):
        filtered_df = drop_singleton_keys(df, ["key"], spread_by="id", size="size")
        assert max_partition_size(filtered_df) < 3_500
    assert (
        filtered_df.where("id < 10100").count() == 10_100
        and filtered_df.count() < 10_110
    )
