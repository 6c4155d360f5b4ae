"""Round-trip tests for data written to files, catalog tables and databases."""

import itertools
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tests.compare import (
    assert_matches_sql,
    collect_executed_plans,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.samples import write_data_dir, create_star_schema, table
from tillstar.errors import DataError
from tillstar.operators import joins
from tillstar.plans.queries import warehouse_full_refresh
from tillstar.plans.refresh import refresh_warehouse, summarize_tables
from tillstar.registry import load_expected_sql
from tillstar.session import overridden
from tillstar.sources.catalog import recreate_tables
from tillstar.sources.layouts import CustomerLayout, SeasonLayout
from tillstar.sources.queries import star_csv_export
from tillstar.sources.star_csv import read_star_csv, write_star_csv
from tillstar.sources.tables import read_star
from tillstar.sources.versions import VersionedStore
from tillstar.warehouse.schema import CUSTOMERS, FACT
from tillstar.warehouse.star import Star

# Synthetic strings that expose quoting, escaping, encoding and null-handling bugs in writers and readers.
EDGE_CASE_STRINGS = [
    "",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    " ",
    "﻿",
    "😀",
    "nan",
    "null",
]


def assert_same_tables(actual, expected):
    for name, expected_df in expected.tables().items():
        assert actual[name].dtypes == expected_df.dtypes
        assert collect_sorted_rows(actual[name]) == collect_sorted_rows(expected_df)


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    names = [
        None,
        *("".join(parts) for parts in itertools.product(EDGE_CASE_STRINGS, repeat=3)),
    ]
    products = [{"item_name": name, "category": name} for name in names]
    star = create_star_schema(
        spark,
        tmp_path,
        [{"customer_id": None}, {"loyalty_segment": "nan"}],
        dim_products=products,
    )
    write_star_csv(star, str(tmp_path / "csv"))
    write_star_csv(star, str(tmp_path / "csv"))
    assert_same_tables(read_star_csv(spark, str(tmp_path / "csv")), star)


def test_csv_export_has_a_header_and_doubled_quotes(spark, tmp_path):
    write_star_csv(
        create_star_schema(
            spark, tmp_path, [], dim_locations=[{"location_name": 'A "B"'}]
        ),
        str(tmp_path / "csv"),
    )
    (file,) = tmp_path.glob("csv/dim_locations/*.csv")
    assert file.read_text() == 'location_id,location_name\n1,"A ""B"""\n'


def test_exported_purchases_are_scanned_once_and_joined_without_sorting(
    spark, small_data, as_if_large
):
    # Disable AQE, which would list each scan in both the initial and the final plan.
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        plans = collect_executed_plans(
            spark, lambda: star_csv_export(spark, small_data)
        )
    nodes = [node for plan in plans for node in plan.split("\n\n")]
    assert sum(") Scan csv" in node and FACT in node for node in nodes) == 1
    assert not re.search(r"\) Sort", "".join(plans))


def test_oversized_exported_dimension_falls_back_to_sort_merge_join(
    spark, small_data, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HASHED_BYTES_PER_TASK", 1)
    plan = get_physical_plan(star_csv_export(spark, small_data))
    assert "SortMergeJoin" in plan and "ShuffledHashJoin" not in plan


def test_exported_purchases_preserve_null_unmatched_skewed_and_duplicate_keys(
    spark, tmp_path, either_size
):
    purchases = [
        {"customer_id": customer_id} for customer_id in [None, 2, 9, *[1] * 500]
    ] + [{"purchase_id": 2, "product_id": None}]
    customers = [
        {"gender": ""},
        {"gender": None},
        {"customer_id": 2, "age": 77},
        {"customer_id": None},
    ]
    data_dir = write_data_dir(
        tmp_path, fact_purchases=purchases, dim_customers=customers, dim_payment=[]
    )
    assert_matches_sql(
        star_csv_export(spark, data_dir), data_dir, load_expected_sql(star_csv_export)
    )


def test_season_layout_preserves_values_and_prunes_partitions(spark, tmp_path, capsys):
    seasons = ["Fall", "fall", "Fall ", "", "a/b=c", "Winter", "été"]
    star = create_star_schema(
        spark, tmp_path, [{"season": season} for season in seasons]
    )
    layout = SeasonLayout(spark, str(tmp_path / "layout"))
    layout.write(star.fact.withColumn("season", lit("Spring")))
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        layout.write(star.fact)
        layout.write(star.fact)
    assert collect_sorted_rows(layout.read()) == collect_sorted_rows(star.fact)
    assert collect_sorted_rows(layout.read(["Fall", ""]), "purchase_id") == [(1,), (4,)]
    layout.read(["Fall"]).where("purchase_amount >= 50").explain("formatted")
    plan = capsys.readouterr().out
    assert "= Fall)]" in plan.split("PartitionFilters:")[1].splitlines()[0]
    assert "GreaterThanOrEqual(purchase_amount,50.00)" in plan


def test_customer_layout_preserves_rows_and_supports_point_lookups(spark, tmp_path):
    purchases = [
        {"customer_id": customer_id} for customer_id in [None, 2, 2**40, *[1] * 60]
    ]
    star = create_star_schema(
        spark, tmp_path, purchases, dim_customers=[{}, {}, {"customer_id": 2**40}]
    )
    layout = CustomerLayout(spark, str(tmp_path / "layout"), buckets=4)
    layout.write(star)
    assert collect_sorted_rows(layout.read(FACT)) == collect_sorted_rows(star.fact)
    assert collect_sorted_rows(layout.read(FACT, 2**40), "purchase_id") == [(3,)]
    assert collect_sorted_rows(layout.read(CUSTOMERS, 2), "customer_id") == [(2,)]


def test_refresh_replaces_catalog_tables_only_with_valid_data(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    refresh_warehouse(
        create_star_schema(spark, tmp_path / "old", [{}] * 5),
        warehouse_dir,
        "refresh_test",
    )
    spark.sql("DROP TABLE refresh_test.dim_payment")
    star = create_star_schema(
        spark, tmp_path / "new", [{"purchase_id": 7}, {"purchase_id": 9}]
    )
    assert_same_tables(refresh_warehouse(star, warehouse_dir, "refresh_test"), star)
    with pytest.raises(
        DataError, match=r"fact_purchases.product_id \(foreign_key\): 1 rows"
    ):
        refresh_warehouse(
            create_star_schema(spark, tmp_path / "bad", [{"product_id": 99}]),
            warehouse_dir,
            "refresh_test",
        )
    assert collect_sorted_rows(
        spark.sql("SELECT purchase_id FROM refresh_test.fact_purchases")
    ) == [(7,), (9,)]
    assert (FACT, 2, 7, 9) in collect_sorted_rows(summarize_tables(star))


def test_refresh_failure_before_fact_load_leaves_no_stale_purchases(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    refresh_warehouse(
        create_star_schema(spark, tmp_path / "old", [{}] * 5),
        warehouse_dir,
        "stopped_refresh",
    )
    star = create_star_schema(
        spark,
        tmp_path / "new",
        [{"customer_id": 8}],
        dim_customers=[{"customer_id": 8}],
    )
    failing_df = star["dim_payment"].where("raise_error('stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        recreate_tables(
            Star.of({**star.tables(), "dim_payment": failing_df}),
            "stopped_refresh",
            warehouse_dir,
        )
    partial_star = read_star(spark, warehouse_dir)
    assert (
        collect_sorted_rows(partial_star.customers, "customer_id") == [(8,)]
        and partial_star.fact.isEmpty()
    )
    assert_same_tables(refresh_warehouse(star, warehouse_dir, "stopped_refresh"), star)


def test_refresh_writes_first_five_locations(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data",
        dim_locations=[{"location_id": key} for key in (9, 3, 7, 1, 8, 2)],
    )
    warehouse_full_refresh(spark, data_dir, str(tmp_path))
    assert [
        row[0]
        for row in collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "first_locations"))
        )
    ] == [1, 2, 3, 7, 8]


def test_commits_are_atomic_and_old_versions_stay_readable(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    store.commit(replace={"a": spark.range(2), "b": spark.range(1)})
    for start in range(2, 6):
        store.commit(append={"a": spark.range(start, start + 1)})
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            replace={
                "a": spark.range(9),
                "b": spark.range(1).where("raise_error('stopped') IS NULL"),
            }
        )

    reopened = VersionedStore(spark, str(tmp_path))
    assert (
        reopened.version,
        reopened.read("a").count(),
        reopened.read("b").count(),
    ) == (5, 6, 1)
    assert VersionedStore(spark, str(tmp_path), version=1).read("a").count() == 2
    reopened.commit(replace={"a": spark.range(3)})
    with pytest.raises(FileExistsError):
        store.commit(replace={"a": spark.range(4)})
    assert VersionedStore(spark, str(tmp_path)).read("a").count() == 3
