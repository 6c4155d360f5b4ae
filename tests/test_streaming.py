"""Stream jobs give the batch answer although events repeat, come out of order and the job stops in between."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
    collect_sorted_rows,
)
from tests.samples import write_csv_dir, write_data_dir, write_feed_file
from tillstar.registry import load_expected_sql
from tillstar.session import overridden
from tillstar.sources.tables import read_star
from tillstar.sources.versions import VersionedStore
from tillstar.streaming import customers, ingest, monitor, queries, sales
from tillstar.streaming.feed import read_feed_stream
from tillstar.streaming.sinks import VersionedTable

# The night on which clocks went forward in the session time zone that the test picks.
BASE_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
DAY = timedelta(hours=24)
EVENTS = [
    {
        "event_id": 9,
        "purchased_at": BASE_TIMESTAMP + 200 * DAY,
        "sent_at": BASE_TIMESTAMP + 200 * DAY,
        "discount_applied": "Yes",
    },
    {"event_id": 8, "customer_id": None, "category": None, "review_rating": None},
    {
        "event_id": 7,
        "purchased_at": BASE_TIMESTAMP - DAY,
        "sent_at": BASE_TIMESTAMP,
        "customer_id": 2,
        "age": 5,
    },
    {
        "event_id": 6,
        "purchased_at": BASE_TIMESTAMP - DAY,
        "sent_at": BASE_TIMESTAMP + timedelta(microseconds=1),
        "customer_id": 2,
    },
    {"event_id": 5, "purchase_amount": 0, "review_rating": 9.0},
    {"event_id": 4, "purchased_at": None, "customer_id": 77, "review_rating": None},
    {
        "event_id": 3,
        "purchase_amount": 60_000,
        "category": "Coats",
        "review_rating": 0.5,
        "shipping_type": "Van",
    },
    {"event_id": 2, "purchase_amount": None, "item_purchased": None},
]
# Each job, whether it reads the warehouse, and the query whose SQL states its result.
JOBS = [
    (sales.daily_sales, False, queries.stream_daily_sales),
    (sales.category_leaderboard, False, queries.stream_category_leaderboard),
    (sales.shipping_report, True, queries.stream_shipping_economics),
    (customers.first_purchases, False, queries.stream_first_purchase),
    (customers.lifetime_spend, True, queries.stream_customer_spend_upsert),
    (monitor.quality_monitor, False, queries.stream_quality_monitor),
    (ingest.cleaned_events, True, queries.stream_clean_to_table),
]


def stop_before_commit(job):
    """Run the job until it has stored a batch, and stop it before Spark has noted that batch as done."""

    def write_and_stop(batch, batch_id):
        job.write(batch, batch_id)
        raise InterruptedError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replace(job, write=write_and_stop).catch_up()


@pytest.mark.parametrize(
    ("make_job", "needs_star", "query"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_job_resumes_without_losing_or_repeating_events(
    spark, tmp_path, make_job, needs_star, query
):
    arrivals = [EVENTS[:3], EVENTS[1:6] + EVENTS[3:4], EVENTS[4:] + EVENTS[:1]]
    data_dir = write_data_dir(
        tmp_path / "data",
        purchase_feed=[event for arrival in arrivals for event in arrival],
        fact_purchases=[
            {"review_rating": 2},
            {"product_id": None},
            {"review_rating_imputed": True, "customer_id": 3},
        ],
        dim_customers=[{}, {"subscription_status": True}, {}],
    )
    make_job = (
        partial(make_job, star=read_star(spark, data_dir)) if needs_star else make_job
    )

    def job_after(arrival):
        write_feed_file(tmp_path / "inbox", arrival, *arrivals[arrival])
        return make_job(
            read_feed_stream(spark, str(tmp_path / "inbox")), str(tmp_path / "job")
        )

    with overridden(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert not job_after(0).catch_up(state_partitions=2).isEmpty()
        stop_before_commit(job_after(1))
        result = job_after(2).catch_up()
    expected = create_duckdb_connection(data_dir).sql(load_expected_sql(query))
    assert_same_rows(result.select(*expected.columns).collect(), expected.fetchall())


@pytest.mark.parametrize(
    ("make_job", "count"),
    [
        (sales.daily_sales, "order_count"),
        (monitor.quality_monitor, "event_count"),
        (sales.category_leaderboard, "order_count"),
    ],
)
def test_a_repeat_is_recognised_however_late_it_comes(spark, tmp_path, make_job, count):
    for arrival, event_ids in enumerate([[5], [6], [5, 1]]):
        write_feed_file(
            tmp_path / "inbox",
            arrival,
            *({"event_id": event_id} for event_id in event_ids),
        )
        job = make_job(
            read_feed_stream(spark, str(tmp_path / "inbox")), str(tmp_path / "job")
        )
        result = job.catch_up(state_partitions=1)
    assert result.first()[count] == 3


def test_archived_exports_with_long_names_come_in_several_arrivals(spark, tmp_path):
    names = [f"{'покупки_магазин_москва_' * 9}{month}.csv" for month in range(6)]
    lines = [
        {"file_name": name, "line_text": text}
        for name in names
        for text in ("Age", "25.0")
    ]
    result = queries.stream_csv_folder_ingest(
        spark, write_data_dir(tmp_path / "data", csv_lines=lines), str(tmp_path)
    )
    assert collect_sorted_rows(result, "file_name", "loaded_rows") == [
        (name, 1) for name in names
    ]
    assert len(list(tmp_path.glob("csv_arrivals/purchases/batch=*"))) == 3


def test_csv_files_are_taken_up_once(spark, tmp_path):
    def job_after(**files):
        return ingest.csv_arrivals(
            spark, write_csv_dir(tmp_path / "inbox", **files), str(tmp_path / "job")
        )

    assert job_after().catch_up().isEmpty()
    job_after(
        b=["Customer ID,Purchase Amount (USD)", "1,2.5", "1,NA", "2,1,extra"]
    ).catch_up()
    stop_before_commit(
        job_after(
            a=["Review Rating,Customer ID", "4,7", "", "x,8"], only_header=["Age"]
        )
    )
    assert collect_sorted_rows(job_after(c=["Age", "1,2"]).catch_up()) == [
        ("a.csv", 2, 0, 1, 2, 0),
        ("b.csv", 2, 1, 2, 1, 2.5),
        ("c.csv", 0, 1, 0, 0, 0),
    ]


def test_csv_arrivals_of_one_run_do_not_disturb_each_other(spark, tmp_path):
    inbox = write_csv_dir(
        tmp_path / "inbox",
        a=["Customer ID", 1],
        b=["Age,Customer ID", "9,2", "9,3"],
        c=["Age", "1,2"],
    )
    job = ingest.csv_arrivals(spark, inbox, str(tmp_path / "job"), bytes_per_arrival=1)
    shown = ("file_name", "loaded_rows", "rejected_lines", "customers")
    assert collect_sorted_rows(job.catch_up(), *shown) == [
        ("a.csv", 1, 0, 1),
        ("b.csv", 2, 0, 2),
        ("c.csv", 0, 1, 0),
    ]
    assert len(list(tmp_path.glob("job/purchases/batch=*"))) == 3


def test_a_large_live_table_takes_batches_as_parts_and_compacts_them(spark, tmp_path):
    def merge(rows):
        return rows.groupBy("id").agg(F.sum("n").alias("n"))

    table = VersionedTable(spark, str(tmp_path), merge, small_bytes=0, max_parts=3)
    parts = []
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.write(spark.range(2).selectExpr("id", "1L AS n"), batch_id)
        parts.append(VersionedStore(spark, str(tmp_path)).parts("rows"))
        assert collect_sorted_rows(table.read()) == [
            (0, batch_id + 1),
            (1, batch_id + 1),
        ]
    assert parts == [1, 2, 2, 3, 1, 2]


def test_a_replay_comes_in_several_arrivals_and_can_be_repeated(
    spark, small_data, tmp_path
):
    first = collect_sorted_rows(
        queries.stream_customer_spend_upsert(spark, small_data, str(tmp_path))
    )
    assert (
        collect_sorted_rows(
            queries.stream_customer_spend_upsert(spark, small_data, str(tmp_path))
        )
        == first
    )
    assert (
        VersionedStore(
            spark, str(tmp_path / "lifetime_spend" / "lifetime_spend")
        ).last_batch
        == 2
    )


def test_a_feed_of_many_files_is_replayed_where_it_lies(spark, tmp_path):
    for number, event in enumerate(EVENTS):
        write_feed_file(
            tmp_path / "data" / "purchase_feed.parquet", number, event, EVENTS[0]
        )
    result = queries.stream_daily_sales(spark, str(tmp_path / "data"), str(tmp_path))
    assert_matches_sql(
        result, tmp_path / "data", load_expected_sql(queries.stream_daily_sales)
    )
    assert not (tmp_path / "daily_sales" / "inbox").exists()
