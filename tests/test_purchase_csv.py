"""Test reading CSV exports. All malformed lines are synthetic test data."""

import csv
import gzip
import io
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from tests.compare import (
    collect_executed_plans,
    collect_stage_metrics,
    collect_sorted_rows,
)
from tests.samples import write_csv_dir, table
from tillstar.errors import DataError
from tillstar.functions.text import normalize_name, normalized_name
from tillstar.session import overridden
from tillstar.sources.csv_archive import write_csv_files
from tillstar.sources.csv_inference import infer_file_schemas
from tillstar.sources.csv_text import MISSING_TOKENS, split_fields
from tillstar.sources.purchase_csv import read_purchase_files

CSV_FIELD_STRATEGY = st.text(st.sampled_from(',"\\ \t#a1é  😀'), max_size=6)


def read(spark, directory, **files):
    return read_purchase_files(spark, write_csv_dir(directory, **files))


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, either_size):
    parsed = read(
        spark,
        tmp_path,
        b=[
            " PURCHASE AMOUNT (USD) ,Till Note, CUSTOMER ID ",
            '5,"boxed, no receipt",2',
            "",
            "6",
            "7,x,3,",
            "8,y,4",
        ],
        a=["﻿Customer ID,Color", "1, Red ", "Customer ID,Color", " "],
        empty=[],
    )
    assert collect_sorted_rows(
        parsed.rows,
        "source_row",
        "file_name",
        "customer_id",
        "purchase_amount",
        "color",
    ) == [
        (1, "a.csv", 1, None, " Red "),
        (2, "a.csv", None, None, "Color"),
        (3, "a.csv", None, None, None),
        (4, "b.csv", 2, 5, None),
        (5, "b.csv", None, 6, None),
        (6, "b.csv", 4, 8, None),
    ]
    assert collect_sorted_rows(parsed.rejected) == [("b.csv", "7,x,3,")]


def test_missing_tokens_are_null_only_on_exact_match(spark, tmp_path):
    lines = [f'{token},"{token}"' for token in MISSING_TOKENS] + [" NA,na"]
    df = read(spark, tmp_path, a=["Color,Size", *lines]).rows
    assert collect_sorted_rows(df, "color", "size") == [(" NA", "na")] + [
        (None, None)
    ] * len(MISSING_TOKENS)


def test_numeric_columns_accept_only_plain_decimals_within_type_range(spark, tmp_path):
    expected = {
        " +7 ": (7, 7, 7.0),
        "25.0": (25, 25, 25.0),
        "-3.000 ": (-3, -3, -3.0),
        "19.995": (None, Decimal("20.00"), 19.995),
        "-.005": (None, Decimal("-0.01"), -0.005),
        "99999999.995": (None, None, 99999999.995),
        "2147483648": (None, None, 2147483648.0),
        **dict.fromkeys(
            ["1e3", "$45", "1 2", "0x1F", "Infinity", "5d", "\t5", "٣", ".", "9" * 400],
            (None,) * 3,
        ),
    }
    lines = [",".join([text] * 3) for text in expected]
    df = read(
        spark, tmp_path, a=["Age,Purchase Amount (USD),Review Rating", *lines]
    ).rows.orderBy("source_row")
    assert df.select("age", "purchase_amount", "review_rating").collect() == list(
        expected.values()
    )


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, either_size):
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        parsed = read(
            spark,
            tmp_path,
            b=["Customer ID", *range(1_501, 2_001)],
            a=["Customer ID", *range(1, 1_501)],
        )
    assert collect_sorted_rows(parsed.rows, "source_row", "customer_id") == [
        (i, i) for i in range(1, 2_001)
    ]


@pytest.mark.parametrize("generated_code", ["true", "false"])
def test_row_numbers_are_contiguous_across_splits_with_rejected_and_empty_lines(
    spark, tmp_path, either_size, generated_code
):
    lines = [line for i in range(1, 401) for line in [i, *["0,surplus", ""] * (i % 3)]]
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "0",
    }
    with overridden(
        spark, {**small_splits_conf, "spark.sql.codegen.wholeStage": generated_code}
    ):
        parsed = read(
            spark,
            tmp_path,
            a=["Customer ID", *lines],
            b=["Customer ID"],
            c=["Customer ID", "0,0", 401],
        )
    assert collect_sorted_rows(parsed.rows, "source_row", "customer_id") == [
        (i, i) for i in range(1, 402)
    ]
    assert parsed.rejected.count() == 401


def test_reads_compressed_files_and_all_line_endings(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"Age,Color\n1,Red\n"))
    (tmp_path / "b.csv").write_bytes(b'Age,Color\r\n2,"Blue"\r\n3,Grey')
    (tmp_path / "c.csv").write_bytes(b'Age,Color\r4,"Pink"\r\r5,5" Tan\r')
    df = read_purchase_files(spark, str(tmp_path)).rows
    colors = ["Red", "Blue", "Grey", "Pink", '5" Tan']
    assert collect_sorted_rows(df, "source_row", "age", "color") == [
        (i, i, color) for i, color in enumerate(colors, 1)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_newlines_are_preserved_across_split_boundaries(
    spark, tmp_path, either_size, line_end
):
    notes = [
        "a\nb",
        '"\n"',
        "\r\n\n",
        ",\r",
        "plain",
        '\n",\n',
        "long\n" * 150,
        '","\n1,2',
    ] * 6
    buffer = io.StringIO()
    records = [
        ("Till\nNote", "Age", "Color"),
        *((note, age, note) for age, note in enumerate(notes, 2)),
    ]
    csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_STRINGS).writerows(
        records
    )
    write_csv_dir(tmp_path, a=["Age", 1], c=["Age,Color", '51,a "b'])
    (tmp_path / "b.csv").write_bytes(
        f'{buffer.getvalue()}"x\ny",1,2,3\n5" nail,50\n'.encode()
    )
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        parsed = read_purchase_files(spark, str(tmp_path), ["till\nnote"])
    text_fields = [(None, None), *zip(notes, notes), ('5" nail', None), (None, 'a "b')]
    expected = [(i, i, *pair) for i, pair in enumerate(text_fields, 1)]
    assert (
        collect_sorted_rows(parsed.rows, "source_row", "age", "till\nnote", "color")
        == expected
    )
    assert collect_sorted_rows(parsed.rejected) == [("b.csv", '"x\ny",1,2,3')]


def test_multiline_records_are_reassembled_without_being_shuffled(spark, tmp_path):
    num_records, results = 3_000, []
    lines = [f'{age},"Red\n\n""{age}"""' for age in range(1, num_records + 1)]

    def load():
        results.append(read(spark, tmp_path, a=["Age,Color", *lines]).rows)
        return results[0]

    conf = {
        "spark.sql.files.maxPartitionBytes": "9000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with overridden(
        spark, {**conf, "spark.sql.execution.arrow.maxBytesPerBatch": "50"}
    ):
        assert (
            sum(
                stage.shuffleWriteRecords()
                for stage in collect_stage_metrics(spark, load)
            )
            < num_records / 10
        )
    expected = [(age, age, f'Red\n\n"{age}"') for age in range(1, num_records + 1)]
    assert collect_sorted_rows(results[0], "source_row", "age", "color") == expected


@pytest.mark.parametrize(
    ("color", "split_bytes", "scans"),
    [("Red", 70, 2), ("Red\n\nBlue", 70, 3), (f"{'Red' * 100}\n" * 160, 200_000, 4)],
    ids=["single lines", "short records", "long records"],
)
def test_files_are_parsed_once_with_expected_scan_count(
    spark, tmp_path, color, split_bytes, scans
):
    ages, results = range(1, 31), []

    def load():
        results.append(
            read(
                spark, tmp_path, a=["Age,Color", *(f'{age},"{color}"' for age in ages)]
            ).rows
        )
        return results[0]

    # Disable AQE, which would list each scan in both the initial and final plans.
    aqe_disabled_conf = {"spark.sql.adaptive.enabled": "false"}
    with overridden(
        spark,
        {**aqe_disabled_conf, "spark.sql.files.maxPartitionBytes": str(split_bytes)},
    ):
        plans = collect_executed_plans(spark, load)
    assert len(re.findall(r"\) Scan text", "".join(plans))) == scans
    assert sum("AS rejected_line" in plan for plan in plans) == 1
    assert collect_sorted_rows(results[0], "source_row", "age", "color") == [
        (age, age, color) for age in ages
    ]


def test_detects_multiline_records_late_in_file_with_empty_and_duplicate_records(
    spark, tmp_path, either_size
):
    lines = [
        "",
        "Age,Color",
        *["1,Red"] * 40,
        ",",
        "",
        '2,"a',
        'b"\r3,"c',
        'd"',
        "4,x,surplus",
    ]
    files = {
        "a": lines,
        "b": [],
        "c": ["Color"],
        "d": ['Color\r"e', 'f"'],
        "e": ["Age", 5, 5],
    }
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        parsed = read(spark, tmp_path, **files)
    expected = [
        *[(1, "Red")] * 40,
        (None, None),
        (2, "a\nb"),
        (3, "c\nd"),
        (None, "e\nf"),
        (5, None),
        (5, None),
    ]
    assert collect_sorted_rows(parsed.rows, "source_row", "age", "color") == [
        (i, *pair) for i, pair in enumerate(expected, 1)
    ]
    assert collect_sorted_rows(parsed.rejected) == [("a.csv", "4,x,surplus")]


def test_empty_files_produce_no_rows(spark, tmp_path):
    parsed = read(spark, tmp_path, a=[], b=["", ""])
    assert (
        collect_sorted_rows(parsed.rows) == collect_sorted_rows(parsed.rejected) == []
    )


def test_unterminated_quote_raises_with_file_name(spark, tmp_path):
    with pytest.raises(DataError, match="open é.csv never closes"):
        read(
            spark,
            tmp_path,
            fine=["Color", '"a', 'b"'],
            **{"open é": ["Age,Color", '1,"Red', "2,Blue"]},
        )


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_purchase_files(spark, str(tmp_path / "absent"))


def test_duplicate_normalised_headers_raise(spark, tmp_path):
    with pytest.raises(DataError, match="twice.csv"):
        read(
            spark,
            tmp_path,
            fine=["Age"],
            twice=["Purchase Amount,Purchase Amount (USD)", "1,2"],
        )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(CSV_FIELD_STRATEGY, min_size=1, max_size=5), min_size=30, max_size=60
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        return buffer.getvalue()

    records = [*records, ['"' * 20_000, "x," * 20_000]]
    lines_df = spark.createDataFrame(
        [(to_csv_line(record),) for record in records], "line string"
    )
    assert [
        row[0] for row in lines_df.select(split_fields(col("line"))).collect()
    ] == records


def test_name_normalisation_matches_between_python_and_spark(spark):
    headers = [" Purchase Amount (USD)\t", " Two  Spaces", "ÉCRU", "", "(x)"]
    spark_names = (
        spark.range(1).select(transform(lit(headers), normalized_name)).first()[0]
    )
    assert (
        spark_names
        == list(map(normalize_name, headers))
        == ["purchase_amount", "two__spaces", "écru", "", "x"]
    )


def test_archived_exports_round_trip_through_part_files(spark, tmp_path, as_if_large):
    names = [
        "2025/Q1 (50%+).csv",
        "Z.csv",
        "_été.csv",
        f"{'покупки_магазин_москва_' * 20}.csv",
    ]
    lines = [
        {"file_name": name, "line_text": str(text)}
        for text in ["Age", *range(20)]
        for name in names
    ]
    write_csv_files(table(spark, "csv_lines", *lines), str(tmp_path / "csv"))
    assert len(list(tmp_path.glob("csv/export=*/*/part-*"))) > len(names)
    df = read_purchase_files(spark, str(tmp_path / "csv")).rows.orderBy("source_row")
    assert df.select("file_name", "age").collect() == [
        (name, age) for name in names for age in range(20)
    ]


def test_schema_inference_uses_all_column_values(spark, tmp_path):
    files = {
        "a": [
            "Whole,Part (x),Words,Blank",
            " -1 ,2,3,NA",
            '"4",.5,1e3',
            "",
            "x,x,x,x,x",
        ],
        "b": ["Only"],
    }
    schemas_df = infer_file_schemas(spark, write_csv_dir(tmp_path, **files)).orderBy(
        "file_name", "column_position"
    )
    assert schemas_df.drop("file_name").collect() == [
        (1, "whole", "integer", 2, 0),
        (2, "part_x", "decimal", 2, 0),
        (3, "words", "text", 2, 0),
        (4, "blank", "empty", 0, 2),
        (1, "only", "empty", 0, 0),
    ]
