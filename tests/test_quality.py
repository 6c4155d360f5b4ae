"""Each data quality rule detects the violations it targets, without false positives."""

from decimal import Decimal

from tests.compare import collect_sorted_rows
from tests.samples import create_star_schema, table
from tillstar.quality import staging
from tillstar.quality.audit import audit, broken_rules
from tillstar.quality.drift import compute_value_drift
from tillstar.quality.purchases import validate_batches
from tillstar.quality.queries import load_rule_audit
from tillstar.quality.reconcile import count_row_changes, count_stale_features
from tillstar.quality.rules import get_schema_rules
from tillstar.sources.tables import read_star
from tillstar.warehouse.schema import FACT, LOAD_SCHEMA, STRICT_SCHEMA


def collect_audit_failures(star, schema):
    return set(
        collect_sorted_rows(
            audit(star, get_schema_rules(schema)).where("NOT passed"),
            "column_name",
            "rule_kind",
            "violations",
        )
    )


def test_audit_counts_violations_per_rule(spark, tmp_path):
    purchases = [
        *[{"purchase_id": 1}] * 3,
        *[{"product_id": 99}] * 2,
        {"location_id": None},
        {"size": "x" * 11},
        {"size": "😀" * 10},
        {"color": None},
        {"purchase_amount": 0},
        {"review_rating": 5.01},
        {"season": "Autumn", "previous_purchases": -1},
    ]
    customers = [{"age": 17}, {"age": 121, "gender": "F"}]
    locations = [{}, {}, {"location_name": "ohio"}]
    star = create_star_schema(
        spark, tmp_path, purchases, dim_customers=customers, dim_locations=locations
    )
    common_failures = {
        ("purchase_id", "unique", 2),
        ("product_id", "foreign_key", 2),
        ("size", "fit", 1),
        ("color", "required", 1),
        ("purchase_amount", "range", 1),
        ("review_rating", "range", 1),
    }
    assert collect_audit_failures(star, LOAD_SCHEMA) == common_failures | {
        ("age", "range", 1)
    }
    assert collect_audit_failures(star, STRICT_SCHEMA) == common_failures | {
        ("age", "range", 2),
        ("gender", "domain", 1),
        ("season", "domain", 1),
        ("previous_purchases", "range", 1),
        ("location_name", "unique", 1),
    }


def test_valid_star_schema_has_no_violations(spark, tmp_path):
    assert (
        broken_rules(
            create_star_schema(spark, tmp_path, [{}, {}]),
            get_schema_rules(STRICT_SCHEMA),
        )
        == []
    )


def test_stored_warehouse_passes_all_load_rules(spark, small_data):
    report = load_rule_audit(spark, small_data).collect()
    assert len(report) == len(get_schema_rules(LOAD_SCHEMA))
    assert all(row.passed and row.checked_rows > 0 for row in report)


def test_conform_to_schema_rounds_first_and_defaults_only_missing_columns(spark):
    staged_df = table(
        spark,
        "staged_purchases",
        {"purchase_amount": "-12.505", "discount_applied": None},
        {
            "purchase_amount": "99999999.995",
            "review_rating": "9.995",
            "color": "x" * 51,
        },
    )
    conformed_df = staging.conform_to_schema(
        staged_df.drop("previous_purchases"), STRICT_SCHEMA[FACT]
    )
    columns = (
        "stage_row",
        "purchase_amount",
        "discount_applied",
        "previous_purchases",
        "misfit_columns",
    )
    assert collect_sorted_rows(conformed_df, *columns) == [
        (1, Decimal("-12.51"), None, 0, ""),
        (2, None, False, 0, "color,purchase_amount,review_rating"),
    ]


def test_classification_reports_first_violation_and_deduplicates_only_against_loaded_rows(
    spark, tmp_path, either_size
):
    cases = [
        ({"purchase_id": 5, "color": None, "size": "x" * 11}, "missing_value"),
        ({"purchase_id": 5, "review_rating": 10}, "too_large"),
        ({"purchase_id": 5, "purchase_amount": "0.004", "season": ""}, "out_of_range"),
        ({"purchase_id": 5, "season": "fall", "product_id": 9}, "bad_label"),
        ({"purchase_id": 5, "payment_id": 9}, "orphan"),
        ({"purchase_id": 5, "customer_id": None, "review_rating": "5.004"}, "loaded"),
        ({"purchase_id": 5}, "duplicate_key"),
        ({"purchase_id": 1}, "duplicate_key"),
    ]
    staged_df = table(spark, "staged_purchases", *(row for row, _ in cases))
    classified_df = staging.classify_staged_rows(
        staged_df, STRICT_SCHEMA[FACT], create_star_schema(spark, tmp_path, [{}])
    )
    assert [row.outcome for row in classified_df.orderBy("stage_row").collect()] == [
        outcome for _, outcome in cases
    ]


def test_batch_verdicts(spark):
    feed_df = table(
        spark,
        "purchase_feed",
        *[
            {
                "event_id": 0,
                "batch_id": 1,
                "age": None,
                "purchase_amount": None,
                "review_rating": None,
            }
        ]
        * 2,
        *[{"batch_id": 2, "customer_id": None}] * 2,
        {"batch_id": 3, "age": 121},
        {"batch_id": 4, "age": 121, "review_rating": 0.0},
    )
    assert collect_sorted_rows(
        validate_batches(feed_df), "batch_id", "row_count", "verdict"
    ) == [
        (1, 1, "pass"),
        (2, 2, "warn"),
        (3, 1, "warn"),
        (4, 1, "fail"),
    ]


def test_value_swapped_with_adjacent_null_column_counts_as_update(spark, tmp_path):
    before = create_star_schema(
        spark, tmp_path / "before", [{"product_id": None}, {}, {}]
    )
    after = create_star_schema(
        spark, tmp_path / "after", [{"location_id": None}, {}, {"purchase_id": 4}]
    )
    assert (FACT, 3, 1, 1, 1, 3) in collect_sorted_rows(
        count_row_changes(before, after)
    )


def test_counts_stale_features(spark, tmp_path):
    base_row = {"estimated_annual_spend": "121.67"}
    purchases = [
        base_row,
        base_row | {"purchase_amount": 11},
        base_row | {"previous_purchases": 101},
    ]
    mismatches_df = count_stale_features(
        create_star_schema(spark, tmp_path, purchases, dim_customers=[{}, {"age": 41}])
    )
    assert dict(collect_sorted_rows(mismatches_df, "column_name", "mismatches")) == {
        "age_group": 1,
        "estimated_clv": 2,
        "estimated_annual_spend": 1,
        "sentiment_class": 0,
        "loyalty_segment": 1,
    }


def test_nan_label_for_out_of_range_value_is_not_a_mismatch(
    spark, tmp_path, medium_data
):
    purchases = [
        {"previous_purchases": count, "loyalty_segment": "nan"}
        for count in (101, -1, 100)
    ]
    mismatches_df = count_stale_features(create_star_schema(spark, tmp_path, purchases))
    assert (
        dict(collect_sorted_rows(mismatches_df, "column_name", "mismatches"))[
            "loyalty_segment"
        ]
        == 1
    )
    assert set(
        collect_sorted_rows(
            count_stale_features(read_star(spark, medium_data)), "mismatches"
        )
    ) == {(0,)}


def test_drift_is_zero_for_identical_distributions_and_one_for_disjoint_values(spark):
    columns = ["same", "shifted", "disjoint"]
    baseline_df = spark.createDataFrame([("a", "a", "a"), ("b", "b", "a")], columns)
    incoming_df = spark.createDataFrame(
        [("a", "a", "A"), ("b", "a", "A"), ("a", "a", "a "), ("b", None, "A")], columns
    )
    assert collect_sorted_rows(
        compute_value_drift(baseline_df, incoming_df, columns)
    ) == [
        ("disjoint", 2, 1, 1),
        ("same", 0, 0, 0),
        ("shifted", 1, 0.25, 0.5),
    ]
