"""Test data cleaning, imputation and feature engineering."""

from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows
from tests.samples import table
from tillstar.errors import DataError
from tillstar.preparation.cleaning import CleaningReport, clean, normalize_column_names
from tillstar.preparation.enrichment import add_features
from tillstar.preparation.flat_table import flatten, replace_flat_table
from tillstar.preparation.imputation import MedianImputer, build_imputation_report


def create_raw_purchases(spark, *rows):
    return table(spark, "raw_purchases", *rows)


def column(df, name):
    return [row[name] for row in df.orderBy("source_row").collect()]


def test_imputation_includes_dropped_rows_and_fallback_includes_imputed_values(
    spark, either_size
):
    ratings = [
        ("A", 1.0),
        ("A", 2.0),
        ("A", None),
        ("A", None),
        ("B", 5.0),
        (None, 4.0),
        (None, None),
        ("C", None),
    ]
    customer_ids = [1, 1, 2, 3, 4, 5, None, 6]
    rows = [
        {"customer_id": customer, "category": category, "review_rating": rating}
        for customer, (category, rating) in zip(customer_ids, ratings)
    ]
    cleaned = clean(
        create_raw_purchases(
            spark,
            *rows,
            {"customer_id": None, "category": "C", "review_rating": None, "age": 17}
        )
    )
    assert column(cleaned.rows, "review_rating") == [
        1.0,
        1.5,
        1.5,
        5.0,
        4.0,
        1.75,
        1.75,
    ]
    assert column(cleaned.rows, "review_rating_imputed") == [
        False,
        True,
        True,
        False,
        False,
        True,
        True,
    ]
    assert cleaned.report == CleaningReport(
        input_rows=9, kept_rows=7, missing_ratings=5, bad_ages=1
    )


def test_all_null_ratings_are_not_imputed(spark):
    raw_df = create_raw_purchases(
        spark, {"review_rating": None, "purchase_amount": None}
    )
    assert column(clean(raw_df).rows, "review_rating") == [None]
    assert collect_sorted_rows(build_imputation_report(MedianImputer.fit(raw_df))) == [
        ("Tops", 0, 1, "overall", None, None, None)
    ]


@pytest.mark.parametrize(
    ("value", "message"),
    [
        ({"purchase_amount": 0}, "2 rows break purchase_amount > 0"),
        ({"purchase_amount": -1}, "2 rows break purchase_amount > 0"),
        ({"review_rating": 0.9}, "2 rows break review_rating BETWEEN 1 AND 5"),
        ({"review_rating": 5.1}, "2 rows break review_rating BETWEEN 1 AND 5"),
    ],
)
def test_fatal_constraints_are_checked_before_deduplication(spark, value, message):
    with pytest.raises(DataError, match=message):
        clean(create_raw_purchases(spark, {}, value, value))


def test_only_exact_yes_and_no_become_booleans_and_promo_is_optional(spark):
    raw_df = create_raw_purchases(
        spark,
        *(
            {"discount_applied": value}
            for value in ["Yes", "No", "yes", "No ", "true", None]
        )
    )
    cleaned_df = clean(raw_df.drop("promo_code_used"), one_per_customer=False).rows
    assert column(cleaned_df, "discount_applied") == [
        True,
        False,
        None,
        None,
        None,
        None,
    ]


def test_column_names_are_normalised_and_collisions_raise(spark):
    df = spark.createDataFrame([(1, 2)], [" Customer ID", "Purchase Amount (USD)"])
    assert normalize_column_names(df).columns == ["customer_id", "purchase_amount"]
    with pytest.raises(DataError, match="age"):
        normalize_column_names(df.toDF("Age", " age"))


@pytest.mark.parametrize(
    ("source", "feature", "expected"),
    [
        (
            "age",
            "age_group",
            {
                -1: "Young Adult",
                25: "Young Adult",
                26: "Adult",
                40: "Adult",
                41: "Middle-aged",
            },
        ),
        ("age", "age_group", {60: "Middle-aged", 61: "Senior", None: "Senior"}),
        (
            "review_rating",
            "sentiment_class",
            {0.0: None, 3.0: "Detractor", 3.01: "Passive", 4.0: "Passive"},
        ),
        (
            "review_rating",
            "sentiment_class",
            {4.001: "Promoter", 5.0: "Promoter", 5.1: None, None: None},
        ),
        (
            "previous_purchases",
            "loyalty_segment",
            {-1: None, 0: "New", 4: "New", 5: "Regular", 14: "Regular"},
        ),
        (
            "previous_purchases",
            "loyalty_segment",
            {15: "Loyal", 29: "Loyal", 100: "Brand Advocate", 101: None},
        ),
        (
            "frequency_of_purchases",
            "purchase_frequency_days",
            {"Weekly": 7, "weekly": 30, "Annually": 365, None: 30},
        ),
        (
            "previous_purchases",
            "estimated_clv",
            {-3: -20, 2**31 - 1: 10 * 2**31, None: None},
        ),
        (
            "purchase_amount",
            "estimated_annual_spend",
            {0.03: Decimal("0.37"), -0.03: Decimal("-0.37"), None: None},
        ),
    ],
)
def test_features_at_boundary_values(spark, source, feature, expected):
    assert column(
        add_features(
            create_raw_purchases(spark, *({source: value} for value in expected))
        ),
        feature,
    ) == [*expected.values()]


def test_flat_table_bins_ages_by_quartile_and_overwrites_output(spark, tmp_path):
    null_fields = dict.fromkeys(["age", "promo_code_used", "review_rating"])
    raw_df = create_raw_purchases(
        spark, *({"age": age} for age in [10, 20, 30, 40, 50]), null_fields
    )
    replace_flat_table(raw_df, str(tmp_path / "flat"))
    flat_df = replace_flat_table(raw_df, str(tmp_path / "flat"))
    assert column(flat_df, "age_group") == [
        "Young Adult",
        "Young Adult",
        "Adult",
        "Middle-aged",
        "Senior",
        None,
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "flat_report")).where("row_count > 0")
    ) == [
        ("differs_from_discount", "promo_code_used", 1),
        *(("missing_after", name, 1) for name in ("age", "age_group")),
        *(("missing_before", name, 1) for name in null_fields),
    ]


@pytest.mark.parametrize("ages", [[20, 20, 20, 20, 50], [None]])
def test_flat_table_raises_on_duplicate_quartile_boundaries(spark, ages):
    with pytest.raises(DataError, match="not all different"):
        flatten(create_raw_purchases(spark, *({"age": age} for age in ages)))
