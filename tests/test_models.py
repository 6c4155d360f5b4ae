"""Test models against reference solutions, simulated effects and holdout metrics."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.compare import (
    assert_same_rows,
    create_duckdb_connection,
    collect_stage_metrics,
    collect_sorted_rows,
)
from tests.samples import create_star_schema
from tillstar.errors import ConvergenceError
from tillstar.models import queries
from tillstar.models.category_flow import compute_stationary_shares
from tillstar.models.clusters import cluster_customers
from tillstar.models.order_value import PREDICTORS, fit_order_value_regression
from tillstar.models.rating_bias import compute_adjusted_ratings
from tillstar.models.rating_prediction import predict_ratings
from tillstar.models.recommendations import (
    SCORE_MULTIPLIER,
    POPULARITY_WEIGHT,
    SHRINKAGE,
    recommend_products,
)
from tillstar.models.subscription import score_subscription_propensity
from tillstar.models.uplift import estimate_discount_uplift
from tillstar.session import overridden
from tillstar.sources.tables import read_star
from tillstar.warehouse.schema import CUSTOMERS, FACT
from tillstar.warehouse.star import Star


@pytest.fixture(scope="module")
def star(spark, medium_data):
    return read_star(spark, medium_data)


@pytest.fixture(scope="module")
def purchases(medium_data):
    return load_joined_purchases(medium_data)


@pytest.fixture
def data_dir(request):
    """Return the data directory from the fixture named by the indirect parameter."""
    return request.getfixturevalue(request.param)


def load_joined_purchases(data_dir):
    sql = "FROM fact_purchases LEFT JOIN dim_products USING (product_id) LEFT JOIN dim_customers USING (customer_id)"
    return create_duckdb_connection(data_dir).sql(sql).df().sort_values("purchase_id")


def replace_table_column(star, table_name, column, sql):
    return Star.of(
        {**star.tables(), table_name: star[table_name].withColumn(column, expr(sql))}
    )


@pytest.mark.parametrize("data_dir", ["medium_data", "awkward_data"], indirect=True)
def test_order_value_coefficients_match_numpy_least_squares(spark, data_dir):
    star = read_star(spark, data_dir)
    purchases = load_joined_purchases(data_dir)
    valid = purchases.dropna(subset=["product_id", "age"]).query(
        "18 <= age <= 120 and 0 <= previous_purchases <= 100"
    )
    values = (
        valid[list(PREDICTORS)]
        .astype(float)
        .assign(outcome=np.log(valid.purchase_amount))
    )
    centred = values - values.groupby(valid.product_id).transform("mean")
    coefficients = np.linalg.lstsq(centred[list(PREDICTORS)], centred.outcome)[0]
    assert_same_rows(
        fit_order_value_regression(star).collect(),
        [(*pair, len(valid)) for pair in zip(PREDICTORS, coefficients)],
    )


@pytest.mark.parametrize(
    "history", [lambda age: 3, lambda age: age - 18], ids=["constant", "collinear"]
)
def test_coefficients_are_null_for_rank_deficient_predictors(spark, tmp_path, history):
    ages = range(20, 40)
    customers = [
        {"customer_id": age, "age": age, "subscription_status": age % 2 == 0}
        for age in ages
    ]
    rows = [
        {
            "customer_id": age,
            "previous_purchases": history(age),
            "discount_applied": age % 3 == 0,
        }
        for age in ages
    ]
    coefficients_df = fit_order_value_regression(
        create_star_schema(spark, tmp_path, rows, dim_customers=customers)
    )
    assert (
        collect_sorted_rows(coefficients_df, "coefficient", "purchases_used")
        == [(None, 20)] * 4
    )


@pytest.fixture(scope="module")
def trial_star(spark, tmp_path_factory):
    """Build a star schema with four customer segments (id % 4): 1 and 3 subscribe, and 2 and 3 are seniors."""
    customers = [
        {
            "customer_id": customer,
            "age": 70 if customer % 4 >= 2 else 25,
            "subscription_status": customer % 2 == 1,
        }
        for customer in range(400)
    ]
    rows = [
        {"customer_id": i, "previous_purchases": i % 47, "discount_applied": i % 3 == 0}
        for i in range(300)
    ]
    return create_star_schema(
        spark, tmp_path_factory.mktemp("trial"), rows, dim_customers=customers
    )


def simulate_discount_trial(
    spark, seed, spend_effects=(0, 0, 0, 0), rating_effects=(0, 0, 0, 0), size=20_000
):
    """Simulate a discount trial with the given treatment effects per customer segment.

    Expensive products are discounted more often. This confounding must not be mistaken for a treatment effect.
    """
    rng = np.random.default_rng(seed)
    customer_ids = rng.integers(0, 410, size)
    product_ids = rng.integers(1, 6, size)
    discounted = rng.random(size) < product_ids / 6
    columns = {
        "trial_id": np.arange(size),
        "customer_id": customer_ids,
        "product_id": product_ids,
        "discount_applied": discounted,
        "purchase_amount": 20
        * product_ids
        * rng.lognormal(discounted * np.take(spend_effects, customer_ids % 4), 0.1),
        "review_rating": rng.normal(
            3 + discounted * np.take(rating_effects, customer_ids % 4), 0.1
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def test_uplift_recovers_simulated_effects_and_verdict_per_segment(spark, trial_star):
    spend_effects = (0, -0.2, 0.2, 0)
    rating_effects = (0, 0, 0.5, 0.5)
    verdicts = (
        "no_clear_effect",
        "gives_revenue_away",
        "raises_spend",
        "raises_rating_only",
    )
    uplifts = estimate_discount_uplift(
        trial_star, simulate_discount_trial(spark, 0, spend_effects, rating_effects)
    ).collect()
    assert len(uplifts) == 400
    for row in uplifts:
        segment = row.customer_id % 4
        assert np.log1p(row.spend_uplift) == pytest.approx(
            spend_effects[segment], abs=0.03
        )
        assert row.rating_uplift == pytest.approx(rating_effects[segment], abs=0.03)
        assert row.spend_uplift_low < row.spend_uplift < row.spend_uplift_high
        assert row.verdict == verdicts[segment]


def test_uplift_has_low_false_positive_rate(spark, trial_star):
    runs = (
        estimate_discount_uplift(
            trial_star, simulate_discount_trial(spark, seed)
        ).collect()
        for seed in range(1, 6)
    )
    assert (
        np.mean([row.verdict != "no_clear_effect" for rows in runs for row in rows])
        < 0.02
    )


def test_uplift_is_null_for_insufficient_sample_size(spark, trial_star):
    uplift_df = estimate_discount_uplift(
        trial_star, simulate_discount_trial(spark, 0, size=20)
    )
    assert set(collect_sorted_rows(uplift_df, "spend_uplift", "verdict")) == {
        (None, "no_clear_effect")
    }


def reference_stationary_distribution(sequences, damping):
    states = sorted({state for sequence in sequences for state in sequence})
    counts = pd.DataFrame(0.0, states, states)
    for (source, target), count in Counter(
        pair for sequence in sequences for pair in zip(sequence, sequence[1:])
    ).items():
        counts.loc[source, target] = count
    transition_matrix = (
        damping * counts.div(counts.sum(axis=1), axis=0) + (1 - damping) / len(states)
    ).fillna(1 / len(states))
    observed_shares = pd.Series(
        [state for sequence in sequences for state in sequence]
    ).value_counts(normalize=True)
    return list(
        zip(
            states,
            counts.sum(axis=1).astype(int),
            observed_shares[states],
            np.linalg.matrix_power(transition_matrix, 2**14)[0],
        )
    )


@pytest.mark.parametrize("data_dir", ["medium_data", "awkward_data"], indirect=True)
def test_stationary_shares_match_transition_matrix_power(spark, data_dir, either_size):
    star = read_star(spark, data_dir)
    purchases = load_joined_purchases(data_dir)
    sequences = (
        purchases.dropna(subset=["customer_id", "category"])
        .groupby("customer_id")
        .category.agg(list)
    )
    assert_same_rows(
        compute_stationary_shares(star).collect(),
        reference_stationary_distribution(sequences.tolist(), 0.99),
    )


def test_stationary_shares_for_large_slow_mixing_chain(spark, tmp_path):
    # Most transitions are self-loops. The rest go to the next category, and the last has no outgoing transitions.
    sequences = [
        [product] * (10 + product % 20) + [product + 1] for product in range(100, 700)
    ]
    rows = [
        {"customer_id": customer, "product_id": product}
        for customer, sequence in enumerate(sequences)
        for product in sequence
    ]
    products = [
        {"product_id": product, "category": str(product)} for product in range(100, 701)
    ]
    expected = reference_stationary_distribution(
        [list(map(str, sequence)) for sequence in sequences], 0.99
    )
    assert_same_rows(
        compute_stationary_shares(
            create_star_schema(spark, tmp_path, rows, dim_products=products)
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("data_dir", ["small_data", "awkward_data"], indirect=True)
def test_adjusted_ratings_match_closed_form_ridge_solution(
    spark, data_dir, either_size
):
    sql = "SELECT customer_id, product_id, review_rating FROM fact_purchases WHERE NOT review_rating_imputed"
    ratings = create_duckdb_connection(data_dir).sql(sql).df().dropna()
    design = np.hstack(
        [pd.get_dummies(ratings.product_id), pd.get_dummies(ratings.customer_id)]
    ).astype(float)
    mean = ratings.review_rating.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (ratings.review_rating - mean),
    )
    product_stats = ratings.groupby("product_id").review_rating.agg(["size", "mean"])
    expected = product_stats.assign(
        adjusted=mean + effects[: len(product_stats)]
    ).itertuples()
    assert_same_rows(
        compute_adjusted_ratings(read_star(spark, data_dir).fact).collect(),
        list(expected),
    )


def test_kmeans_converges_with_low_inertia(spark, medium_data, purchases, tmp_path):
    assignments = queries.rfm_kmeans_clusters(
        spark, medium_data, str(tmp_path)
    ).toPandas()
    assignments = assignments.set_index("customer_id").sort_index()
    rfm_aggs = {
        "purchase_frequency_days": "mean",
        "previous_purchases": "max",
        "purchase_amount": "mean",
    }
    np.testing.assert_allclose(
        assignments.drop(columns="cluster_id"),
        purchases.groupby("customer_id").agg(rfm_aggs),
    )
    points = assignments[["recency_days", "frequency"]].assign(
        value=np.log(assignments.order_value)
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(assignments.cluster_id).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(assignments)), assignments.cluster_id - 1
    ]
    assert centroids.index.tolist() == [1, 2, 3, 4, 5, 6]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert assigned_sq_distances.sum() <= 0.4 * points.size
    assert spark.read.parquet(str(tmp_path / "cluster_centres")).count() == 6


@pytest.mark.parametrize("distinct_points", [1, 3, 6])
def test_rare_points_get_separate_clusters_up_to_k(spark, distinct_points):
    fact_df = spark.range(50_000).selectExpr(
        "id AS customer_id",
        "30 AS purchase_frequency_days",
        f"int(if(id < {distinct_points}, id, 0)) AS previous_purchases",
        "9.99 AS purchase_amount",
    )
    assignments = collect_sorted_rows(
        cluster_customers(fact_df)
        .customers.select("frequency", "cluster_id")
        .distinct()
    )
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == distinct_points
    )


def test_predicted_ratings_beat_category_median_without_label_leakage(star, purchases):
    model = predict_ratings(star)
    scored = purchases.merge(model.rows.toPandas(), validate="1:1")
    assert len(scored) == len(purchases) and scored.predicted_rating.between(1, 5).all()
    train = scored.query("data_role == 'train'")
    test = scored.query("data_role == 'test'")
    assert (test.purchase_id % 5 == 0).all() and not test.review_rating_imputed.any()
    baseline = test.category.map(
        train.groupby("category").review_rating.median()
    ).fillna(train.review_rating.median())
    rmses = [
        np.sqrt(((predicted - test.review_rating) ** 2).mean())
        for predicted in (test.predicted_rating, baseline)
    ]
    assert rmses == pytest.approx(list(model.figures.values()))
    assert rmses[0] <= 0.96 * rmses[1]
    mask_sql = "if(review_rating_imputed OR purchase_id % 5 = 0, 1.00, review_rating)"
    assert collect_sorted_rows(
        predict_ratings(
            replace_table_column(star, FACT, "review_rating", mask_sql)
        ).rows
    ) == collect_sorted_rows(model.rows)


def test_rating_model_learns_simulated_effects_and_predicts_mean_on_cold_start(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    rows = [
        {
            "customer_id": 2**40 + customer,
            "product_id": product,
            "review_rating": 1.5 + customer % 2 + 2 * (product % 2),
        }
        for customer, product in rng.integers(1, 5, (1_500, 2)).tolist()
    ]
    unrated = {"shipping_id": None, "review_rating_imputed": True, "review_rating": 1}
    cold_start_rows = [
        unrated | {"customer_id": None, "product_id": None},
        unrated | {"customer_id": -1, "product_id": 5},
    ]
    model = predict_ratings(
        create_star_schema(
            spark,
            tmp_path,
            rows + cold_start_rows,
            dim_products=[*[{}] * 4, {"category": ""}],
        )
    )
    assert model.figures["model_rmse"] < 0.1 < 1 < model.figures["baseline_rmse"]
    imputed_ratings = [
        row.predicted_rating for row in model.rows.where("data_role = 'fill'").collect()
    ]
    assert imputed_ratings == pytest.approx([3, 3], abs=0.1)


def test_propensity_learns_simulated_discount_signal_despite_outliers(spark, tmp_path):
    rng = np.random.default_rng(2)
    ids = [*range(-100, 100), 5 * 2**40]
    customers = [
        {"customer_id": customer, "subscription_status": customer % 3 == 0}
        for customer in ids
    ]
    customers[-1] |= {"age": 2**31 - 1, "gender": ""}
    rows = [
        {
            "customer_id": customer,
            "discount_applied": rng.random() < (0.2 if customer % 3 else 0.8),
        }
        for customer in ids * 6
    ]
    rows += [
        {"customer_id": None},
        {"customer_id": ids[-1], "shipping_id": None, "purchase_frequency_days": -7},
    ]
    model = score_subscription_propensity(
        create_star_schema(
            spark, tmp_path, rows, dim_customers=[*customers, {"customer_id": 999}]
        )
    )
    scored = model.rows.toPandas()
    assert sorted(scored.customer_id) == ids and scored.propensity.between(0, 1).all()
    assert model.figures["auc"] > 0.95


def test_propensity_ranks_holdout_subscribers_without_label_leakage(star, purchases):
    model = score_subscription_propensity(star)
    scored = model.rows.toPandas()
    assert (
        len(scored) == purchases.customer_id.nunique()
        and scored.propensity.between(0, 1).all()
    )
    test = scored.query("data_role == 'test'")
    pos_scores, neg_scores = (
        test.propensity[test.subscription_status == status].to_numpy()
        for status in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= 0.72
    assert auc == pytest.approx(model.figures["auc"], abs=1e-3)
    assert abs(test.propensity.mean() - test.subscription_status.mean()) <= 0.06
    flipped_star = replace_table_column(
        star,
        CUSTOMERS,
        "subscription_status",
        "subscription_status != (customer_id % 5 = 0)",
    )
    columns = ("customer_id", "propensity")
    assert collect_sorted_rows(
        score_subscription_propensity(flipped_star).rows, *columns
    ) == collect_sorted_rows(model.rows, *columns)


@pytest.mark.parametrize(("customer_id", "expected"), [(1, 0.0), (5, 0.5)])
def test_propensity_with_single_class_or_empty_training_set(
    spark, tmp_path, customer_id, expected
):
    star = create_star_schema(
        spark,
        tmp_path,
        [{"customer_id": customer_id}],
        dim_customers=[{"customer_id": customer_id}],
    )
    assert collect_sorted_rows(
        score_subscription_propensity(star).rows, "propensity"
    ) == [(expected,)]


def test_recommendations_beat_popularity_and_are_independent_of_holdout_and_partitioning(
    star, purchases, large_input_settings
):
    valid = purchases.dropna(subset=["customer_id", "product_id"])
    train, holdout = (
        set(zip(split.customer_id, split.product_id))
        for _, split in valid.groupby(valid.purchase_id % 5 == 0)
    )
    buyer_counts = Counter(product for _, product in train)
    model = recommend_products(star.fact)
    recommendations = defaultdict(list)
    for customer, rank, product in collect_sorted_rows(model.rows):
        recommendations[customer].append(product)
        assert (
            rank == len(recommendations[customer])
            and product in buyer_counts
            and (customer, product) not in train
        )
    assert recommendations.keys() == {customer for customer, _ in train}
    assert all(len(set(products)) == 10 for products in recommendations.values())

    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    test_pairs = [
        (customer, product)
        for customer, product in holdout - train
        if customer in recommendations
    ]
    hit_rate = np.mean(
        [product in recommendations[customer] for customer, product in test_pairs]
    )
    baseline = np.mean(
        [
            product in [item for item in popular if (customer, item) not in train][:10]
            for customer, product in test_pairs
        ]
    )
    assert [len(test_pairs), hit_rate, baseline] == pytest.approx(
        list(model.figures.values())
    )
    assert hit_rate >= 1.15 * baseline
    with overridden(
        star.spark, {"spark.sql.shuffle.partitions": "3", **large_input_settings}
    ):
        assert collect_sorted_rows(
            recommend_products(
                star.fact.where("purchase_id % 5 != 0").repartition(5)
            ).rows
        ) == collect_sorted_rows(model.rows)


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(5)
    interactions = np.zeros((150, 200), dtype=np.int64)
    for history in interactions:
        history[rng.choice(200, rng.integers(1, 40), replace=False)] = 1
    rows = [
        (5 * i + 1, *pair) for i, pair in enumerate(np.argwhere(interactions).tolist())
    ]
    cooccurrences = interactions.T @ interactions
    np.fill_diagonal(cooccurrences, 0)
    affinity = np.floor(
        cooccurrences
        / (cooccurrences.sum(axis=1, keepdims=True) + SHRINKAGE)
        * SCORE_MULTIPLIER
    )
    scores = interactions @ affinity + np.floor(
        interactions.sum(axis=0)
        / interactions.sum()
        * POPULARITY_WEIGHT
        * SCORE_MULTIPLIER
    )
    top_products = np.argsort(
        -np.where(interactions, -1, scores), axis=1, kind="stable"
    )[:, :10]
    model = recommend_products(
        spark.createDataFrame(
            rows, "purchase_id long, customer_id long, product_id long"
        )
    )
    assert collect_sorted_rows(model.rows) == [
        (customer, i + 1, product)
        for (customer, i), product in np.ndenumerate(top_products)
    ]


def test_recommendation_candidates_are_not_materialised_as_rows(spark):
    rng = np.random.default_rng(7)
    num_customers = 4_000
    pairs = [
        (customer, int(product))
        for customer in range(num_customers)
        for product in rng.choice(100, 3, replace=False)
    ]
    rows = [(5 * i + 1, *pair) for i, pair in enumerate(pairs)]
    fact_df = spark.createDataFrame(
        rows, "purchase_id long, customer_id long, product_id long"
    )
    stages = collect_stage_metrics(spark, lambda: recommend_products(fact_df).rows)
    assert (
        max(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)
        == 10 * num_customers
    )


def test_recommendations_recover_simulated_preferences_despite_outlier_customer(
    spark, tmp_path, either_size
):
    rng = np.random.default_rng(3)
    # Each customer prefers one of 40 groups of 12 products. All customers also buy product -1.
    group_offsets = {2**40 + i * (2**31 - 1): 12 * (i % 40) for i in range(1_200)}
    pairs = [
        (customer, offset + int(i))
        for customer, offset in group_offsets.items()
        for i in rng.choice(12, 6, replace=False)
    ]
    pairs += [(None, 1), (2**40, None)]
    train_only_pairs = [
        *((customer, -1) for customer in group_offsets),
        *((1, product) for product in range(-1, 477)),
    ]
    rows = [
        {"customer_id": customer, "product_id": product}
        for customer, product in pairs + train_only_pairs
    ]
    for i, row in enumerate(rows[len(pairs) :]):
        row["purchase_id"] = -5 * i - 1
    model = recommend_products(create_star_schema(spark, tmp_path, rows).fact)
    assert (
        model.figures["model_hit_rate"] > 0.8 > 0.1 > model.figures["baseline_hit_rate"]
    )
    assert collect_sorted_rows(model.rows.where("customer_id = 1"), "product_id") == [
        (477,),
        (478,),
        (479,),
    ]
    assert model.rows.count() == 10 * len(group_offsets) + 3


def test_solvers_raise_when_not_converged(star):
    with pytest.raises(ConvergenceError):
        compute_adjusted_ratings(star.fact, max_steps=2)
    with pytest.raises(ConvergenceError):
        cluster_customers(star.fact, max_passes=1)


@pytest.mark.parametrize(
    ("query", "table", "figures"),
    [
        (
            queries.rating_imputation_model,
            "rating_errors",
            ["baseline_rmse", "model_rmse"],
        ),
        (queries.subscription_propensity, "propensity_accuracy", ["auc"]),
        (
            queries.product_recommendations,
            "hit_rates",
            ["baseline_hit_rate", "model_hit_rate", "test_pairs"],
        ),
    ],
)
def test_model_queries_write_evaluation_metrics(
    spark, small_data, tmp_path, query, table, figures
):
    query(spark, small_data, str(tmp_path))
    metrics = dict(collect_sorted_rows(spark.read.parquet(str(tmp_path / table))))
    assert list(metrics) == figures and all(value > 0 for value in metrics.values())


def test_propensity_distinguishes_64_bit_shipping_ids(spark, tmp_path):
    customers = [
        {"customer_id": customer, "subscription_status": customer % 2 == 0}
        for customer in range(60)
    ]
    rows = [
        {"customer_id": customer, "shipping_id": 1 + 2**32 * (customer % 2)}
        for customer in range(60)
    ]
    assert (
        score_subscription_propensity(
            create_star_schema(spark, tmp_path, rows, dim_customers=customers)
        ).figures["auc"]
        == 1
    )
