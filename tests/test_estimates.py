"""Tests that validate sketches against exact results, and models against holdout data or a brute-force search."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import to_date

from tests.support import row_multiset, create_df, run_sql, collect_tuples
from tillbook.credit import risk, segments
from tillbook.credit.features import FEATURES, build_scoring_rows
from tillbook.functions.claims import CLAIM_FIELDS
from tillbook.plans import features, profile, sales, sql
from tillbook.plans.inputs import read_parsed_applications
from tillbook.sales import forecast, sketches
from tillbook.sources.tables import read_table, read_tables
from tillbook.sources.versions import VersionedFolder


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def create_scoring_df(spark, points):
    return create_df(spark, points, "{} int, {} double, {} int".format(*FEATURES))


def load_model_inputs(spark, data_dir):
    return build_scoring_rows(read_parsed_applications(spark, data_dir)), read_table(
        spark, data_dir, "loan_outcomes"
    )


def area_under_curve(scores, labels):
    positives = scores[labels == 1].to_numpy()
    negatives = scores[labels == 0].to_numpy()
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def test_approx_column_profile_is_close_to_exact_counts(spark, data_dir):
    applications, claims = (
        run_sql(data_dir, sql.statement(name))
        for name in ("application_rows", "flatten_claims")
    )
    columns = {name: applications[name] for name in ("id", "application_date")}
    columns |= {name: claims[name] for name in CLAIM_FIELDS}
    assert collect_tuples(profile.approx_column_profile(spark, data_dir)) == [
        (
            name,
            len(values),
            len(values.drop_null()),
            approx_count(len(set(values.drop_null().to_pylist()))),
        )
        for name, values in columns.items()
    ]


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    claims = run_sql(data_dir, sql.statement("flatten_claims"))
    result = collect_tuples(profile.approx_claim_quartiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (name, p) for name in ("summa", "loan_summa") for p in (25, 50, 75, 99)
    ]
    for name, percentile, count, estimate in result:
        values = sorted(claims[name].drop_null().to_pylist())
        assert count == len(values)
        if not values:
            assert estimate is None
            continue
        min_rank = max(math.floor((percentile / 100 - 0.001) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.001) * count), count)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_monthly_buyers_are_close_to_exact_counts(spark, data_dir):
    reference_sql = """
        WITH s AS (SELECT customer_id, date_trunc('month', purchase_date)::DATE AS month
                   FROM sales_transactions WHERE customer_id IS NOT NULL)
        SELECT m.month, count(*) FILTER (s.month = m.month), count(DISTINCT customer_id) FILTER (s.month = m.month),
               count(DISTINCT customer_id)
        FROM (SELECT DISTINCT month FROM s) m JOIN s ON date_diff('month', s.month, m.month) BETWEEN 0 AND 2
        GROUP BY ALL ORDER BY ALL"""
    assert sorted(collect_tuples(sales.approx_monthly_buyers(spark, data_dir))) == [
        (month, sales_count, approx_count(buyers), approx_count(rolling_buyers))
        for month, sales_count, buyers, rolling_buyers in collect_tuples(
            run_sql(data_dir, reference_sql)
        )
    ]


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    sales_df = read_table(spark, data_dir, "sales_transactions")
    row_count = sales_df.count()
    heavy_hitters = collect_tuples(sales.approx_heavy_keys(spark, data_dir))
    assert all(row[3] == row_count for row in heavy_hitters)
    for column in ("customer_id", "product_id"):
        exact_counts = {
            key: count
            for (key,), count in row_multiset(sales_df.select(column).dropna()).items()
        }
        estimates = {
            key: estimate for name, key, estimate, _ in heavy_hitters if name == column
        }
        assert set(estimates) >= {
            key for key, count in exact_counts.items() if count >= 0.01 * row_count
        }
        assert all(
            exact_counts[key] >= 0.005 * row_count >= abs(estimate - exact_counts[key])
            for key, estimate in estimates.items()
        )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id < 2000, -1, if(id % 201 = 0, -2, id)) AS key"
    )
    assert collect_tuples(sketches.find_heavy_hitters(df, ["key"])) == [
        ("key", -1, pytest.approx(2000, abs=500), 200_000)
    ]


def test_forecast_beats_baseline_on_holdout_year(spark, sample_dir):
    forecast_error, baseline_error = forecast.forecast_errors(
        sales.sales_forecast(spark, sample_dir)
    ).first()
    assert forecast_error < 0.9 * baseline_error


@pytest.mark.parametrize(
    "product", ["product_id", "101L"], ids=["store-wide", "one product"]
)
def test_forecast_is_robust_to_single_day_sales_spike(spark, sample_dir, product):
    sales_df, products_df = read_tables(
        spark, sample_dir, "sales_transactions", "products"
    )
    with_spike_df = sales_df["product_id", "purchase_date"].union(
        sales_df.selectExpr(product, "date'2022-08-04'")
    )
    forecast_error, baseline_error = forecast.forecast_errors(
        forecast.forecast_year(with_spike_df, products_df, 2023)
    ).first()
    assert forecast_error < 0.9 * baseline_error


def test_forecast_covers_every_product_and_month(spark, data_dir):
    reference_sql = """
        SELECT product_id, make_date(2023, m, 1),
               count(*) FILTER (date_trunc('month', purchase_date) = make_date(2023, m, 1)),
               count(*) FILTER (purchase_date BETWEEN '2022-10-01' AND '2022-12-31') / 3,
               count(*) FILTER (year(purchase_date) BETWEEN 2020 AND 2022)
        FROM products LEFT JOIN sales_transactions USING (product_id), range(1, 13) months(m)
        GROUP BY product_id, m ORDER BY ALL"""
    result = sorted(collect_tuples(sales.sales_forecast(spark, data_dir)))
    expected = collect_tuples(run_sql(data_dir, reference_sql))
    assert [row[:4] for row in result] == [row[:4] for row in expected]
    assert all(
        0 <= row[4] < math.inf if train_count else row[4] == 0
        for row, (*_, train_count) in zip(result, expected)
    )


def test_forecast_ignores_data_outside_training_window(spark, sample_dir):
    sales_df, products_df = read_tables(
        spark, sample_dir, "sales_transactions", "products"
    )
    full_data_forecast, train_only_forecast = (
        row_multiset(forecast.forecast_year(df, products_df, 2023).drop("actual"))
        for df in (
            sales_df,
            sales_df.where("year(purchase_date) BETWEEN 2020 AND 2022"),
        )
    )
    assert full_data_forecast == train_only_forecast


def test_forecast_captures_trend_and_seasonality_despite_missing_month(spark):
    monthly_sales = [
        (
            date(2020 + n // 12, n % 12 + 1, 1),
            (200 + 10 * n) * (2 if n % 12 == 11 else 1),
        )
        for n in range(48)
    ]
    sales_df = create_df(
        spark, monthly_sales[:3] + monthly_sales[4:], "purchase_date date, n int"
    ).selectExpr("1L AS product_id", "purchase_date", "explode(sequence(1, n))")
    result_pdf = forecast.forecast_year(
        sales_df, spark.range(1, 2).toDF("product_id"), 2023
    ).toPandas()
    assert list(result_pdf.forecast) == pytest.approx(list(result_pdf.actual), rel=0.02)


def test_risk_model_is_calibrated_and_discriminates_on_test_split(
    spark, sample_dir, tmp_path
):
    scoring_df, outcomes_df = load_model_inputs(spark, sample_dir)
    scored_pdf = risk.run_risk_job(
        scoring_df, outcomes_df, str(tmp_path), features.TEST_START_DATE
    ).toPandas()
    train_pdf, test_pdf = (
        scored_pdf[scored_pdf.data_split == split] for split in ("train", "test")
    )
    auc_by_score = {
        name: area_under_curve(test_pdf[name], test_pdf.defaulted)
        for name in ("risk", FEATURES[0])
    }

    assert len(scored_pdf) == scoring_df.count() and scored_pdf.risk.between(0, 1).all()
    assert (
        train_pdf.application_date.max()
        < datetime(2024, 5, 1)
        <= test_pdf.application_date.min()
    )
    assert (scored_pdf.groupby(list(FEATURES)).risk.nunique() == 1).all()
    assert train_pdf.risk.mean() == pytest.approx(train_pdf.defaulted.mean(), abs=0.01)
    assert auc_by_score["risk"] > max(0.6, auc_by_score[FEATURES[0]] - 0.02)
    assert dict(
        collect_tuples(
            VersionedFolder(spark, str(tmp_path)).read("quality")["score", "auc"]
        )
    ) == pytest.approx(auc_by_score)


def test_holdout_applications_do_not_leak_into_risk_model(spark, awkward_dir, tmp_path):
    scoring_df, outcomes_df = load_model_inputs(spark, awkward_dir)
    is_before_cutoff = to_date("application_date") < features.TEST_START_DATE

    def score_training_period(input_df):
        scored_df = risk.run_risk_job(
            input_df, outcomes_df, str(tmp_path), features.TEST_START_DATE
        )
        return dict(
            collect_tuples(scored_df.where(is_before_cutoff)["line_no", "risk"])
        )

    assert score_training_period(scoring_df) == pytest.approx(
        score_training_period(scoring_df.where(is_before_cutoff))
    )


@pytest.mark.parametrize(
    "query", [features.default_risk_model, features.applicant_segments]
)
def test_models_accept_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def best_kmeans_cost(points, restarts=150):
    """Return the lowest cost across multiple randomly initialized runs of standard k-means."""
    rng = np.random.default_rng(0)
    distinct_points = np.unique(points, axis=0)
    costs = []
    for _ in range(restarts):
        centroids = rng.choice(distinct_points, 5, replace=False)
        for _ in range(25):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_segmentation_cost_is_close_to_best_kmeans_cost(spark, sample_dir):
    features_pdf = (
        run_sql(sample_dir, sql.statement("point_in_time_features"))
        .to_pandas()
        .dropna()
    )
    segments_pdf = features_pdf.merge(
        features.applicant_segments(spark, sample_dir).toPandas(),
        "outer",
        validate="1:1",
    )
    log_features = np.log1p(segments_pdf[list(FEATURES)].clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)

    assert len(segments_pdf) == len(features_pdf) and set(segments_pdf.segment) == set(
        range(5)
    )
    centroid_distances = np.linalg.norm(
        points - points.groupby(segments_pdf.segment).transform("mean"), axis=1
    )
    assert list(segments_pdf.distance) == pytest.approx(centroid_distances, abs=1e-9)
    assert (segments_pdf.distance**2).sum() <= 1.02 * best_kmeans_cost(
        points.to_numpy()
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_points_each_get_a_segment(spark, tmp_path, distinct):
    points = [
        (-3, -3.0, -3),
        (1, 1000.0, -1),
        (1, 1000.01, -1),
        (1, 1000.02, -1),
        (500, 1e9, -1),
    ][:distinct]
    segments_pdf = segments.run_segment_job(
        create_scoring_df(spark, points[:1] * 200 + points), str(tmp_path)
    ).toPandas()

    assert (
        segments_pdf.segment.nunique() == distinct
        and segments_pdf.distance.max() < 1e-9
    )
    published = VersionedFolder(spark, str(tmp_path))
    assert (published.read("scaling").count(), published.read("centres").count()) == (
        3,
        distinct,
    )


def test_many_tightly_clustered_points_yield_five_near_optimal_segments(
    spark, tmp_path
):
    points = [(-3, -3.0, -3)] * 11_000 + [
        (1, 10_000 + n / 100, -1) for n in range(11_000)
    ]
    segments_pdf = segments.run_segment_job(
        create_scoring_df(spark, points), str(tmp_path)
    ).toPandas()

    log_balances = np.log1p(np.maximum([balance for _, balance, _ in points], 0))
    reference_clusters = (log_balances[11_000:] / log_balances.std()).reshape(4, -1)
    assert segments_pdf.segment.nunique() == 5
    assert (segments_pdf.distance**2).sum() <= 1.05 * reference_clusters.var(
        axis=1
    ).sum() * 2750
