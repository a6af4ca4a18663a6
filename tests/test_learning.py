"""Tests for the ML models: holdout accuracy, data leakage and edge-case handling."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col

from runrate.functions.dates import shift_month
from runrate.learning.forecast import forecast_mrr
from runrate.learning.next_category import recommend_categories
from runrate.learning.renewal_risk import predict_lapse_risk
from runrate.operators.frames import create_dataframe
from runrate.queries import estimates, marts
from runrate.queries.defaults import AS_OF, load_models
from tests.support import collect_sorted_rows, run_reference_sql

CUTOFF = date(2025, 7, 1)


@pytest.fixture(scope="module")
def large_source(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def large_monthly(spark, large_source):
    columns = ("client_id", "month_date", "product_cat_desc", "mrr")
    return collect_sorted_rows(
        marts.mrr_monthly(spark, large_source).select(*columns).dropna()
    )


def categories_by_client(monthly_rows, is_in_period):
    categories = defaultdict(set)
    for client, month, category, *_ in monthly_rows:
        if month is not None and category is not None and is_in_period(month):
            categories[client].add(category)
    return categories


def test_lapse_risk_meets_auc_and_calibration_thresholds_on_holdout(spark, data_dir):
    scored_df = estimates.renewal_risk_model(spark, str(data_dir / "sf0.01"))
    terms = scored_df.dropna().toArrow().to_pandas()
    lapsed_count = terms.lapsed.sum()
    renewed_count = (~terms.lapsed).sum()
    rank_sum = terms.lapse_probability.rank()[terms.lapsed].sum()
    assert len(terms) >= 2000
    assert (rank_sum - lapsed_count * (lapsed_count + 1) / 2) / (
        lapsed_count * renewed_count
    ) >= 0.60
    assert terms.lapse_probability.mean() == pytest.approx(
        terms.lapsed.mean(), abs=0.05
    )


def test_lapse_risk_scores_all_edge_case_terms_without_leakage(spark, odd_source):
    models = load_models(spark, odd_source)

    def score_terms(orders_df):
        return collect_sorted_rows(
            predict_lapse_risk(
                orders_df, models.dim_products, models.dim_customers, CUTOFF, AS_OF
            )
        )

    scores = score_terms(models.order_rows)
    assert [row[:3] for row in scores] == [
        (subscription, expiry, not renewed if expiry < date(2026, 6, 1) else None)
        for subscription, expiry, renewed, _ in collect_sorted_rows(
            run_reference_sql(odd_source, "subscription_terms")
        )
        if expiry >= CUTOFF
    ]
    probabilities = {row[:2]: row[3] for row in scores}
    assert all(0 <= probability <= 1 for probability in probabilities.values())

    scores_at_cutoff = score_terms(models.order_rows.where(col("orderdate") < CUTOFF))
    assert len(scores_at_cutoff) > 10
    assert all(
        row[3] == pytest.approx(probabilities[row[:2]]) for row in scores_at_cutoff
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_source, large_monthly):
    series = Counter()
    for _, month, category, mrr in large_monthly:
        series[category, month] += mrr
    backtest = collect_sorted_rows(
        estimates.mrr_forecast(spark, large_source).dropna().drop("origin_month")
    )
    assert all(
        actual == series[category, month] for category, month, _, actual in backtest
    )
    model_error = sum(
        abs(forecast - float(actual)) for *_, forecast, actual in backtest
    )
    baseline_error = sum(
        abs(series[c, shift_month(m, -12)] - actual) for c, m, _, actual in backtest
    )
    assert 0 < model_error < baseline_error


def test_forecast_captures_trend_and_seasonality_without_leakage(spark):
    origin = date(2025, 6, 1)
    series = {
        "growing": {
            offset: 100 + offset + 30 * (offset % 12 == 3) for offset in range(-47, 1)
        },
        "collapsing": {-23: 1000, -1: 1, 4: 5000},
        "young": {0: 8},
        "unborn": {1: 9},
        None: {0: 7},
    }
    records = [
        (category, shift_month(origin, offset), mrr)
        for category, values in series.items()
        for offset, mrr in values.items()
    ]
    schema = "product_cat_desc string, month_date date, mrr bigint"
    revenue_df = create_dataframe(spark, [*records, ("young", None, 99)], schema)
    forecasts = defaultdict(list)
    for _, category, _, forecast, actual in collect_sorted_rows(
        forecast_mrr(revenue_df, [origin], origin)
    ):
        assert actual is None and math.isfinite(forecast) and forecast >= 0
        forecasts[category].append(forecast)
    assert forecasts.keys() == {"growing", "collapsing", "young"}
    assert forecasts["growing"] == pytest.approx(
        [100 + n + 30 * (n == 3) for n in range(1, 13)]
    )
    assert forecasts["collapsing"][3] == 0
    assert forecasts["young"] == [0] * 11 + [8]


def test_recommendations_beat_popularity_baseline(spark, large_source, large_monthly):
    prior_categories = categories_by_client(large_monthly, lambda month: month < CUTOFF)
    holdout_categories = categories_by_client(
        large_monthly, lambda month: month >= CUTOFF
    )
    client_counts = Counter(
        category for categories in prior_categories.values() for category in categories
    )
    by_popularity = sorted(
        client_counts, key=lambda category: (-client_counts[category], category)
    )

    converted_df = estimates.next_category_model(spark, large_source).where(
        "added_later"
    )
    recommendations = collect_sorted_rows(
        converted_df, "client_id", "recommended_category"
    )
    model_hits = sum(
        category in holdout_categories[client] for client, category in recommendations
    )
    baseline_hits = sum(
        next(c for c in by_popularity if c not in prior_categories[client])
        in holdout_categories[client]
        for client, _ in recommendations
    )
    assert len(recommendations) >= 500
    assert model_hits > baseline_hits


def test_recommendations_cover_edge_case_clients_without_leakage(spark, odd_source):
    monthly_rows = collect_sorted_rows(run_reference_sql(odd_source, "mrr_monthly"))
    prior_categories = categories_by_client(monthly_rows, lambda month: month < CUTOFF)
    holdout_categories = categories_by_client(
        monthly_rows, lambda month: month >= CUTOFF
    )
    candidates = set().union(*prior_categories.values())

    recommendations = collect_sorted_rows(
        estimates.next_category_model(spark, odd_source)
    )
    assert [row[:3] for row in recommendations] == [
        (client, len(categories), bool(holdout_categories[client] - categories))
        for client, categories in sorted(prior_categories.items())
        if categories != candidates
    ]
    assert all(
        category in candidates - prior_categories[client]
        for client, *_, category in recommendations
    )

    history_df = load_models(spark, odd_source).purchases.where(
        col("month_date") < CUTOFF
    )
    recommendations_at_cutoff = collect_sorted_rows(
        recommend_categories(history_df, CUTOFF)
    )
    assert [row[3] for row in recommendations_at_cutoff] == [
        row[3] for row in recommendations
    ]
