from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from starweir.models import forecast, segments, shipping, staffing
from starweir.models.forecast_sql import MONTHLY_ACTUALS
from starweir.models.segments_sql import RFM_METRICS
from starweir.models.shipping_sql import NEW_ORDERS
from starweir.plans import presets
from starweir.sources.warehouse import open_warehouse
from tests.building import make_warehouse
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql

IN_2025 = "order_date >= TIMESTAMP_NTZ '2025-01-01 00:00:00'"


def test_forecast_covers_every_territory_with_history(spark, extract):
    result = presets.sales_forecast(spark, extract).toArrow()
    assert_matches_sql(
        result.drop_columns("forecast_amount"),
        extract,
        MONTHLY_ACTUALS.format(year=2025),
    )
    assert all(map(math.isfinite, result["forecast_amount"].to_pylist()))


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, sample_extract
):
    prior_year_sales = {
        row[:2]: row[2]
        for row in collect_rows(
            run_sql(sample_extract, MONTHLY_ACTUALS.format(year=2024))
        )
    }
    rows = collect_rows(presets.sales_forecast(spark, sample_extract))
    model_error = sum(
        abs(float(actual) - predicted) for _, _, actual, predicted in rows
    )
    naive_error = sum(
        abs(actual - prior_year_sales[territory, month])
        for territory, month, actual, _ in rows
    )
    assert model_error < 0.9 * float(naive_error)

    history_df = open_warehouse(spark, sample_extract)["fact_internet_sales"].where(
        f"NOT {IN_2025}"
    )
    history_only_forecast_df = forecast.sales_forecast(
        spark, {"fact_internet_sales": history_df}, presets.YEAR_START
    )
    assert_same_rows(
        history_only_forecast_df,
        [(territory, month, 0, predicted) for territory, month, _, predicted in rows],
    )


def test_forecast_recovers_trend_and_seasonality(spark):
    def sales_amount(month_index: int) -> int:
        return (1000 + 20 * month_index) * (2 if month_index % 12 == 2 else 1)

    lines = [
        {
            "sales_territory_key": 1,
            "order_date": datetime(2021 + n // 12, n % 12 + 1, 9),
            "sales_amount": sales_amount(n),
        }
        for n in range(48)
    ]
    lines.append(
        {
            "sales_territory_key": 1,
            "order_date": datetime(1900, 1, 1),
            "sales_amount": 5,
        }
    )
    result = forecast.sales_forecast(
        spark, make_warehouse(spark, fact_internet_sales=lines), date(2025, 1, 1), 3
    )
    predicted = [row[3] for row in sorted(collect_rows(result))]
    assert predicted == pytest.approx(
        [sales_amount(48), sales_amount(49), sales_amount(50)], rel=0.03
    )


def test_forecast_uses_full_history_and_ignores_date_outliers(spark):
    def make_order_line(territory: int, month_index: int, amount: int) -> dict:
        order_date = datetime(2015 + month_index // 12, month_index % 12 + 1, 9)
        return {
            "sales_territory_key": territory,
            "order_date": order_date,
            "sales_amount": amount,
        }

    lines = [make_order_line(1, n, 1000) for n in range(120)] + [
        make_order_line(2, n, 500 if n < 48 else 1000) for n in range(120)
    ]
    lines += [make_order_line(3, n, 1000) for n in range(72, 120)] + [
        make_order_line(3, 0, 5)
    ]
    result = forecast.sales_forecast(
        spark, make_warehouse(spark, fact_internet_sales=lines), date(2025, 1, 1), 1
    )
    baseline, with_level_shift, with_outlier = (
        row[3] for row in sorted(collect_rows(result))
    )
    assert with_level_shift > 1.05 * baseline and [
        baseline,
        with_outlier,
    ] == pytest.approx([1000, 1000], rel=0.02)


def test_every_new_order_gets_a_probability(spark, extract):
    result = presets.late_shipment_risk(spark, extract).toArrow()
    assert_matches_sql(result.drop_columns("late_probability"), extract, NEW_ORDERS)
    assert all(
        0 <= probability <= 1 for probability in result["late_probability"].to_pylist()
    )


def test_late_orders_score_higher_without_target_leakage(spark, sample_extract):
    rows = collect_rows(presets.late_shipment_risk(spark, sample_extract))
    shipped = pd.DataFrame(
        [row[1:] for row in rows if row[1] is not None], columns=["late", "score"]
    )
    num_late = shipped.late.sum()
    num_on_time = (~shipped.late).sum()
    roc_auc = (
        shipped.score.rank()[shipped.late].sum() - num_late * (num_late + 1) / 2
    ) / (num_late * num_on_time)
    assert roc_auc > 0.75
    assert shipped.score.mean() == pytest.approx(shipped.late.mean(), abs=0.05)

    sales_df = open_warehouse(spark, sample_extract)["fact_internet_sales"]
    masked_sales_df = sales_df.withColumn(
        "ship_date", expr(f"if({IN_2025}, NULL, ship_date)")
    )
    unlabeled_scores_df = shipping.late_shipment_risk(
        spark, {"fact_internet_sales": masked_sales_df}, presets.YEAR_START
    )
    assert_same_rows(
        unlabeled_scores_df, [(order, None, score) for order, _, score in rows]
    )


def test_late_probability_defaults_to_half_without_history(spark):
    warehouse = make_warehouse(
        spark,
        fact_internet_sales=[
            {"sales_order_number": "first", "order_date": datetime(2025, 2, 1)}
        ],
    )
    assert collect_rows(
        shipping.late_shipment_risk(spark, warehouse, presets.YEAR_START)
    ) == [("first", None, 0.5)]


def test_segments_are_compact_and_ordered_by_spend(spark, sample_extract):
    result = presets.customer_segments(spark, sample_extract).toArrow()
    assert_matches_sql(result.drop_columns("segment"), sample_extract, RFM_METRICS)
    assert_tight_segments(result)


def assert_tight_segments(result) -> None:
    labels = result["segment"].to_numpy()
    features = np.log1p(
        np.maximum(
            result.select(list(segments.MEASURES)).to_pandas().to_numpy(float), 0
        )
    )
    features = (features - features.mean(axis=0)) / np.maximum(
        features.std(axis=0), 1e-6
    )
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    nearest_labels = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_labels == labels).mean() > 0.95
    assert ((features - centroids[labels]) ** 2).sum() < 0.35 * (features**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_all_edge_case_customers_are_assigned_a_segment(spark, odd_extract):
    result = presets.customer_segments(spark, odd_extract).toArrow()
    assert_matches_sql(result.drop_columns("segment"), odd_extract, RFM_METRICS)
    assert set(result["segment"].to_pylist()) <= {0, 1, 2, 3}


@pytest.mark.parametrize(
    ("amounts", "expected"), [([], []), ([5, 5], [0, 0]), ([5, 900, 5], [0, 1, 0])]
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, amounts, expected
):
    line = {"sales_order_number": "one", "order_date": datetime(2025, 1, 1)}
    warehouse = make_warehouse(
        spark,
        dim_customer=[{"customer_key": key} for key in range(3)],
        fact_internet_sales=[
            {**line, "customer_key": key, "sales_amount": amount}
            for key, amount in enumerate(amounts)
        ],
    )
    assert [
        row[-1]
        for row in sorted(collect_rows(segments.customer_segments(spark, warehouse)))
    ] == expected


def test_densely_clustered_customers_populate_all_segments(spark):
    amounts = [100 + Decimal(n) / 100 for n in range(150)] + [
        5000 + Decimal(n) for n in range(50)
    ]
    line = {"sales_order_number": "one", "order_date": datetime(2025, 1, 1)}
    warehouse = make_warehouse(
        spark,
        dim_customer=[{"customer_key": key} for key in range(200)],
        fact_internet_sales=[
            {**line, "customer_key": key, "sales_amount": amount}
            for key, amount in enumerate(amounts)
        ],
    )
    assert_tight_segments(segments.customer_segments(spark, warehouse).toArrow())


def test_call_volume_regression_requires_variance_in_operator_count(spark):
    shifts = {
        "line": [(1, 12), (2, 22), (4, 42)],
        "flat": [(1, 7), (2, 7)],
        "fixed": [(3, 5), (3, 9), (None, 1)],
    }
    rows = [
        {"shift": name, "total_operators": x, "calls": y}
        for name, points in shifts.items()
        for x, y in points
    ]
    assert_same_rows(
        staffing.call_volume_model(
            spark, make_warehouse(spark, fact_call_center=rows)
        ).drop("wage_type"),
        [
            ("line", 3, 10.0, 2.0, 1.0),
            ("flat", 2, 0.0, 7.0, None),
            ("fixed", 2, None, None, None),
        ],
    )
