"""The analyses that can be run by name, beyond the standard reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starweir.analytics import (
    assortment,
    budget,
    fulfilment,
    loyalty,
    organization,
    quality,
    revenue,
    sketches,
    stock,
)
from starweir.ingest import monitoring, payloads
from starweir.models import forecast, segments, shipping, staffing

WAREHOUSE_ANALYSES: dict[str, Callable[..., DataFrame]] = {
    analysis.__name__: analysis
    for analysis in (
        quality.warehouse_profile,
        quality.warehouse_key_check,
        quality.order_line_violations,
        budget.finance_budget_variance,
        revenue.sales_rollup,
        revenue.sales_growth,
        revenue.top_products_per_territory,
        revenue.product_margin,
        stock.current_stock_cover,
        stock.month_end_inventory,
        stock.stockout_periods,
        assortment.product_abc_classes,
        fulfilment.order_backlog,
        loyalty.cohort_retention,
        loyalty.survey_conversion,
        organization.quota_attainment,
        organization.management_chain,
        organization.quota_hierarchy_rollup,
        sketches.approx_customer_reach,
        sketches.approx_sales_percentiles,
        sketches.approx_frequent_products,
        forecast.sales_forecast,
        staffing.call_volume_model,
        shipping.late_shipment_risk,
        segments.customer_segments,
    )
}
"""Each takes a session, a warehouse and optional parameters, like a report."""

FEED_CHECKS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "check_payloads": payloads.classify_payloads,
    "extract_post_records": payloads.typed_records,
    "failed_runs": monitoring.failures_with_recovery,
    "feed_outages": monitoring.outages,
    "feed_conflicts": monitoring.conflicts,
    "payload_schema_drift": monitoring.schema_drift,
}
"""Each takes landed polls."""
