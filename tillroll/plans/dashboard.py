"""Build the dashboard's report tables from a persisted curated table.

Cleaning and clipping run once, in the upstream job that writes that table. Each report then reads
only the columns it needs.
"""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tillroll.common.scratch import scratch_scope
from tillroll.reports import (
    baskets,
    customers,
    kpis,
    orders,
    products,
    profitability,
    trends,
    validation,
)
from tillroll.sources.sinks import replace_table

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "summary_statistics": validation.summary_statistics,
    "distributions": validation.distributions,
    "null_counts": validation.null_counts,
    "kpi_cube": kpis.kpi_cube,
    "activity_estimates": kpis.activity_estimates,
    "monthly_trend": trends.monthly_trend,
    "rolling_sales": trends.rolling_sales,
    "weekday_matrix": trends.weekday_matrix,
    "category_rollup": profitability.category_rollup,
    "state_shares": profitability.state_shares,
    "discount_profitability": profitability.discount_profitability,
    "margin_percentiles": profitability.margin_percentiles,
    "profit_extremes": products.profit_extremes,
    "sales_pareto": products.sales_pareto,
    "product_pairs": baskets.product_pairs,
    "order_totals": orders.order_totals,
    "delivery_times": orders.delivery_times,
    "customer_value": customers.customer_value,
    "cohort_retention": customers.cohort_retention,
}

log = logging.getLogger(__name__)


def refresh_dashboard(
    curated_df: DataFrame, output: str, report_names: Iterable[str] = REPORTS
) -> None:
    """Overwrite the Parquet table ``output/<name>`` for each selected report in ``REPORTS``."""
    for name in report_names:
        with scratch_scope(curated_df.sparkSession):
            replace_table(REPORTS[name](curated_df), f"{output}/{name}")
        log.info("replaced %s/%s", output, name)
