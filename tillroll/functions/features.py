"""The eleven features that curation derives from a line's dates and clipped measures."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillroll.functions.dates import WEEKDAYS

# Inclusive band thresholds: minimum sales for 'Medium' and 'High', and maximum discount for 'Low'.
MEDIUM_REVENUE_MIN = 100
HIGH_REVENUE_MIN = 500
LOW_DISCOUNT_MAX = 0.2

_DATE_FEATURES = {
    "order_year": "year(order_date)",
    "order_month": "month(order_date)",
    "order_quarter": "quarter(order_date)",
    "order_dayofweek": f"elt(weekday(order_date) + 1, {', '.join(map(repr, WEEKDAYS))})",
    "delivery_days": "datediff(ship_date, order_date)",
}
_MEASURE_FEATURES = {
    "profit_margin_pct": "round(try_divide(profit, sales) * 100, 2)",
    "revenue_band": f"""
        CASE WHEN sales >= {HIGH_REVENUE_MIN} THEN 'High'
             WHEN sales >= {MEDIUM_REVENUE_MIN} THEN 'Medium'
             ELSE 'Low' END""",
    "is_loss": "profit < 0",
    "discount_band": f"""
        CASE WHEN discount > {LOW_DISCOUNT_MAX} THEN 'High'
             WHEN discount != 0 THEN 'Low'
             ELSE 'None' END""",
    "revenue_per_unit": "round(try_divide(sales, quantity), 2)",
    "profit_per_unit": "round(try_divide(profit, quantity), 2)",
}


def feature_columns() -> dict[str, Column]:
    """Return feature expressions by name, in output order. Ratios are null on division by zero."""
    return {
        name: expr(sql) for name, sql in (_DATE_FEATURES | _MEASURE_FEATURES).items()
    }


def date_feature_columns() -> dict[str, Column]:
    """Return only the date features, which are unaffected by clipping."""
    return {name: expr(sql) for name, sql in _DATE_FEATURES.items()}
