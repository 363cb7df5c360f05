"""Measure how long late-arriving orders keep changing a month's metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    greatest,
    last_day,
    lit,
    when,
)

from tillroll.functions.dates import month_start
from tillroll.operators.cleaning import get_clean_arrivals
from tillroll.sources.tables import read_raw_lines

ARRIVAL_LAG_DAYS = (0, 7, 30, 90)


def compute_arrival_completeness(raw: DataFrame) -> DataFrame:
    """Compute the share of each order month's clean lines received by each lag after month end.

    ``days_observed`` is the number of full days between month end and the latest upload, and is
    negative while the month is in progress. Each share is null until its lag has elapsed, and
    ``days_until_complete`` is null until the longest lag has.
    """
    days_late = datediff(col("landed_at").cast("date"), last_day("order_date"))
    share_names = {days: f"share_after_{days}d" for days in ARRIVAL_LAG_DAYS}
    by_month = get_clean_arrivals(raw).groupBy(
        month_start("order_date").alias("month_start")
    )
    metrics = by_month.agg(
        count("*").alias("line_count"),
        *(
            avg((days_late <= days).cast("int")).alias(name)
            for days, name in share_names.items()
        ),
        greatest(F.max(days_late), lit(0)).alias("days_until_complete"),
    )
    as_of_date = raw.agg(F.max("landed_at").cast("date")).scalar()
    observed = metrics.withColumn(
        "days_observed", datediff(as_of_date, last_day("month_start")) - 1
    )
    required_lags = [
        *share_names.items(),
        (max(ARRIVAL_LAG_DAYS), "days_until_complete"),
    ]
    return observed.withColumns(
        {
            name: when(col("days_observed") >= days, col(name))
            for days, name in required_lags
        }
    )


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness 0, 7, 30 and 90 days after each order month, to show when it is reliable."""
    return compute_arrival_completeness(read_raw_lines(spark, data_dir))
