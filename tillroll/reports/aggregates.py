"""Aggregate expressions shared by most reports. All reports group strings by exact value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide


def line_count() -> Column:
    """Count the lines."""
    return count("*").alias("line_count")


def loss_lines() -> Column:
    """Count the loss-making lines."""
    return count_if("is_loss").alias("loss_lines")


def sums(*names: str) -> list[Column]:
    """Sum each named column, keeping its name as the alias."""
    return [F.sum(name).alias(name) for name in names]


def margin_pct() -> Column:
    """Return aggregated profit as a percentage of aggregated sales, or null if sales are 0."""
    return try_divide(100 * col("profit"), "sales").alias("margin_pct")
