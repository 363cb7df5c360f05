"""Turn uploaded retail order files into clean tables, reports and dashboard data on Spark."""
