"""Spark session configuration shared across tests."""

# Disable automatic broadcast joins and partition coalescing to plan small inputs like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
