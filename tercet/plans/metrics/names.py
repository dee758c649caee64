"""Names of the metrics published by the host and database exporters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CPU_SECONDS = "node_cpu_seconds_total"
MEMORY_TOTAL = "node_memory_MemTotal_bytes"
MEMORY_AVAILABLE = "node_memory_MemAvailable_bytes"
DISK_READ = "node_disk_read_bytes_total"
DISK_WRITTEN = "node_disk_written_bytes_total"
CONNECTIONS = "pg_stat_database_numbackends"
BLOCKS_HIT = "pg_stat_database_blks_hit"
BLOCKS_READ = "pg_stat_database_blks_read"
COMMITS = "pg_stat_database_xact_commit"
ROLLBACKS = "pg_stat_database_xact_rollback"
STATEMENT_PREFIX = "pg_stat_statements_"
STATEMENT_TIME = "pg_stat_statements_total_time"
STATEMENT_CALLS = "pg_stat_statements_calls"


def is_counter() -> Column:
    """Return whether ``metric`` is a counter, which only decreases when its process restarts."""
    metric = F.col("metric")
    return (metric.endswith("_total") | metric.startswith("pg_stat_")) & (
        metric != CONNECTIONS
    )


def is_gauge() -> Column:
    """Return whether ``metric`` is a gauge, which can increase or decrease."""
    metric = F.col("metric")
    return metric.endswith("_bytes") | (metric == CONNECTIONS)
