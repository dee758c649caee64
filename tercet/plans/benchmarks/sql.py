"""DuckDB reference queries over the feeds, used by the tests to verify the timing and table jobs."""

_RUNS = """
SELECT DISTINCT session_id, test_name, store, run_no, IF(isfinite(elapsed_ms), elapsed_ms, NULL) AS ms
FROM bench_runs
"""

TABLE_SCAN = "SELECT latitude, longitude, ts FROM position_rows"

POSITIONS_ABOVE = f"{TABLE_SCAN} WHERE isnan(latitude) OR latitude > 0"

POSITION_COUNT_AND_MEAN = (
    "SELECT count(*) AS row_count, avg(latitude) AS mean_value FROM position_rows"
)

RUN_MEANS = f"""
SELECT test_name, store, count(ms) AS run_count, coalesce(avg(ms), 0) AS mean_ms FROM ({_RUNS}) GROUP BY ALL
"""

BENCHMARK_SUMMARY = f"""
SELECT *, IF(relational_ms > 0, document_ms / relational_ms, 0) AS ratio, printf('%.2fx', ratio) AS ratio_text,
    IF(relational_ms < document_ms, 'relational', 'document') AS winner
FROM (
    SELECT session_id, test_name, coalesce(avg(ms ORDER BY ms) FILTER (store = 'document'), 0) AS document_ms,
        coalesce(avg(ms ORDER BY ms) FILTER (store = 'relational'), 0) AS relational_ms
    FROM ({_RUNS}) GROUP BY ALL
)
"""

BENCHMARK_INDEX_EFFECT = f"""
SELECT store, count(*) AS session_count, avg(plain) AS no_index_ms, avg(indexed) AS with_index_ms,
    median(plain / indexed) AS median_speedup
FROM (
    SELECT session_id, store, avg(ms) FILTER (test_name = 'filter_no_index') AS plain,
        avg(ms) FILTER (test_name = 'filter_with_index') AS indexed
    FROM ({_RUNS}) GROUP BY ALL
) WHERE plain > 0 AND indexed > 0 GROUP BY store
"""

# The candidate values for the estimates returned by ``approx_latency_percentiles``.
SORTED_TIMES = f"""
SELECT test_name, store, list(ms ORDER BY ms) AS times FROM ({_RUNS}) WHERE ms IS NOT NULL GROUP BY ALL
"""
