"""Reference DuckDB SQL queries over the feeds. The tests compare their results with the metrics jobs' output."""

_IS_COUNTER = """
(ends_with(metric, '_total') OR starts_with(metric, 'pg_stat_')) AND metric <> 'pg_stat_database_numbackends'
"""
_IS_GAUGE = "ends_with(metric, '_bytes') OR metric = 'pg_stat_database_numbackends'"
_IS_IDLE = "metric = 'node_cpu_seconds_total' AND labels['mode'] = 'idle'"
_LABEL_ENTRIES = (
    "list_sort(list_filter(map_entries(labels), lambda entry: entry.value IS NOT NULL))"
)


def _points(condition: str) -> str:
    return f"""
    SELECT metric, entries::VARCHAR AS label_set, ts, max(value) AS value,
        coalesce(array_to_string(list_transform(entries, lambda e: e.key || '=' || e.value), ','), '') AS series,
        coalesce(labels['instance'], '') AS instance, coalesce(labels['datname'], '') AS datname,
        coalesce(labels['query_text'], '') AS query_text, coalesce(labels['mode'], '') AS mode
    FROM (SELECT *, {_LABEL_ENTRIES} AS entries FROM metric_samples WHERE isfinite(value) AND ({condition}))
    GROUP BY ALL
    """


def _range_points_sql(condition: str, range_s: int, step_s: int) -> str:
    """Build a query that emits each point once per step whose range window contains it."""
    return f"""
    SELECT *, to_timestamp(step) AS eval_ts, epoch_us(ts) - (step - {range_s}) * 1000000 AS micros
    FROM (
        SELECT *, unnest(range(
            epoch_us(ts) // {step_s}000000 * {step_s} - {step_s}, epoch_us(ts) // 1000000 + {range_s} + 1, {step_s}
        )) AS step
        FROM ({_points(condition)})
    ) WHERE micros > 0 AND micros <= {range_s}000000
    """


def _instant_values_sql(condition: str, step_s: int = 15) -> str:
    return f"""
    SELECT metric, label_set, series, eval_ts, max(ts) AS sample_ts, arg_max(value, ts) AS value
    FROM ({_range_points_sql(condition, 300, step_s)}) GROUP BY ALL
    """


def _rates_sql(condition: str, range_s: int, step_s: int = 15) -> str:
    return f"""
    SELECT metric, label_set, series, instance, datname, query_text, mode, eval_ts, {range_s} AS range_s,
        increase * (span + IF(increase > 0 AND opening >= 0, least(head, span * opening / increase), head) + tail)
            / span / {range_s} AS rate
    FROM (
        SELECT *,
            IF(10 * gaps * to_start >= 11 * span, span / gaps / 2, to_start) AS head,
            IF(10 * gaps * to_end >= 11 * span, span / gaps / 2, to_end) AS tail
        FROM (
            SELECT metric, label_set, series, instance, datname, query_text, mode, eval_ts, count(*) - 1 AS gaps,
                min(micros) AS to_start, {range_s}000000 - max(micros) AS to_end,
                max(micros) - min(micros) AS span, arg_min(value, ts) AS opening,
                arg_max(value, ts) - arg_min(value, ts) + sum(IF(value < earlier, earlier, 0)) AS increase
            FROM (
                SELECT *, lag(value) OVER (PARTITION BY metric, label_set, step ORDER BY ts) AS earlier
                FROM ({_range_points_sql(condition, range_s, step_s)})
            ) GROUP BY ALL
        ) WHERE gaps > 0
    )
    """


def _join_sql(left: str, right: str, keys: str) -> str:
    return f"({left}) AS a JOIN ({right}) AS b USING ({keys})"


def _rate_sums_sql(metric: str, range_s: int, keys: str) -> str:
    return f"SELECT {keys}, sum(rate) AS rate FROM ({_rates_sql(f'metric = {metric!r}', range_s)}) GROUP BY ALL"


def _joined_rates_sql(left: str, right: str, range_s: int, keys: str) -> str:
    return _join_sql(
        _rate_sums_sql(left, range_s, keys), _rate_sums_sql(right, range_s, keys), keys
    )


SERIES_SELECT = f"SELECT metric, series, ts, value FROM ({_points(_IS_IDLE)})"

CPU_BUSY_PERCENT = f"""
SELECT instance, eval_ts, (1 - avg(rate)) * 100 AS busy_percent FROM ({_rates_sql(_IS_IDLE, 60)}) GROUP BY ALL
"""

MEMORY_USED_PERCENT = (
    "SELECT series, eval_ts, (a.value - b.value) / a.value * 100 AS used_percent FROM "
    + _join_sql(
        _instant_values_sql("metric = 'node_memory_MemTotal_bytes'"),
        _instant_values_sql("metric = 'node_memory_MemAvailable_bytes'"),
        "label_set, series, eval_ts",
    )
)

ACTIVE_CONNECTIONS = f"""
SELECT eval_ts, sum(value) AS connections
FROM ({_instant_values_sql("metric = 'pg_stat_database_numbackends'")}) GROUP BY ALL
"""

CACHE_HIT_RATIO = (
    "SELECT eval_ts, a.rate / (a.rate + b.rate) AS hit_ratio FROM "
    + _joined_rates_sql(
        "pg_stat_database_blks_hit", "pg_stat_database_blks_read", 300, "eval_ts"
    )
)

CACHE_HIT_RATIO_BY_DATABASE = f"""
SELECT instance, datname, eval_ts, a.rate / (a.rate + b.rate) AS hit_ratio
FROM {_joined_rates_sql("pg_stat_database_blks_hit", "pg_stat_database_blks_read", 300, "instance, datname, eval_ts")}
"""

TRANSACTIONS_PER_SECOND = f"""
SELECT eval_ts, sum(a.rate + b.rate) AS per_second
FROM {_joined_rates_sql("pg_stat_database_xact_commit", "pg_stat_database_xact_rollback", 60, "label_set, eval_ts")}
GROUP BY ALL
"""

MEAN_QUERY_MS = "SELECT eval_ts, a.rate / b.rate AS mean_ms FROM " + _joined_rates_sql(
    "pg_stat_statements_total_time", "pg_stat_statements_calls", 300, "eval_ts"
)

DISK_BYTES_PER_SECOND = (
    "SELECT series, eval_ts, a.rate + b.rate AS bytes_per_second FROM "
    + _joined_rates_sql(
        "node_disk_read_bytes_total",
        "node_disk_written_bytes_total",
        60,
        "label_set, series, eval_ts",
    )
)

TOP_STATEMENTS = f"""
SELECT eval_ts, query_text, rate AS ms_per_second,
    row_number() OVER (PARTITION BY eval_ts ORDER BY rate DESC, query_text)::INTEGER AS rank_no
FROM ({_rate_sums_sql("pg_stat_statements_total_time", 300, "eval_ts, query_text")}) QUALIFY rank_no <= 10
"""

DASHBOARD = f"""
SELECT 'cpu_busy_percent' AS panel, instance AS series, eval_ts, busy_percent AS value FROM ({CPU_BUSY_PERCENT})
UNION ALL SELECT 'memory_used_percent', * FROM ({MEMORY_USED_PERCENT})
UNION ALL SELECT 'active_connections', '', * FROM ({ACTIVE_CONNECTIONS})
UNION ALL SELECT 'cache_hit_ratio', '', * FROM ({CACHE_HIT_RATIO})
UNION ALL SELECT 'transactions_per_second', '', * FROM ({TRANSACTIONS_PER_SECOND})
UNION ALL SELECT 'mean_query_ms', '', * FROM ({MEAN_QUERY_MS})
UNION ALL SELECT 'disk_bytes_per_second', * FROM ({DISK_BYTES_PER_SECOND})
UNION ALL SELECT 'top_statements', query_text, eval_ts, ms_per_second FROM ({TOP_STATEMENTS})
"""

COUNTER_RATE = f"""
SELECT metric, series, range_s, eval_ts, rate
FROM ({_rates_sql(_IS_COUNTER, 60, 60)} UNION ALL {_rates_sql(_IS_COUNTER, 300, 60)})
"""

RATE_BY_LABEL = f"""
SELECT mode AS label_value, eval_ts, count(*) AS series_count, sum(rate) AS rate_sum, avg(rate) AS rate_mean
FROM ({_rates_sql("metric = 'node_cpu_seconds_total'", 60)}) GROUP BY ALL
"""

COUNTER_RATE_BY_INSTANCE = f"""
SELECT metric, instance, range_s, eval_ts, sum(rate) AS rate_sum
FROM ({_rates_sql(_IS_COUNTER, 60)} UNION ALL {_rates_sql(_IS_COUNTER, 300)}) GROUP BY ALL
"""

MINUTE_RATES = f"SELECT metric, series, eval_ts, rate AS value FROM ({_rates_sql(_IS_COUNTER, 60, 60)})"

MINUTE_GAUGE_VALUES = (
    f"SELECT metric, series, eval_ts, value FROM ({_instant_values_sql(_IS_GAUGE, 60)})"
)

SERIES_INSTANT_VALUES = f"SELECT metric, series, eval_ts, sample_ts, value FROM ({_instant_values_sql('true', 60)})"

LATEST_GAUGES = f"""
SELECT metric, series, ts, value, epoch_us(max(ts) OVER ()) - epoch_us(ts) < 300000000 AS is_current
FROM ({_points(_IS_GAUGE)}) QUALIFY ts = max(ts) OVER (PARTITION BY metric, label_set)
"""

SERIES_UNMATCHED = f"""
WITH pairs(one, other) AS (
    VALUES ('node_memory_MemTotal_bytes', 'node_memory_MemAvailable_bytes'),
        ('pg_stat_database_xact_commit', 'pg_stat_database_xact_rollback'),
        ('node_disk_read_bytes_total', 'node_disk_written_bytes_total')
), partners(metric, partner) AS (
    SELECT one, other FROM pairs UNION ALL SELECT other, one FROM pairs
), present AS ({_instant_values_sql("metric IN (SELECT metric FROM partners)")})
SELECT a.metric, a.series, count(*) AS unmatched_steps, min(a.eval_ts) AS first_ts, max(a.eval_ts) AS last_ts
FROM present a JOIN partners USING (metric)
ANTI JOIN present b ON b.metric = partner AND b.label_set = a.label_set AND b.eval_ts = a.eval_ts
GROUP BY a.metric, a.label_set, a.series
"""

COUNTER_RESETS = f"""
SELECT metric, series, ts, value, lag(ts) OVER history AS previous_ts, lag(value) OVER history AS previous_value
FROM ({_points(_IS_COUNTER)})
WINDOW history AS (PARTITION BY metric, label_set ORDER BY ts) QUALIFY value < previous_value
"""

SAMPLE_STORE_MERGE = f"""
WITH received AS (
    SELECT make_timestamp(epoch_us(ts))::DATE AS day, metric, count(*) AS received FROM metric_samples GROUP BY ALL
)
SELECT day, r.metric, received, count(ts) AS stored, count(DISTINCT label_set) AS series_count,
    min(ts) AS first_ts, max(ts) AS last_ts, sum(value) AS value_sum
FROM received r LEFT JOIN ({_points("true")}) p ON p.metric = r.metric AND make_timestamp(epoch_us(ts))::DATE = day
GROUP BY ALL
"""

SAMPLES_DOWNSAMPLE = f"""
SELECT metric, series, eval_ts AS bucket_end, count(*) AS sample_count, min(value) AS min_value,
    max(value) AS max_value, avg(value) AS mean_value, arg_max(value, ts) AS last_value
FROM ({_range_points_sql("true", 300, 300)}) GROUP BY metric, label_set, series, eval_ts
"""

SAMPLE_STORE_RETENTION = f"""
SELECT 'summary' AS tier, * RENAME (bucket_end AS ts) FROM ({SAMPLES_DOWNSAMPLE})
WHERE bucket_end <= TIMESTAMPTZ '2025-12-01 00:02:00+00'
UNION ALL
SELECT 'raw', metric, series, ts, 1, value, value, value, value FROM ({_points("true")})
WHERE ts > TIMESTAMPTZ '2025-12-01 00:00:00+00'
"""

CPU_ALERT_EPISODES = f"""
WITH marked AS (
    SELECT *, epoch(eval_ts) - epoch(lag(eval_ts) OVER history) IS DISTINCT FROM 15 AS opens
    FROM ({CPU_BUSY_PERCENT}) WHERE busy_percent > 80 WINDOW history AS (PARTITION BY instance ORDER BY eval_ts)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY instance ORDER BY eval_ts) AS episode FROM marked
)
SELECT instance, min(eval_ts) AS started_at, max(eval_ts) AS ended_at, count(*) AS step_count,
    max(busy_percent) AS peak_percent
FROM numbered GROUP BY instance, episode HAVING epoch(ended_at) - epoch(started_at) >= 120
"""

MEMORY_TREND_FORECAST = f"""
SELECT series, count(*) AS sample_count, regr_slope(value, age) AS bytes_per_second,
    regr_intercept(value, age) + 3600 * regr_slope(value, age) AS forecast_bytes
FROM (
    SELECT *, (epoch_us(ts) - epoch_us(max(ts) OVER (PARTITION BY label_set))) / 1e6 AS age
    FROM ({_points("metric = 'node_memory_MemAvailable_bytes'")})
) GROUP BY label_set, series HAVING count(*) >= 2
"""

TARGET_AVAILABILITY = """
WITH attempts AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY job, instance ORDER BY ts) AS successes
    FROM (SELECT DISTINCT job, instance, ts, body IS NULL AS failed FROM scrapes)
), longest AS (
    SELECT job, instance, count(*) AS failures, min(ts) AS outage_start
    FROM attempts WHERE failed GROUP BY job, instance, successes
    QUALIFY row_number() OVER (PARTITION BY job, instance ORDER BY failures DESC, outage_start) = 1
)
SELECT job, instance, count(*) AS scrape_count, count(*) FILTER (failed) AS failed_count,
    count(*) FILTER (NOT failed) / count(*) AS availability, coalesce(failures, 0) AS longest_outage, outage_start
FROM attempts LEFT JOIN longest USING (job, instance) GROUP BY ALL
"""

STATEMENT_STATS_TO_SAMPLES = """
SELECT 'pg_stat_statements_' || name AS metric, instance, queryid::VARCHAR AS queryid, dbid::VARCHAR AS dbid,
    query_text, ts, max(reading) AS value
FROM (
    SELECT *, unnest(['calls', 'total_time', 'rows', 'shared_blks_hit', 'shared_blks_read', 'query']) AS name,
        unnest([calls, total_time, row_count, shared_blks_hit, shared_blks_read, 1]) AS reading
    FROM statement_stats
) WHERE isfinite(reading) GROUP BY ALL
"""

_SNAPSHOTS = """
SELECT *, lag(counters) OVER (PARTITION BY instance, dbid, queryid, query_text ORDER BY ts) AS earlier
FROM (
    SELECT instance, dbid, queryid, query_text, ts,
        [max(calls), max(total_time), max(row_count), max(shared_blks_hit), max(shared_blks_read)] AS counters
    FROM statement_stats
    WHERE isfinite(total_time + calls + row_count + shared_blks_hit + shared_blks_read)
    GROUP BY instance, dbid, queryid, query_text, ts
)
"""

STATEMENT_WORKLOAD_REPORT = f"""
SELECT query_text, sum(gain[1])::BIGINT AS calls, sum(gain[2]) AS total_time, sum(gain[3])::BIGINT AS row_count,
    sum(gain[2]) / nullif(sum(gain[1]), 0) AS mean_ms,
    sum(gain[4]) / nullif(sum(gain[4]) + sum(gain[5]), 0) AS hit_ratio
FROM (
    SELECT query_text,
        list_transform(counters, lambda c, i: coalesce(IF(c < earlier[i], c, c - earlier[i]), 0)) AS gain
    FROM ({_SNAPSHOTS})
) GROUP BY query_text
"""

# Training data for ``statement_cost_model``: deltas of calls, time, rows, hits and reads.
STATEMENT_OBSERVATIONS = f"""
SELECT instance, list_transform(counters, lambda c, i: c - earlier[i]) AS changes
FROM ({_SNAPSHOTS}) WHERE changes[1] > 0 AND list_min(changes) >= 0
"""

# The exact counts that ``approx_label_cardinality`` estimates.
LABEL_CARDINALITY = f"""
SELECT metric, entry.key AS label_name, count(*) AS sample_count, count(DISTINCT entry.value) AS value_count,
    count(DISTINCT entries) AS series_count
FROM (SELECT *, unnest(entries) AS entry FROM (SELECT metric, {_LABEL_ENTRIES} AS entries FROM metric_samples))
GROUP BY ALL
"""
