"""Reference DuckDB queries over the feeds, used by the tests to verify the output of the position table jobs.

Jobs that parse JSON have no reference SQL because DuckDB accepts malformed JSON. Their tests use a strict
row-by-row parser instead.
"""

POSITION_ROWS = "SELECT * FROM position_rows"

NORTHERN_POSITIONS = "SELECT id, latitude, longitude, ts FROM position_rows WHERE isnan(latitude) OR latitude > 0"

POSITION_COVERAGE_GAPS = """
WITH gaps AS (
    SELECT ts::DATE AS day, ts AS gap_start, lead(ts) OVER (ORDER BY ts) AS gap_end
    FROM (SELECT DISTINCT ts FROM position_rows WHERE ts IS NOT NULL) QUALIFY gap_end IS NOT NULL
)
SELECT day, count(*) OVER (PARTITION BY day) AS gap_count, gap_start, gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM gaps QUALIFY row_number() OVER (PARTITION BY day ORDER BY gap_seconds DESC, gap_start) = 1
"""

POSITION_GROUND_TRACK = """
WITH readings AS (
    SELECT DISTINCT ON (ts) id, ts, latitude, longitude FROM position_rows
    WHERE ts IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    ORDER BY ts, id
), legs AS (
    SELECT *, lag(readings) OVER (ORDER BY ts) AS origin FROM readings QUALIFY origin IS NOT NULL
)
SELECT id, ts, origin.id AS previous_id, (epoch_us(ts) - epoch_us(origin.ts)) / 1e6 AS seconds,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(latitude - origin.latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(origin.latitude))
        * pow(sin(radians(longitude - origin.longitude) / 2), 2)))) AS distance_km,
    distance_km / seconds AS km_per_second,
    count(*) FILTER (origin.latitude < 0 AND latitude >= 0) OVER (ORDER BY ts) AS orbit_no
FROM legs
"""
