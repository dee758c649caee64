"""DuckDB reference queries over the feeds. The tests compare them with the results of the school streaming jobs."""

ACCEPTED_CONNECTIONS = """
SELECT DISTINCT student_id, course_id, logged_at
FROM connection_logs JOIN students USING (student_id) JOIN courses USING (course_id)
WHERE logged_at IS NOT NULL
"""

DAILY_ACTIVITY = """
SELECT subject, logged_at::DATE AS day, count(*) AS connection_count
FROM connection_logs JOIN students USING (student_id) JOIN courses USING (course_id)
WHERE logged_at IS NOT NULL GROUP BY ALL
"""
