"""Reference DuckDB queries over the feeds, used by the tests to verify the output of the school jobs."""

_CONNECTIONS = """
SELECT s.*, l.student_id AS log_student_id, l.course_id AS log_course_id, l.logged_at, c.*
FROM students s
JOIN connection_logs l ON l.student_id = s.student_id
JOIN courses c ON c.course_id = l.course_id
"""

_DISTINCT_LOGS = """
SELECT DISTINCT * FROM connection_logs
WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND logged_at IS NOT NULL
"""

_ENROLMENT_EVENTS = """
SELECT student_id, enrolled_at, bool_or(status) AS status FROM enrolments
WHERE student_id IS NOT NULL AND enrolled_at IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
"""

CONNECTIONS_BY_SUBJECT_NAME = f"{_CONNECTIONS} WHERE c.subject = 'Deep Learning 1'"

CONNECTIONS_BY_COURSE_ID = f"{_CONNECTIONS} WHERE c.course_id = 43"

VALID_ENROLMENTS = "SELECT * FROM enrolments SEMI JOIN students USING (student_id)"

ENROLMENTS_BY_SUBJECT = f"""
SELECT subject, count(*) * (SELECT count(*) FROM ({VALID_ENROLMENTS})) AS enrolment_count
FROM courses GROUP BY subject ORDER BY enrolment_count DESC
"""

COURSE_ATTENDANCE = """
SELECT c.*, l.student_id AS log_student_id, l.logged_at, s.*
FROM courses c
LEFT JOIN connection_logs l ON l.course_id = c.course_id
LEFT JOIN students s ON s.student_id = l.student_id
"""

ACTIVITY_BY_SUBJECT = f"""
SELECT subject, count(student_id) AS connection_count
FROM ({COURSE_ATTENDANCE}) GROUP BY subject ORDER BY connection_count DESC
"""

ENROLMENTS_AT_INSTANT = (
    "SELECT * FROM enrolments WHERE enrolled_at = TIMESTAMP '2025-08-26 00:00:00'"
)

STUDENTS_BY_LAST_NAME = "SELECT * FROM students WHERE last_name = 'Martin'"

SCHOOL_REPORT_SUITE = f"""
SELECT 'connections_by_subject_name' AS report, count(*) AS row_count, NULL::BIGINT AS total
FROM ({CONNECTIONS_BY_SUBJECT_NAME})
UNION ALL SELECT 'connections_by_course_id', count(*), NULL FROM ({CONNECTIONS_BY_COURSE_ID})
UNION ALL SELECT 'enrolments_at_instant', count(*), NULL FROM ({ENROLMENTS_AT_INSTANT})
UNION ALL SELECT 'students_by_last_name', count(*), NULL FROM ({STUDENTS_BY_LAST_NAME})
UNION ALL SELECT 'enrolments_by_subject', count(*), coalesce(sum(enrolment_count), 0)::BIGINT
FROM ({ENROLMENTS_BY_SUBJECT})
UNION ALL SELECT 'activity_by_subject', count(*), coalesce(sum(connection_count), 0)::BIGINT
FROM ({ACTIVITY_BY_SUBJECT})
"""

SCHOOL_CONSTRAINED_LOAD = """
WITH s AS (
    SELECT student_id, IF(length(first_name) > 25 OR length(last_name) > 25, 'too_long', 'loaded') AS outcome
    FROM students
), c AS (
    SELECT course_id, IF(length(subject) > 25, 'too_long', 'loaded') AS outcome FROM courses
), outcomes AS (
    SELECT 'students' AS table_name, outcome FROM s
    UNION ALL SELECT 'courses', outcome FROM c
    UNION ALL SELECT 'enrolments', CASE
        WHEN enrolled_at IS NULL OR student_id IS NULL OR status IS NULL THEN 'missing_value'
        WHEN student_id NOT IN (SELECT student_id FROM s WHERE outcome = 'loaded') THEN 'unknown_student'
        WHEN row_number() OVER (PARTITION BY enrolled_at, student_id, status IS NULL) > 1 THEN 'duplicate_key'
        ELSE 'loaded' END
    FROM enrolments
    UNION ALL SELECT 'connection_logs', CASE
        WHEN student_id IS NULL OR course_id IS NULL OR logged_at IS NULL THEN 'missing_value'
        WHEN student_id NOT IN (SELECT student_id FROM s WHERE outcome = 'loaded') THEN 'unknown_student'
        WHEN course_id NOT IN (SELECT course_id FROM c WHERE outcome = 'loaded') THEN 'unknown_course'
        WHEN row_number() OVER (PARTITION BY student_id, course_id, logged_at) > 1 THEN 'duplicate_key'
        ELSE 'loaded' END
    FROM connection_logs
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
"""

CHECK_PRIMARY_KEYS = """
WITH keys AS (
    SELECT 'enrolments' AS table_name, student_id, NULL::BIGINT AS course_id, enrolled_at AS event_at,
        NULL::VARCHAR AS doc_id, student_id IS NULL OR enrolled_at IS NULL AS has_null
    FROM enrolments
    UNION ALL SELECT 'connection_logs', student_id, course_id, logged_at, NULL,
        student_id IS NULL OR course_id IS NULL OR logged_at IS NULL
    FROM connection_logs
    UNION ALL SELECT 'position_docs', NULL, NULL, NULL, doc_id, doc_id IS NULL FROM position_docs
)
SELECT table_name, student_id, course_id, event_at, doc_id,
    IF(has_null, 'null_key', 'duplicate_key') AS problem, count(*) AS row_count
FROM keys GROUP BY table_name, student_id, course_id, event_at, doc_id, has_null
HAVING has_null OR count(*) > 1
"""

CHECK_FOREIGN_KEYS = """
SELECT 'enrolments' AS table_name, 'student_id' AS column_name, student_id, NULL::BIGINT AS course_id,
    enrolled_at AS event_at
FROM enrolments ANTI JOIN students USING (student_id) WHERE student_id IS NOT NULL
UNION ALL SELECT 'connection_logs', 'student_id', student_id, course_id, logged_at
FROM connection_logs ANTI JOIN students USING (student_id) WHERE student_id IS NOT NULL
UNION ALL SELECT 'connection_logs', 'course_id', student_id, course_id, logged_at
FROM connection_logs ANTI JOIN courses USING (course_id) WHERE course_id IS NOT NULL
"""

CHECK_COLUMNS = """
WITH texts AS (
    SELECT 'students' AS table_name, unnest(['first_name', 'last_name']) AS column_name, student_id,
        NULL::BIGINT AS course_id, unnest([first_name, last_name]) AS text
    FROM students
    UNION ALL SELECT 'courses', 'subject', NULL, course_id, subject FROM courses
), required AS (
    SELECT 'enrolments' AS table_name, unnest(['enrolled_at', 'student_id', 'status']) AS column_name,
        student_id, NULL::BIGINT AS course_id, enrolled_at AS event_at,
        unnest([enrolled_at IS NULL, student_id IS NULL, status IS NULL]) AS missing
    FROM enrolments
    UNION ALL SELECT 'connection_logs', unnest(['student_id', 'course_id', 'logged_at']),
        student_id, course_id, logged_at, unnest([student_id IS NULL, course_id IS NULL, logged_at IS NULL])
    FROM connection_logs
)
SELECT table_name, column_name, 'missing_value' AS problem, student_id, course_id, event_at,
    NULL::INTEGER AS text_length
FROM required WHERE missing
UNION ALL SELECT table_name, column_name, 'too_long', student_id, course_id, NULL, length(text)::INTEGER
FROM texts WHERE length(text) > 25
"""

STUDENT_INTAKE = """
SELECT (SELECT coalesce(max(student_id), 0) FROM students)
        + row_number() OVER (ORDER BY submitted_at NULLS LAST, last_name NULLS LAST, first_name NULLS LAST)
        AS student_id,
    first_name, last_name, submitted_at
FROM new_students WHERE coalesce(length(first_name), 0) <= 25 AND coalesce(length(last_name), 0) <= 25
"""

ENROLMENT_STATUS_UPSERT = f"""
SELECT student_id, arg_max(status, enrolled_at) AS status, max(enrolled_at) AS status_at,
    min(enrolled_at) AS first_enrolled_at
FROM ({_ENROLMENT_EVENTS}) SEMI JOIN students USING (student_id) GROUP BY student_id
"""

DISTINCT_STUDENTS_BY_SUBJECT = f"""
SELECT subject, count(DISTINCT student_id) AS student_count,
    count(DISTINCT student_id) FILTER (status) AS enrolled_count
FROM ({COURSE_ATTENDANCE}) LEFT JOIN ({ENROLMENT_STATUS_UPSERT}) USING (student_id) GROUP BY subject
"""

CONNECTIONS_BY_ENROLMENT_STATUS = f"""
SELECT course_id, count(*) FILTER (status) AS active_count, count(*) FILTER (NOT status) AS inactive_count,
    count(*) FILTER (status IS NULL) AS unenrolled_count
FROM (
    SELECT l.*, arg_max(status, enrolled_at) AS status
    FROM ({_DISTINCT_LOGS}) l LEFT JOIN ({_ENROLMENT_EVENTS}) e ON e.student_id = l.student_id AND enrolled_at <= logged_at
    GROUP BY ALL
) GROUP BY course_id
"""

CONNECTION_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(logged_at > lag(logged_at) OVER history + INTERVAL 30 MINUTE, true) AS opens
    FROM ({_DISTINCT_LOGS}) WINDOW history AS (PARTITION BY student_id ORDER BY logged_at)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY student_id ORDER BY logged_at) AS session_no FROM marked
)
SELECT student_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS connection_count,
    count(DISTINCT course_id) AS course_count
FROM numbered GROUP BY student_id, session_no
"""

TOP_STUDENTS_PER_COURSE = f"""
SELECT course_id, subject,
    row_number() OVER (PARTITION BY course_id ORDER BY connection_count DESC, student_id)::INTEGER AS rank_no,
    student_id, first_name, last_name, connection_count
FROM (SELECT course_id, student_id, count(*) AS connection_count FROM ({_DISTINCT_LOGS}) GROUP BY ALL)
JOIN students USING (student_id) JOIN courses USING (course_id)
QUALIFY rank_no <= 3
"""

INACTIVE_ENROLLED_STUDENTS = f"""
WITH latest AS (
    SELECT student_id, max(enrolled_at) AS enrolled_at, arg_max(status, enrolled_at) AS status
    FROM ({_ENROLMENT_EVENTS}) WHERE enrolled_at < TIMESTAMP '2026-01-01' GROUP BY student_id
), seen AS (
    SELECT student_id, max(logged_at) AS last_seen_at
    FROM connection_logs WHERE logged_at < TIMESTAMP '2026-01-01' GROUP BY student_id
)
SELECT student_id, last_name, enrolled_at, last_seen_at
FROM students JOIN latest USING (student_id) LEFT JOIN seen USING (student_id)
WHERE status AND (last_seen_at IS NULL OR last_seen_at < TIMESTAMP '2025-12-02')
"""

COHORT_RETENTION = """
WITH members AS (
    SELECT student_id, date_trunc('month', min(enrolled_at))::DATE AS cohort_month
    FROM enrolments SEMI JOIN students USING (student_id)
    WHERE status AND enrolled_at IS NOT NULL GROUP BY student_id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members
)
SELECT cohort_month, date_diff('month', cohort_month, logged_at::DATE)::INTEGER AS months_since, cohort_size,
    count(DISTINCT student_id) AS active_students, count(DISTINCT student_id) / cohort_size AS retention
FROM sized JOIN connection_logs USING (student_id) WHERE logged_at >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
"""

# The exact distinct counts that ``approx_active_students`` estimates.
ACTIVE_STUDENTS = """
SELECT subject, period, count(*) AS row_count, count(DISTINCT student_id) AS student_count
FROM (
    SELECT subject, student_id, unnest([strftime(logged_at, '%Y-%m'), 'all']) AS period
    FROM connection_logs JOIN courses USING (course_id) WHERE student_id IS NOT NULL AND logged_at IS NOT NULL
) GROUP BY ALL
"""

# Weighted edges of the course transition graph ranked by ``course_flow_rank``.
COURSE_MOVES = f"""
SELECT source, target, count(*) AS weight
FROM (
    SELECT lag(course_id) OVER (PARTITION BY student_id ORDER BY logged_at, course_id) AS source,
        course_id AS target
    FROM ({_DISTINCT_LOGS}) JOIN students USING (student_id) JOIN courses USING (course_id)
) WHERE source <> target GROUP BY ALL
"""
