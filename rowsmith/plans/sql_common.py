"""Shared pieces of the reference SQL (DuckDB dialect) that the tests compare the
jobs against. Each job module states its own query; these are the parsing steps
they have in common, written as common table expressions over the raw tables."""

#: Surrounding white space: space, tab, line feed, carriage return, VT, FF.
WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
INT_RE = r"'^[ \t\n\r\x0b\x0c]*[+-]?[0-9]+[ \t\n\r\x0b\x0c]*$'"
TIME_RE = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$'"


def int_or_null(expr: str, type_name: str = "BIGINT") -> str:
    return f"(CASE WHEN regexp_matches({expr}, {INT_RE}) THEN TRY_CAST(trim({expr}, {WS}) AS {type_name}) END)"


def utc_time(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({expr}, {TIME_RE}) THEN "
        f"CAST(try_strptime({expr}, '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC' AS TIMESTAMP) END)"
    )


ORDERS_CTE = f"""
order_fields AS (
  SELECT line_no, line, string_split(trim(line, {WS}), '|') AS f FROM order_lines
),
order_typed AS (
  SELECT line_no, line, len(f) AS n_fields, f[2] AS name, f[4] AS order_date,
         {int_or_null('f[1]')} AS cust_key,
         CASE WHEN length(f[4]) > 6 THEN {int_or_null('left(f[4], length(f[4]) - 6)', 'INTEGER')} END AS year
  FROM order_fields
),
order_checked AS (
  SELECT *, CASE WHEN n_fields <> 4 THEN 'fields' WHEN cust_key IS NULL THEN 'key'
                 WHEN year IS NULL THEN 'year' END AS reason
  FROM order_typed
),
order_records AS (
  SELECT line_no, cust_key, name, order_date, year FROM order_checked WHERE reason IS NULL
)"""

ACCESS_CTE = f"""
access_tokens AS (
  SELECT line_no, list_filter(string_split(trim(line, {WS}), ' '), lambda t: t <> '') AS tokens
  FROM access_log
),
access_paths AS (
  SELECT line_no, tokens[1] AS client,
         len(list_filter(tokens, lambda t: t = '"GET' OR t = '"POST')) > 0 AS is_get_or_post,
         list_filter(tokens, lambda t: starts_with(t, '/'))[-1] AS path
  FROM access_tokens WHERE len(tokens) >= 2
),
access_parsed AS (
  SELECT line_no, client, is_get_or_post, path, string_split(path, '/')[-1] AS file_name
  FROM access_paths WHERE path IS NOT NULL
),
image_requests AS (
  SELECT line_no, client, file_name AS item FROM access_parsed
  WHERE is_get_or_post AND contains(file_name, '.jpg')
),
basket_pairs AS (SELECT DISTINCT client, item FROM image_requests)"""

REQUESTS_CTE = f"""
request_marks AS (
  SELECT line_no, line,
         CASE WHEN strpos(line, '"GET') > 0 THEN strpos(line, '"GET') + 5
              WHEN strpos(line, '"POST') > 0 THEN strpos(line, '"POST') + 6 END AS start_at,
         CASE WHEN strpos(reverse(line), 'PTTH') > 0
              THEN length(line) - strpos(reverse(line), 'PTTH') - 2 ELSE 0 END AS http_at
  FROM access_log
),
request_urls AS (
  SELECT line_no, string_split(trim(line, {WS}), ' ')[1] AS user_id,
         CASE WHEN http_at - 1 - start_at > 0 THEN substr(line, start_at, http_at - 1 - start_at)
              ELSE '' END AS url
  FROM request_marks WHERE http_at > 0 AND start_at IS NOT NULL
),
dictionary_entries AS (
  SELECT line_no, substr(s, strpos(s, ' ') + 1) AS url, {int_or_null("split_part(s, ' ', 1)")} AS url_id
  FROM (SELECT line_no, trim(line, {WS}) AS s FROM url_dictionary)
  WHERE strpos(s, ' ') > 0
),
dictionary AS (
  SELECT url, max(url_id) AS url_id FROM dictionary_entries WHERE url_id IS NOT NULL GROUP BY url
),
encoded AS (
  SELECT r.line_no, r.user_id, d.url_id FROM request_urls r JOIN dictionary d ON r.url = d.url
),
user_sets AS (
  SELECT user_id, list_sort(list(url_id)) AS url_ids, CAST(count(*) AS INTEGER) AS n_urls
  FROM (SELECT DISTINCT user_id, url_id FROM encoded) GROUP BY user_id HAVING count(*) >= 11
)"""

SUBMISSIONS_CTE = f"""
submission_fields AS (
  SELECT line_no, path, line, string_split(line, chr(9)) AS f FROM submission_log
),
submission_checked AS (
  SELECT line_no, path, line, f[1] AS submission_id, f[2] AS student_id, f[3] AS assignment_id,
         {utc_time('f[4]')} AS submit_time,
         COALESCE({int_or_null('f[5]', 'INTEGER')}, 0) AS grade,
         CASE WHEN len(f) < 5 THEN 'fields' WHEN {utc_time('f[4]')} IS NULL THEN 'time' END AS reason
  FROM submission_fields
),
attempts AS (
  SELECT line_no, submission_id, student_id, assignment_id, submit_time, grade
  FROM submission_checked WHERE reason IS NULL
)"""


def entity_cte(table: str, alias: str) -> str:
    """``alias(id, lines)``: a file table's stripped body split on line feeds."""
    return (
        f"{alias} AS (SELECT file_name AS id, string_split(trim(body, {WS}), chr(10)) AS lines "
        f"FROM {table})"
    )


COURSE_CTE = ",\n".join(
    [
        entity_cte("class_files", "class_lines"),
        entity_cte("exam_files", "exam_lines"),
        entity_cte("homework_files", "homework_lines"),
        entity_cte("assignment_files", "assignment_lines"),
        entity_cte("exercise_files", "exercise_lines"),
        """classes AS (
  SELECT id AS class_id, lines[1] AS name, lines[2] AS homework_id,
         string_split(lines[3], ' ') AS exam_ids, lines[4:] AS student_ids
  FROM class_lines WHERE len(lines) >= 3
)""",
        """roster AS (
  SELECT class_id, CAST(p - 1 AS INTEGER) AS roster_position, student_ids[p] AS student_id
  FROM (SELECT class_id, student_ids, unnest(range(1, len(student_ids) + 1)) AS p FROM classes)
)""",
        """exams AS (SELECT id AS exam_id, lines[1] AS exam_name, lines[2:] AS assignment_ids FROM exam_lines)""",
        """exam_items AS (
  SELECT exam_id, exam_name, CAST(p - 2 AS INTEGER) AS position, lines[p] AS assignment_id
  FROM (SELECT id AS exam_id, lines[1] AS exam_name, lines, unnest(range(2, len(lines) + 1)) AS p FROM exam_lines)
)""",
        """real_exam_items AS (
  SELECT * FROM exam_items WHERE NOT contains(exam_name, 'simualtion') AND NOT contains(exam_name, '模拟')
)""",
        """homework AS (
  SELECT id AS homework_id, lines AS assignment_ids, CAST(len(lines) AS INTEGER) AS n_assignments FROM homework_lines
)""",
        f"""assignments AS (
  SELECT id AS assignment_id, lines[1] AS exercise_id, {utc_time('lines[2]')} AS start_time,
         {utc_time('lines[3]')} AS hard_due, {utc_time('lines[4]')} AS soft_due
  FROM assignment_lines WHERE len(lines) >= 4
)""",
        """assignments_ok AS (
  SELECT * FROM assignments WHERE start_time IS NOT NULL AND hard_due IS NOT NULL AND soft_due IS NOT NULL
)""",
        """exercises AS (SELECT id AS exercise_id, lines[2] AS exercise_type FROM exercise_lines WHERE len(lines) >= 2)""",
        """catalog AS (
  SELECT a.assignment_id, a.exercise_id, e.exercise_type, a.start_time, a.hard_due, a.soft_due
  FROM assignments_ok a JOIN exercises e ON a.exercise_id = e.exercise_id
)""",
    ]
)

FEATURES_CTE = """
seq AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY student_id, assignment_id
                                    ORDER BY submit_time, submission_id, line_no) AS INTEGER) AS attempt_no,
         max(grade) OVER (PARTITION BY student_id, assignment_id) AS best_grade
  FROM attempts
),
seq2 AS (
  SELECT *, min(CASE WHEN grade >= 90 OR grade = best_grade THEN attempt_no END)
              OVER (PARTITION BY student_id, assignment_id) AS first_success
  FROM seq
),
features AS (
  SELECT student_id, assignment_id, max(best_grade) AS best_grade, CAST(max(first_success) AS INTEGER) AS n_attempts,
         max(CASE WHEN attempt_no = 1 THEN submit_time END) AS first_time,
         max(CASE WHEN attempt_no = first_success THEN submit_time END) AS success_time,
         max(CASE WHEN attempt_no = 1 THEN grade END) AS first_grade,
         avg(CASE WHEN attempt_no <= first_success THEN grade END) AS mean_grade,
         COALESCE(max(CASE WHEN attempt_no = 2 THEN grade END), max(CASE WHEN attempt_no = 1 THEN grade END)) AS second_grade,
         count(*) AS attempts
  FROM seq2 GROUP BY student_id, assignment_id
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
