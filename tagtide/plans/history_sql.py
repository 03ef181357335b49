"""DuckDB reference queries for the history jobs, run against the input tables."""

from tagtide.plans.ingestion_sql import utc_day

UNION_POST_SNAPSHOTS = f"""
SELECT 'question' AS item_type, question_id AS post_id, question_id, queried_tag, snapshot_date,
       creation_date, title, view_count, NULL::BIGINT AS owner_user_id,
       NULL::VARCHAR AS owner_display_name
FROM questions
UNION ALL
SELECT 'answer', post_id, question_id, queried_tag, snapshot_date, {utc_day("creation_date")},
       NULL, NULL, owner_user_id, owner_display_name
FROM answers
"""

UPSERT_CURRENT_QUESTIONS = """
WITH spans AS (
    SELECT question_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
    FROM questions GROUP BY ALL
)
SELECT question_id, title, view_count,
       list_sort(list_distinct(list(queried_tag) OVER (PARTITION BY question_id))) AS tags,
       first_seen, last_seen, last_seen = (SELECT max(snapshot_date) FROM questions) AS is_live
FROM questions JOIN spans USING (question_id) WHERE snapshot_date = last_seen
QUALIFY row_number() OVER (
    PARTITION BY question_id ORDER BY view_count DESC NULLS LAST, title NULLS LAST) = 1
"""

REPAIR_DOUBLED_SNAPSHOTS = """
SELECT snapshot_date, queried_tag, question_id, title, view_count, creation_date, last_edit_date,
       last_activity_date, count(*) OVER same AS copies
FROM questions
WINDOW same AS (PARTITION BY snapshot_date, queried_tag, question_id)
QUALIFY row_number() OVER (
    same ORDER BY view_count DESC NULLS LAST, last_activity_date DESC NULLS LAST,
                  last_edit_date DESC NULLS LAST, creation_date DESC NULLS LAST,
                  title NULLS LAST) = 1
"""

SNAPSHOT_AUDIT = """
WITH days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
           AS snapshot_date
    FROM (SELECT snapshot_date FROM questions UNION SELECT snapshot_date FROM answers)
), asked AS (
    SELECT queried_tag AS tag, snapshot_date, count(*) AS n,
           count(*) - count(DISTINCT question_id) AS repeats, count(*) - count(view_count) AS blank
    FROM questions GROUP BY ALL
), answered AS (
    SELECT queried_tag AS tag, snapshot_date, count(*) AS n,
           count(*) - count(DISTINCT post_id) AS repeats
    FROM answers GROUP BY ALL
), calendar AS (SELECT DISTINCT tag, snapshot_date FROM watchlist, days)
SELECT c.tag, c.snapshot_date, coalesce(q.n, 0) AS question_rows,
       coalesce(q.repeats, 0) AS question_repeats, coalesce(q.blank, 0) AS null_views,
       coalesce(a.n, 0) AS answer_rows, coalesce(a.repeats, 0) AS answer_repeats,
       q.n IS NULL
       AND EXISTS (FROM asked e WHERE e.tag = c.tag AND e.snapshot_date < c.snapshot_date)
       AND EXISTS (FROM asked l WHERE l.tag = c.tag AND l.snapshot_date > c.snapshot_date) AS is_gap
FROM calendar c LEFT JOIN asked q USING (tag, snapshot_date)
LEFT JOIN answered a USING (tag, snapshot_date)
"""

QUESTION_CHANGES = """
WITH daily AS (
    SELECT queried_tag, snapshot_date AS day, question_id, min(title) AS title
    FROM questions GROUP BY ALL
), steps AS (
    SELECT queried_tag, day AS snapshot_date,
           lag(day) OVER (PARTITION BY queried_tag ORDER BY day) AS prev_date
    FROM (SELECT DISTINCT queried_tag, day FROM daily) QUALIFY prev_date IS NOT NULL
), earlier AS (SELECT * FROM steps JOIN daily USING (queried_tag) WHERE day = prev_date),
later AS (SELECT * FROM steps JOIN daily USING (queried_tag) WHERE day = snapshot_date)
SELECT queried_tag, snapshot_date, question_id, prev_date,
       CASE WHEN a.day IS NULL THEN 'added' WHEN b.day IS NULL THEN 'removed'
            ELSE 'retitled' END AS change,
       a.title AS old_title, b.title AS new_title
FROM earlier a FULL JOIN later b USING (queried_tag, snapshot_date, prev_date, question_id)
WHERE a.day IS NULL OR b.day IS NULL OR a.title IS DISTINCT FROM b.title
"""

QUESTION_TITLE_HISTORY = """
WITH daily AS (
    SELECT question_id, snapshot_date AS day, min(title) AS title
    FROM questions WHERE title IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT * FROM daily
    QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY question_id ORDER BY day)
), versions AS (
    SELECT question_id, row_number() OVER by_day::INT AS version, title, day AS valid_from,
           lead(day) OVER by_day AS valid_to
    FROM starts WINDOW by_day AS (PARTITION BY question_id ORDER BY day)
)
SELECT v.*, count(*) AS days_seen
FROM versions v JOIN daily USING (question_id)
WHERE day >= valid_from AND (valid_to IS NULL OR day < valid_to) GROUP BY ALL
"""
