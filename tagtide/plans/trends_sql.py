"""DuckDB SQL equivalents of the trend jobs, defined over the input tables."""

WATCHED_TAGS = "SELECT tag FROM watchlist"


def tag_totals(questions: str = "questions") -> str:
    """Build a query for total views and row counts per watched tag and day."""
    return f"""
        SELECT queried_tag AS tag, snapshot_date AS day,
               coalesce(sum(view_count), 0)::BIGINT AS views, count(*) AS row_count
        FROM {questions} WHERE queried_tag IN ({WATCHED_TAGS}) GROUP BY ALL"""


TAG_TOTALS = f"""
SELECT tag, day AS snapshot_date, row_count AS questions, views FROM ({tag_totals()})
"""

VIEW_DELTA_BACKFILL = f"""
WITH totals AS ({tag_totals()})
SELECT a.tag, a.day AS date, a.views, b.views AS next_views, abs(b.views - a.views) AS delta
FROM totals a JOIN totals b ON b.tag = a.tag AND b.day = a.day + 1
"""

DAILY_VIEW_DELTA = f"""
SELECT tag, date, delta FROM ({VIEW_DELTA_BACKFILL})
WHERE date + 1 = (SELECT max(snapshot_date) FROM questions)
"""

QUESTION_DELTA_BACKFILL = f"""
WITH totals AS ({tag_totals()})
SELECT a.tag, a.day AS week_of, abs(coalesce(b.row_count, 0) - a.row_count) AS question_delta,
       coalesce(b.row_count, 0) AS total_to_date, a.day + 7 AS snapshot_date
FROM totals a LEFT JOIN totals b ON b.tag = a.tag AND b.day = a.day + 7
WHERE a.day + 7 IN (SELECT snapshot_date FROM questions)
"""

WEEKLY_QUESTION_DELTA = f"""
SELECT * FROM ({QUESTION_DELTA_BACKFILL})
WHERE snapshot_date = (SELECT max(snapshot_date) FROM questions)
"""

TAG_GROWTH_RANKING = f"""
WITH per_question AS (
    SELECT queried_tag AS tag, snapshot_date, question_id, max(view_count) AS views
    FROM questions WHERE queried_tag IN ({WATCHED_TAGS}) GROUP BY ALL
), totals AS (
    SELECT tag, snapshot_date, count(*) AS questions, coalesce(sum(views), 0)::BIGINT AS views
    FROM per_question GROUP BY ALL
), growth AS (
    SELECT b.*, b.questions - a.questions AS question_change, b.views - a.views AS view_change,
           100 * (b.views - a.views)::DOUBLE / nullif(a.views, 0) AS view_growth_pct
    FROM totals a JOIN totals b ON b.tag = a.tag AND b.snapshot_date = a.snapshot_date + 7
)
SELECT *, row_number() OVER (
    PARTITION BY snapshot_date ORDER BY view_growth_pct DESC NULLS LAST, tag)::INT AS rank
FROM growth
"""

VIEW_DELTA_BREAKDOWN = f"""
WITH amounts AS (
    SELECT queried_tag AS tag, snapshot_date AS date, question_id,
           coalesce(sum(view_count), 0) AS amount
    FROM questions GROUP BY ALL
), moves AS (
    SELECT tag, date, a.amount AS earlier, b.amount AS later
    FROM amounts a FULL JOIN (SELECT * REPLACE (date - 1 AS date) FROM amounts) b
    USING (tag, date, question_id)
)
SELECT tag, date,
       coalesce(sum(later) FILTER (earlier IS NULL), 0)::BIGINT AS arrived_views,
       coalesce(sum(earlier) FILTER (later IS NULL), 0)::BIGINT AS departed_views,
       coalesce(sum(later - earlier), 0)::BIGINT AS stayed_change,
       arrived_views - departed_views + stayed_change AS net_change
FROM moves SEMI JOIN ({VIEW_DELTA_BACKFILL}) USING (tag, date) GROUP BY tag, date
"""

TRENDING_QUESTIONS = """
WITH daily AS (
    SELECT queried_tag, snapshot_date, question_id, max(view_count) AS views, min(title) AS title
    FROM questions GROUP BY ALL
), gains AS (
    SELECT b.*, b.views - a.views AS gain
    FROM daily a JOIN daily b ON b.queried_tag = a.queried_tag AND b.question_id = a.question_id
                             AND b.snapshot_date = a.snapshot_date + 1
    WHERE b.views > a.views
)
SELECT queried_tag, snapshot_date,
       row_number() OVER (
           PARTITION BY queried_tag, snapshot_date ORDER BY gain DESC, question_id)::INT AS rank,
       question_id, title, views, gain
FROM gains QUALIFY rank <= 10
"""

QUESTIONS_ASKED_BY_PERIOD = """
WITH asked AS (
    SELECT queried_tag, question_id, min(creation_date) AS day
    FROM questions WHERE creation_date IS NOT NULL GROUP BY ALL
), periods AS (
    SELECT queried_tag, 'week' AS grain, day - (isodow(day) - 1)::INT AS period_start FROM asked
    UNION ALL
    SELECT queried_tag, 'year', make_date(year(day), 1, 1) FROM asked
)
SELECT queried_tag, grain, period_start, count(*) AS asked,
       sum(count(*)) OVER (
           PARTITION BY queried_tag, grain ORDER BY period_start)::BIGINT AS asked_to_date
FROM periods GROUP BY queried_tag, grain, period_start
"""

TAG_OVERLAP = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_date, queried_tag) AS size
    FROM (SELECT DISTINCT snapshot_date, queried_tag, question_id FROM questions)
)
SELECT snapshot_date, a.queried_tag AS tag_a, b.queried_tag AS tag_b, count(*) AS shared,
       a.size AS questions_a, b.size AS questions_b,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b USING (snapshot_date, question_id)
WHERE a.queried_tag < b.queried_tag
GROUP BY snapshot_date, tag_a, tag_b, a.size, b.size
"""
