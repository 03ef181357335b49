"""DuckDB SQL equivalent of the daily pipeline, run against the input tables."""

from tagtide.plans.community_sql import community_share_query
from tagtide.plans.ingestion_sql import INGEST_ANSWERS, INGEST_QUESTIONS, merged_history
from tagtide.plans.trends_sql import WATCHED_TAGS, tag_totals

DAILY_RUN = f"""
WITH all_questions AS ({merged_history("questions", INGEST_QUESTIONS)}),
all_answers AS ({merged_history("answers", INGEST_ANSWERS)}),
snapshots AS (
    SELECT queried_tag, snapshot_date FROM all_questions
    UNION SELECT queried_tag, snapshot_date FROM all_answers
), tags AS (
    SELECT DISTINCT queried_tag AS tag, (SELECT max(snapshot_date) FROM snapshots) AS day
    FROM snapshots WHERE queried_tag IN ({WATCHED_TAGS})
), totals AS ({tag_totals("all_questions")})
SELECT t.tag, t.day AS snapshot_date, abs(today.views - yesterday.views) AS view_delta,
       abs(coalesce(today.row_count, 0) - last_week.row_count) AS question_delta,
       CASE WHEN last_week.row_count > 0 THEN coalesce(today.row_count, 0) END AS total_to_date,
       pct_community_answerers, pct_community_answers, community_answerers
FROM tags t
LEFT JOIN totals today ON today.tag = t.tag AND today.day = t.day
LEFT JOIN totals yesterday ON yesterday.tag = t.tag AND yesterday.day = t.day - 1
LEFT JOIN totals last_week ON last_week.tag = t.tag AND last_week.day = t.day - 7
LEFT JOIN ({community_share_query("all_answers")}) s ON s.tag = t.tag AND s.date = t.day
"""
