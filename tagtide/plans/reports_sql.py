"""DuckDB reference query for the weekly report, run against the input tables."""

from tagtide.plans.community_sql import COMMUNITY_SHARE_BACKFILL
from tagtide.plans.trends_sql import QUESTION_DELTA_BACKFILL, VIEW_DELTA_BACKFILL

WEEKLY_TAG_REPORT = f"""
WITH views AS ({VIEW_DELTA_BACKFILL}), shares AS ({COMMUNITY_SHARE_BACKFILL})
SELECT week.tag, snapshot_date, week_of, question_delta, total_to_date,
       sum(delta)::BIGINT AS view_delta, count(delta)::INT AS view_days,
       later.pct_community_answers, later.pct_community_answerers, later.community_answerers,
       earlier.pct_community_answers AS prev_pct_community_answers
FROM ({QUESTION_DELTA_BACKFILL}) AS week
LEFT JOIN views ON views.tag = week.tag AND views.date BETWEEN week_of AND week_of + 6
LEFT JOIN shares later ON later.tag = week.tag AND later.date = snapshot_date
LEFT JOIN shares earlier ON earlier.tag = week.tag AND earlier.date = week_of
WHERE dayname(snapshot_date) = 'Monday' GROUP BY ALL
"""
