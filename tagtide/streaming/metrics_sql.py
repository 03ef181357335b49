"""DuckDB reference queries that compute the metric streams' final tables from their inputs."""

from tagtide.plans.community_sql import COMMUNITY_SHARE_BACKFILL
from tagtide.plans.crawling_sql import judged_fetches
from tagtide.plans.trends_sql import VIEW_DELTA_BACKFILL

VIEW_DELTAS = f"SELECT tag, date, delta FROM ({VIEW_DELTA_BACKFILL})"

COMMUNITY_SHARES = f"""
SELECT date, tag, pct_community_answerers, pct_community_answers, community_answerers
FROM ({COMMUNITY_SHARE_BACKFILL})
"""

REQUEST_USAGE = f"""
WITH fetches AS (
    SELECT fetched_at, body FROM ({judged_fetches("question_pages")})
    UNION ALL SELECT fetched_at, body FROM ({judged_fetches("excerpt_pages")})
    UNION ALL SELECT fetched_at, body FROM ({judged_fetches("top_tag_responses")})
), hourly AS (
    SELECT utc::DATE AS date, hour(utc)::INT AS hour, count(*) AS requests,
           count(*) - count(body) AS failures
    FROM (SELECT make_timestamp(epoch_us(fetched_at)) AS utc, body FROM fetches) GROUP BY ALL
)
SELECT *, sum(requests) OVER (PARTITION BY date ORDER BY hour)::BIGINT AS day_requests,
       day_requests > 10000 AS over_quota
FROM hourly
"""
