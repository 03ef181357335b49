"""DuckDB reference queries that compute the answerer streams' final tables from their inputs."""

from tagtide.plans.community_sql import LATEST_ANSWERS
from tagtide.plans.expertise_sql import USER_TOP_TAGS

ANSWERER_REGISTER = """
SELECT owner_user_id AS user_id, min(snapshot_date) AS first_seen,
       first(queried_tag ORDER BY snapshot_date, queried_tag) AS first_tag,
       max(snapshot_date) AS last_seen
FROM answers WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id
"""

TAG_HISTOGRAM = f"""
SELECT tag_name AS tag, count(DISTINCT user_id) AS count FROM ({USER_TOP_TAGS})
WHERE user_id IN (SELECT owner_user_id FROM {LATEST_ANSWERS}) GROUP BY tag_name
"""
