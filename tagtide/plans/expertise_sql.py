"""DuckDB SQL equivalents of the expertise jobs, run against the input tables."""

from tagtide.plans.community_sql import LATEST_ANSWERS
from tagtide.plans.crawling_sql import unnest_items, judged_fetches

_LATEST_LOOKUPS = f"""
    SELECT * FROM ({judged_fetches("top_tag_responses")}) WHERE body IS NOT NULL
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY user_id)"""

USER_TOP_TAGS = f"""
SELECT user_id, item_no AS rank, item ->> 'tag_name' AS tag_name,
       (item ->> 'answer_score')::BIGINT AS answer_score
FROM ({unnest_items(_LATEST_LOOKUPS)}) WHERE tag_name IS NOT NULL
"""

ANSWERER_EXPERTISE = f"""
SELECT tag_name AS tag, count(DISTINCT user_id) AS count,
       row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, tag_name)::INT AS position
FROM ({USER_TOP_TAGS})
WHERE user_id IN (
    SELECT owner_user_id FROM {LATEST_ANSWERS}
    WHERE queried_tag IN ('outlook-addin', 'outlook-web-addins', 'excel-addins', 'word-addins'))
GROUP BY tag_name
"""

USER_LOOKUP_PLAN = f"""
WITH missing AS (
    SELECT owner_user_id AS user_id FROM answers WHERE owner_user_id IS NOT NULL
    EXCEPT SELECT user_id FROM ({_LATEST_LOOKUPS})
), numbered AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS n FROM missing)
SELECT user_id, n // 10000 AS day_no, (n % 10000)::INT AS slot,
       '/users/' || user_id || '/top-answer-tags?pagesize=3' AS request_path
FROM numbered
"""

LOOK_UP_ANSWERERS = f"""
WITH replies AS (
    SELECT user_id, body, row_number() OVER (PARTITION BY user_id ORDER BY reply_id) AS n
    FROM ({judged_fetches("top_tag_replies")})
), tried AS (
    SELECT user_id, count(DISTINCT fetch_id) AS before FROM top_tag_responses GROUP BY user_id
), requests AS (
    SELECT user_id, (n + coalesce(before, 0))::INT AS attempt, body
    FROM (SELECT user_id, unnest([1, 2, 3]) AS n FROM ({USER_LOOKUP_PLAN}))
    LEFT JOIN replies USING (user_id, n) LEFT JOIN tried USING (user_id)
    QUALIFY count(body) OVER (
        PARTITION BY user_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
), numbered AS (SELECT *, row_number() OVER (ORDER BY attempt, user_id) - 1 AS place FROM requests)
SELECT user_id, attempt, place // 10000 AS day_no, (place % 10000)::INT AS slot,
       if(body IS NULL, 'failed', 'good') AS outcome,
       [tag FOR tag IN (body ->> '$.items[*].tag_name') IF tag IS NOT NULL] AS top_tags
FROM numbered
"""

TOP_TAGS_PER_USER = """
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY answer_score DESC NULLS LAST, tag_name)::INT AS rank,
       tag_name, answer_score
FROM (SELECT user_id, tag_name, max(answer_score) AS answer_score FROM user_tag_scores GROUP BY ALL)
QUALIFY rank <= 3
"""

EXPERTISE_BY_TAG = f"""
WITH answerers AS (
    SELECT queried_tag, owner_user_id AS user_id, count(*) OVER (PARTITION BY queried_tag) AS n
    FROM {LATEST_ANSWERS} WHERE owner_user_id IS NOT NULL GROUP BY queried_tag, owner_user_id
)
SELECT queried_tag, tag_name AS top_tag, count(*) AS users, 100 * count(*) / n AS pct_of_answerers,
       row_number() OVER (PARTITION BY queried_tag ORDER BY count(*) DESC, tag_name)::INT AS rank
FROM answerers JOIN ({TOP_TAGS_PER_USER}) USING (user_id) GROUP BY queried_tag, tag_name, n
"""
