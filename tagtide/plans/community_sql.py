"""DuckDB SQL equivalents of the community jobs, run against the input tables."""


def with_side(answers: str = "answers") -> str:
    return f"""
        SELECT *, owner_display_name AS name,
               CASE WHEN name IS NULL THEN NULL
                    WHEN name IN (SELECT display_name FROM staff_roster)
                         OR contains(name, 'ACME') OR contains(name, 'AcmeCorp') THEN 'staff'
                    ELSE 'community' END AS side
        FROM {answers}"""


def community_share_query(answers: str = "answers") -> str:
    return f"""
        SELECT *, 100 * community_answers / answers AS pct_community_answers,
               100 * community_answerers / nullif(answerers, 0) AS pct_community_answerers
        FROM (
            SELECT snapshot_date AS date, queried_tag AS tag, count(*) AS answers,
                   count(*) FILTER (side = 'community') AS community_answers,
                   count(DISTINCT name) AS answerers,
                   count(DISTINCT name) FILTER (side = 'community') AS community_answerers
            FROM ({with_side(answers)}) GROUP BY ALL)"""


LATEST_ANSWERS = (
    "(FROM answers WHERE snapshot_date = (SELECT max(snapshot_date) FROM answers))"
)

COMMUNITY_SHARE_BACKFILL = community_share_query()

COMMUNITY_SHARE = f"""
SELECT date, tag, pct_community_answerers, pct_community_answers, community_answerers
FROM ({community_share_query(LATEST_ANSWERS)}) WHERE tag = 'office-js'
"""

COMMUNITY_ANSWERS = f"""
SELECT post_id, question_id, owner_user_id, owner_display_name, queried_tag, snapshot_date
FROM ({with_side()}) WHERE side = 'community'
"""

TOP_ANSWERERS = f"""
WITH latest AS ({with_side(LATEST_ANSWERS)}),
per_name AS (
    SELECT queried_tag, side, name, count(DISTINCT post_id) AS answers
    FROM latest WHERE name IS NOT NULL GROUP BY ALL
), per_tag AS (SELECT queried_tag, count(DISTINCT post_id) AS posts FROM latest GROUP BY ALL)
SELECT queried_tag, side,
       row_number() OVER (PARTITION BY queried_tag, side ORDER BY answers DESC, name)::INT AS rank,
       name AS display_name, answers, 100 * answers / posts AS pct_of_tag
FROM per_name JOIN per_tag USING (queried_tag) QUALIFY rank <= 10
"""

ANSWERER_NAME_CONFLICTS = """
SELECT owner_user_id AS user_id, owner_display_name AS display_name,
       count(*) OVER (PARTITION BY owner_display_name) AS users_with_name,
       count(*) OVER (PARTITION BY owner_user_id) AS names_of_user,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT post_id) AS posts
FROM answers WHERE owner_user_id IS NOT NULL AND owner_display_name IS NOT NULL
GROUP BY owner_user_id, owner_display_name
QUALIFY users_with_name > 1 OR names_of_user > 1
"""

ANSWER_COVERAGE = f"""
WITH asked AS (
    SELECT DISTINCT queried_tag, snapshot_date, question_id
    FROM questions SEMI JOIN answers USING (queried_tag, snapshot_date)
), tallies AS (
    SELECT queried_tag, snapshot_date, question_id, count(post_id) AS posts,
           count(*) FILTER (side = 'community') AS community,
           count(*) FILTER (side = 'staff') AS staff
    FROM asked LEFT JOIN ({with_side()}) USING (queried_tag, snapshot_date, question_id)
    GROUP BY ALL
)
SELECT queried_tag, snapshot_date, count(*) AS questions,
       count(*) FILTER (posts = 0) AS unanswered,
       count(*) FILTER (posts > 0 AND community + staff = 0) AS unknown_only,
       count(*) FILTER (community > 0 AND staff = 0) AS community_only,
       count(*) FILTER (community = 0 AND staff > 0) AS staff_only,
       count(*) FILTER (community > 0 AND staff > 0) AS both_sides
FROM tallies GROUP BY ALL
"""

FIRST_ANSWER_DELAY = f"""
WITH delays AS (
    SELECT tag, side, question_id, creation_date - floor(epoch(created_at))::HUGEINT AS delay
    FROM question_texts JOIN ({with_side()}) USING (question_id)
), waits AS (
    SELECT tag, side, question_id, min(delay)::BIGINT AS wait
    FROM delays WHERE side IS NOT NULL AND delay >= 0 GROUP BY ALL
)
SELECT tag, side, count(*) AS questions,
       list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM waits GROUP BY tag, side
"""

ANSWERER_TURNOVER = f"""
WITH sets AS (
    SELECT queried_tag, snapshot_date,
           coalesce(list(DISTINCT name) FILTER (side = 'community'), []) AS names
    FROM ({with_side()}) GROUP BY ALL
), compared AS (
    SELECT b.queried_tag, b.snapshot_date, len(a.names) AS earlier, len(b.names) AS later,
           len(list_intersect(a.names, b.names)) AS kept
    FROM sets a JOIN sets b
    ON b.queried_tag = a.queried_tag AND b.snapshot_date = a.snapshot_date + 7
)
SELECT queried_tag, snapshot_date, later - kept AS gained, kept, earlier - kept AS lost
FROM compared
"""
