"""DuckDB reference queries for the ingestion jobs, run against the input tables."""

from tagtide.plans.crawling_sql import CRAWL_KEY_COLUMNS, unnest_items, walked_pages


def utc_day(seconds: str) -> str:
    return f"""
        CASE WHEN {seconds} BETWEEN epoch(DATE '0001-01-01') AND epoch(DATE '9999-12-31') + 86399
             THEN make_timestamp({seconds} * 1000000)::DATE END"""


def ingested_items(table: str) -> str:
    """Build a query that selects the items from all complete crawls."""
    return unnest_items(f"""
        SELECT * FROM ({walked_pages(table)})
        QUALIFY bool_or(outcome = 'last') OVER (PARTITION BY {CRAWL_KEY_COLUMNS})""")


def merged_history(history: str, ingested: str) -> str:
    """Build a query that merges ingested rows into a history, replacing rows per tag and day."""
    return f"""
        WITH ingested AS ({ingested})
        SELECT * FROM {history} ANTI JOIN ingested USING (queried_tag, snapshot_date)
        UNION ALL BY NAME SELECT * FROM ingested"""


QUESTION_FIELDS = f"""
    (item ->> 'question_id')::BIGINT AS question_id, item ->> 'title' AS title,
    (item ->> 'view_count')::BIGINT AS view_count,
    {utc_day("(item ->> 'creation_date')::BIGINT")} AS creation_date,
    {utc_day("(item ->> 'last_edit_date')::BIGINT")} AS last_edit_date,
    {utc_day("(item ->> 'last_activity_date')::BIGINT")} AS last_activity_date"""

ANSWER_FIELDS = """
    (item ->> 'post_id')::BIGINT AS post_id, (item ->> 'question_id')::BIGINT AS question_id,
    item ->> 'item_type' AS item_type, (item ->> 'creation_date')::BIGINT AS creation_date,
    (item ->> '$.owner.user_id')::BIGINT AS owner_user_id,
    item ->> '$.owner.display_name' AS owner_display_name"""

INGEST_QUESTIONS = f"""
SELECT {QUESTION_FIELDS}, queried_tag, snapshot_date FROM ({ingested_items("question_pages")})
"""

INGEST_ANSWERS = f"""
SELECT {ANSWER_FIELDS}, queried_tag, snapshot_date FROM ({ingested_items("excerpt_pages")})
WHERE item_type = 'answer'
"""

APPEND_ANSWER_SNAPSHOTS = f"""
SELECT queried_tag, snapshot_date, count(*) AS row_count, count(DISTINCT post_id) AS posts,
       count(DISTINCT owner_user_id) AS users
FROM (SELECT * FROM answers UNION ALL BY NAME {INGEST_ANSWERS}) GROUP BY ALL
"""

REPLACE_QUESTION_SNAPSHOTS = f"""
WITH loaded AS (
    SELECT DISTINCT queried_tag, snapshot_date, 1 AS is_loaded FROM ({INGEST_QUESTIONS})
), known AS (SELECT DISTINCT queried_tag, snapshot_date, 1 AS is_known FROM questions)
SELECT queried_tag, snapshot_date,
       CASE WHEN is_loaded IS NULL THEN 'kept' WHEN is_known IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       count(*) AS row_count, coalesce(sum(view_count), 0)::BIGINT AS views
FROM ({merged_history("questions", INGEST_QUESTIONS)})
LEFT JOIN loaded USING (queried_tag, snapshot_date)
LEFT JOIN known USING (queried_tag, snapshot_date)
GROUP BY ALL
"""
