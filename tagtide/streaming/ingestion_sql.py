"""DuckDB reference queries that compute the ingestion streams' final tables from their inputs."""

from tagtide.plans.crawling_sql import CRAWL_KEY_COLUMNS, unnest_items, judged_fetches
from tagtide.plans.ingestion_sql import ANSWER_FIELDS, QUESTION_FIELDS, ingested_items

CRAWLED_QUESTIONS = f"""
SELECT {CRAWL_KEY_COLUMNS}, page_no, item_no, {QUESTION_FIELDS} FROM ({ingested_items("question_pages")})
"""

CURRENT_ANSWERS = f"""
SELECT post_id, question_id, owner_user_id, owner_display_name, snapshot_date, fetch_id
FROM (SELECT *, {ANSWER_FIELDS} FROM ({unnest_items(judged_fetches("excerpt_pages"))}))
WHERE item_type = 'answer' AND post_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY snapshot_date DESC, fetch_id DESC, item_no DESC) = 1
"""
