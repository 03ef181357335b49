"""DuckDB SQL equivalents of the crawling jobs, run against the input tables."""

CRAWL_KEY_COLUMNS = "crawl_id, queried_tag, snapshot_date"


def judged_fetches(table: str) -> str:
    """Build SQL that deduplicates fetches and parses payloads into ``body`` (null if invalid)."""
    return f"""
        SELECT DISTINCT * EXCLUDE (payload),
               CASE WHEN NOT json_valid(payload) THEN NULL
                    WHEN json_type(payload, '$.items') = 'ARRAY' THEN payload::JSON END AS body
        FROM {table}"""


def walked_pages(table: str) -> str:
    """Build recursive SQL that selects the pages reachable by pagination, with their content."""
    return f"""
        WITH RECURSIVE contents AS (
            SELECT {CRAWL_KEY_COLUMNS}, page_no, arg_max(body, fetch_id) FILTER (body IS NOT NULL) AS body,
                   max(fetch_id) FILTER (body IS NOT NULL) AS fetch_id, true AS fetched
            FROM ({judged_fetches(table)}) GROUP BY ALL
        ), walk AS (
            SELECT DISTINCT {CRAWL_KEY_COLUMNS}, 1 AS page_no FROM {table}
            UNION ALL
            SELECT {CRAWL_KEY_COLUMNS}, page_no + 1 FROM walk JOIN contents USING ({CRAWL_KEY_COLUMNS}, page_no)
            WHERE (body -> 'has_more')::VARCHAR = 'true'
        )
        SELECT *, json_array_length(body, '$.items')::INT AS item_count,
               CASE WHEN body IS NULL THEN 'failed'
                    WHEN (body -> 'has_more')::VARCHAR = 'true' THEN 'more'
                    ELSE 'last' END AS outcome
        FROM walk LEFT JOIN contents USING ({CRAWL_KEY_COLUMNS}, page_no)"""


def unnest_items(responses_sql: str) -> str:
    """Build SQL that unnests each ``body`` into one row per ``item``, with 1-based ``item_no``."""
    return f"""
        SELECT * EXCLUDE (items), unnest(items) AS item,
               generate_subscripts(items, 1)::INT AS item_no
        FROM (SELECT * EXCLUDE (body), json_extract(body, '$.items[*]') AS items
              FROM ({responses_sql}))"""


def _union_feeds(build_query) -> str:
    return f"""
        SELECT 'questions' AS feed, * FROM ({build_query("question_pages")})
        UNION ALL SELECT 'excerpts', * FROM ({build_query("excerpt_pages")})"""


CRAWL_WATCHLIST = f"""
SELECT feed, {CRAWL_KEY_COLUMNS}, page_no, outcome, item_count FROM ({_union_feeds(walked_pages)})
WHERE queried_tag IN (SELECT tag FROM watchlist)
"""

CRAWL_AUDIT = f"""
WITH walks AS (
    SELECT feed, {CRAWL_KEY_COLUMNS},
           arg_max(CASE WHEN outcome = 'last' THEN 'complete' WHEN fetched THEN 'failed'
                        ELSE 'unfinished' END, page_no) AS status,
           count(body) AS pages_read, coalesce(sum(item_count), 0)::BIGINT AS items_read
    FROM ({_union_feeds(walked_pages)}) GROUP BY ALL
), tallies AS (
    SELECT feed, {CRAWL_KEY_COLUMNS}, count(*) AS fetches, count(*) - count(body) AS bad_fetches
    FROM ({_union_feeds(judged_fetches)}) GROUP BY ALL
)
SELECT * FROM walks JOIN tallies USING (feed, {CRAWL_KEY_COLUMNS})
"""

CRAWL_RESUME_REQUESTS = f"""
SELECT feed, {CRAWL_KEY_COLUMNS}, page_no,
       CASE feed WHEN 'questions' THEN '/search' ELSE '/search/excerpts' END
       || '?page=' || page_no || '&pagesize=100&order=desc&sort=activity&tagged='
       || url_encode(queried_tag).replace('%20', '+').replace('%2A', '*').replace('~', '%7E')
       AS request_path
FROM ({_union_feeds(walked_pages)}) WHERE outcome = 'failed'
"""

INFER_ITEM_SCHEMA = f"""
WITH RECURSIVE items AS (
    SELECT *, count(*) OVER (PARTITION BY feed, snapshot_date) AS all_items
    FROM ({unnest_items(_union_feeds(judged_fetches))})
), fields AS (
    SELECT feed, snapshot_date, all_items, fetch_id, item_no, NULL::VARCHAR AS field_path,
           item AS content
    FROM items
    UNION ALL
    SELECT feed, snapshot_date, all_items, fetch_id, item_no,
           concat_ws('.', field_path, member.key), member.value
    FROM (SELECT * FROM fields WHERE json_type(content) = 'OBJECT'), json_each(content) member
), leaves AS (
    SELECT *, json_type(content) AS kind FROM fields WHERE kind NOT IN ('OBJECT', 'NULL')
)
SELECT feed, snapshot_date, field_path,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array' ELSE 'string' END AS data_type,
       count(DISTINCT (fetch_id, item_no)) AS present, all_items - present AS absent
FROM leaves GROUP BY feed, snapshot_date, field_path, all_items
"""
