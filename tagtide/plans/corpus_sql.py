"""DuckDB SQL equivalent of the text corpus refresh, run against the input tables."""

from tagtide.plans.ingestion_sql import ingested_items, utc_day

REFRESH_QUESTION_TEXTS = f"""
WITH latest AS (
    SELECT (item ->> 'question_id')::BIGINT AS question_id, item ->> 'title' AS title,
           if(json_type(item, '$.body') = 'VARCHAR', item ->> 'body', NULL) AS body,
           if(json_type(item, '$.tags[0]') = 'VARCHAR', item ->> '$.tags[0]', queried_tag) AS tag,
           (item ->> 'creation_date')::BIGINT AS seconds
    FROM ({ingested_items("question_pages")}) WHERE question_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY question_id ORDER BY snapshot_date DESC, fetch_id DESC, item_no DESC) = 1
)
SELECT question_id, known.tag, created_at, coalesce(latest.title, known.title) AS title,
       coalesce(latest.body, known.body) AS body,
       if(coalesce(latest.title, known.title) IS DISTINCT FROM known.title
          OR coalesce(latest.body, known.body) IS DISTINCT FROM known.body,
          'updated', 'kept') AS action
FROM question_texts known LEFT JOIN latest USING (question_id)
UNION ALL
SELECT question_id, tag, make_timestamptz(seconds * 1000000), title, body, 'added'
FROM latest ANTI JOIN question_texts USING (question_id) WHERE {utc_day("seconds")} IS NOT NULL
"""
