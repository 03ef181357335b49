"""DuckDB SQL equivalents of the export jobs, run against the input tables."""

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",]*)'

READ_TITLE_EXPORTS = rf"""
WITH records AS (
    SELECT export_id,
           unnest(regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
    FROM title_exports
), split AS (
    SELECT export_id, regexp_extract(record, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', ['id', 'title']) AS fields
    FROM records
), unquoted AS (
    SELECT export_id,
           list_transform([fields.id, fields.title], lambda field:
               CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
           ) AS fields
    FROM split
)
SELECT export_id, try_cast(fields[1] AS BIGINT) AS doc_id, nullif(fields[2], '') AS title
FROM unquoted WHERE regexp_full_match(fields[1], '[0-9]+') AND doc_id IS NOT NULL
"""

DISTINCT_TITLES = f"""
SELECT title, min(doc_id) AS doc_id, count(*) AS copies, count(DISTINCT export_id) AS files
FROM ({READ_TITLE_EXPORTS}) WHERE title IS NOT NULL GROUP BY title
"""
