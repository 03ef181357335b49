"""DuckDB reference queries for the job results that can be expressed in SQL."""

QUALITY_COUNTS = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS five
    FROM placed
), repeats AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(5) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

BENCHMARK_CONTAINMENT = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words
    FROM (SELECT false, doc_id, text FROM documents
          UNION SELECT true, item_id, text FROM benchmark) AS both_sides(is_item, id, text)
), placed AS (
    SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id,
           list(word) OVER (
               PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS five
    FROM placed QUALIFY len(five) = 5
), items AS (
    SELECT id AS item_id, five, count(*) OVER (PARTITION BY id) AS n_shingles
    FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, n_shingles, count(*) AS n_shared,
       n_shared / n_shingles AS containment
FROM shingles JOIN items USING (five) WHERE NOT is_item
GROUP BY id, item_id, n_shingles HAVING 5 * n_shared >= 4 * n_shingles
"""

CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS who, coalesce(text, '') AS said FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(who || chr(10) || said || chr(10), '' ORDER BY turn, who, said) AS whole,
           string_agg(if(who = 'assistant', said, ''), '' ORDER BY turn, who, said) AS trained
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(trained) AS loss_chars,
       sha256(trained) AS loss_sha256
FROM joined
"""
