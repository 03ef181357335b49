"""DuckDB SQL equivalents of the text jobs, defined over the input tables."""


def plain_text(html_expr: str) -> str:
    return rf"""
        regexp_replace({html_expr},
            '(?is)<script[\s/>].*?</script\s*>|<style[\s/>].*?</style\s*>'
                || '|<!--.*?-->|</?[a-z!][^>]*>',
            '', 'g')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
        .replace('&#39;', chr(39)).replace('&nbsp;', chr(160)).replace('&amp;', '&')"""


def raw_tokens(html_expr: str) -> str:
    return rf"""
        regexp_extract_all(lower(coalesce({plain_text(html_expr)}, '')),
                           '[\pL\pN_]+(?:[-.=/][\pL\pN_]+)*')
        .list_filter(lambda t: length(t) > 3 AND regexp_matches(t, '\p{{Ll}}') AND t NOT LIKE '%=%')
        """


def tokens(html_expr: str) -> str:
    return f"""{raw_tokens(html_expr)}
        .list_transform(lambda t: CASE WHEN t IN ('add-in', 'add-ins', 'addins') THEN 'addin'
                                       WHEN t IN ('installed', 'installing') THEN 'install'
                                       WHEN t = 'outlook.mailitem' THEN 'mailitem'
                                       WHEN t = 'office.js' THEN 'javascript' ELSE t END)"""


def term_counts_query(
    text_column: str, key_columns: str, table: str = "question_texts"
) -> str:
    """Build a query for the frequency ``tf`` of each ``term``, grouped by ``key_columns``."""
    return f"""
        SELECT {key_columns}, term, count(*) AS tf
        FROM (SELECT {key_columns}, unnest({tokens(text_column)}) AS term FROM {table})
        WHERE term NOT IN (SELECT word FROM stop_words) AND term NOT IN ('yyyy', 'application')
        GROUP BY ALL"""


STRIP_HTML = (
    f"SELECT question_id, {plain_text('body')} AS plain_text FROM question_texts"
)

ANALYZE_TEXT = f"""
SELECT question_id, {tokens("title")} AS title_tokens, {tokens("body")} AS body_tokens
FROM question_texts
"""

TERM_COUNTS = term_counts_query("body", "question_id")

TITLE_VOCABULARY = f"""
WITH frequencies AS (
    SELECT term, count(*) AS df, (SELECT count(*) FROM question_texts) AS n
    FROM ({term_counts_query("title", "question_id")}) GROUP BY term
)
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, df,
       1 + ln((1 + n) / (1 + df)) AS idf
FROM frequencies WHERE df >= 10 AND 2 * df <= n
"""

TAGGED_WEIGHTS = f"""
SELECT question_id, tag, term,
       tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY question_id)) AS weight
FROM ({term_counts_query("title", "question_id, tag")}) JOIN ({TITLE_VOCABULARY}) USING (term)
"""

TFIDF_WEIGHTS = f"SELECT question_id, term, weight FROM ({TAGGED_WEIGHTS})"

CORPUS_SHAPES = f"""
WITH titles AS (
    SELECT queried_tag, snapshot_date, question_id, min(title) AS title FROM questions GROUP BY ALL
), sizes AS (
    SELECT queried_tag, snapshot_date, count(*) AS n_samples, min(question_id) AS first_question_id,
           first(title ORDER BY question_id) AS first_title
    FROM titles GROUP BY ALL
), cells AS (
    SELECT * FROM ({term_counts_query("title", "queried_tag, snapshot_date, question_id", "titles")})
    JOIN sizes USING (queried_tag, snapshot_date)
    QUALIFY count(*) OVER (PARTITION BY queried_tag, snapshot_date, term)
            BETWEEN 10 AND n_samples / 2
)
SELECT queried_tag, snapshot_date, s.n_samples, count(DISTINCT term) AS n_features,
       s.n_samples - count(DISTINCT question_id) AS empty_docs, s.first_question_id, s.first_title
FROM sizes s LEFT JOIN cells USING (queried_tag, snapshot_date)
GROUP BY queried_tag, snapshot_date, s.n_samples, s.first_question_id, s.first_title
"""

TAG_WORD_FREQUENCIES = f"""
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY sum(tf) DESC, term)::INT AS rank,
       term AS word, sum(tf)::BIGINT AS occurrences, count(*) AS questions
FROM ({term_counts_query("body", "question_id, tag")}) GROUP BY tag, term QUALIFY rank <= 25
"""

DESCRIBE_TAGS = f"""
WITH centroids AS (
    SELECT tag, term, sum(weight) / size AS weight, size
    FROM ({TAGGED_WEIGHTS})
    JOIN (SELECT tag, count(*) AS size FROM question_texts GROUP BY tag) USING (tag)
    GROUP BY tag, term, size
)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY round(weight, 9) DESC, term)::INT AS rank,
       term, weight, size
FROM centroids QUALIFY rank <= 10
"""

DAILY_VIEWS = """
SELECT question_id, snapshot_date, max(view_count) AS views FROM questions GROUP BY ALL
"""

TERM_VIEW_GAINS = f"""
WITH daily AS ({DAILY_VIEWS}), gains AS (
    SELECT question_id, b.views - a.views AS gain
    FROM daily a JOIN daily b USING (question_id)
    WHERE b.snapshot_date = (SELECT max(snapshot_date) FROM questions)
      AND a.snapshot_date = b.snapshot_date - 7 AND gain IS NOT NULL
)
SELECT term, count(*) AS questions, sum(gain)::BIGINT AS view_gain, avg(gain) AS mean_gain
FROM gains JOIN ({term_counts_query("title", "question_id")}) USING (question_id) GROUP BY term
"""

ERROR_CODE_REPORT = f"""
WITH mentions AS (
    SELECT DISTINCT question_id, tag, created_at,
           unnest({tokens("title")} || {tokens("body")}) AS error_code
    FROM question_texts
), latest AS (
    SELECT * FROM ({DAILY_VIEWS}) WHERE snapshot_date = (SELECT max(snapshot_date) FROM questions)
)
SELECT error_code, count(*) AS questions, count(DISTINCT tag) AS tags,
       make_timestamp(epoch_us(min(created_at)))::DATE AS first_asked,
       coalesce(sum(views), 0)::BIGINT AS views
FROM mentions LEFT JOIN latest USING (question_id)
WHERE regexp_full_match(error_code, '0x[0-9a-f]{{8}}') GROUP BY error_code
"""

LEARN_SYNONYMS = f"""
WITH RECURSIVE mentions AS (
    SELECT DISTINCT question_id, word
    FROM (SELECT question_id, unnest({raw_tokens("title")} || {raw_tokens("body")}) AS word
          FROM question_texts)
    WHERE word NOT IN (SELECT word FROM stop_words) AND word NOT IN ('yyyy', 'application')
), words AS (
    SELECT word, count(*) AS df FROM mentions GROUP BY word
), bases AS (
    SELECT w.word, coalesce(nullif(a.word, w.word), nullif(b.word, w.word),
                            nullif(c.word, w.word)) AS base
    FROM words w
    LEFT JOIN words a ON a.word = replace(w.word, '-', '')
    LEFT JOIN words b ON b.word = string_split(w.word, '.')[-1]
    LEFT JOIN words c ON c.word = regexp_replace(w.word, '(s|ed|ing)$', '')
), chains AS (
    SELECT word, word AS canonical, base FROM bases
    UNION ALL
    SELECT chains.word, bases.word, bases.base FROM chains JOIN bases ON bases.word = chains.base
), ends AS (
    SELECT word, canonical FROM chains WHERE base IS NULL
), merged AS (
    SELECT canonical, count(DISTINCT question_id) AS merged_df
    FROM mentions JOIN ends USING (word) GROUP BY canonical
)
SELECT word, canonical, df, merged_df,
       merged_df >= 10 AND 2 * merged_df <= (SELECT count(*) FROM question_texts) AS in_vocabulary
FROM words JOIN ends USING (word) JOIN merged USING (canonical)
"""
