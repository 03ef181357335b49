"""DuckDB reference queries for the similarity jobs, using brute-force pairwise comparison."""

from tagtide.plans.text_sql import TAGGED_WEIGHTS


def _cosine_distance_query(condition: str) -> str:
    return f"""
        WITH weights AS ({TAGGED_WEIGHTS})
        SELECT a.question_id AS question_a, b.question_id AS question_b, a.tag,
               CASE WHEN 1 - sum(a.weight * b.weight) < 1e-9 THEN 0
                    ELSE 1 - sum(a.weight * b.weight) END AS distance
        FROM weights a JOIN weights b ON a.term = b.term AND {condition} GROUP BY ALL"""


COSINE_DISTANCES = f"""
SELECT * FROM ({_cosine_distance_query("a.tag = b.tag AND a.question_id < b.question_id")})
WHERE round(distance, 9) <= 0.2
"""

DUPLICATE_QUESTION_GROUPS = f"""
WITH RECURSIVE pairs AS ({COSINE_DISTANCES}), links AS (
    SELECT question_a, question_b FROM pairs UNION SELECT question_b, question_a FROM pairs
), reached AS (
    SELECT question_id, tag, question_id AS other FROM question_texts
    UNION
    SELECT question_id, tag, question_b FROM reached JOIN links ON question_a = other
)
SELECT question_id, tag, min(other) AS group_id,
       count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reached GROUP BY question_id, tag
"""

RELATED_QUESTIONS = f"""
SELECT question_a AS question_id, question_b AS related_id,
       row_number() OVER (
           PARTITION BY question_a ORDER BY round(distance, 9), question_b)::INT AS rank,
       distance
FROM ({_cosine_distance_query("a.question_id <> b.question_id")})
WHERE round(distance, 9) <= 0.5 QUALIFY rank <= 5
"""
