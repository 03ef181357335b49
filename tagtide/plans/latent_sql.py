"""DuckDB reference queries for the embedding jobs, run against the input tables."""

VALID_EMBEDDINGS = """(
    SELECT vec_id, embedding::DOUBLE[] AS vector, label FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)"""


def _lloyd_step(n: int) -> str:
    return f""",
        assigned_{n} AS MATERIALIZED (
            SELECT DISTINCT ON (vec_id) * FROM (
                SELECT vec_id, point, cluster, list_distance(point, centroid) ** 2 AS distance
                FROM points, centroids_{n}
                QUALIFY distance <= min(distance) OVER (PARTITION BY vec_id) + 1e-9)
            ORDER BY vec_id, cluster
        ), centroids_{n + 1} AS MATERIALIZED (
            SELECT cluster, coalesce(mean, centroid) AS centroid
            FROM centroids_{n} LEFT JOIN (
                SELECT cluster, list(x ORDER BY place) AS mean
                FROM (SELECT cluster, place, avg(point[place]) AS x
                      FROM assigned_{n}, range(1, 65) places(place) GROUP BY ALL)
                GROUP BY cluster) USING (cluster))"""


KMEANS_FIXED_START = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, list_transform(vector, lambda x: if(norm > 0, x / norm, 0)) AS point
    FROM (SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM {VALID_EMBEDDINGS})
), centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY vec_id) - 1)::INT AS cluster, point AS centroid
    FROM points QUALIFY cluster < 8
){"".join(map(_lloyd_step, range(21)))}
SELECT vec_id, cluster, if(distance < 1e-9, 0, distance) AS sq_distance FROM assigned_20
"""

CLUSTER_INERTIA = f"""
WITH coordinates AS (
    SELECT vec_id, label, unnest(vector) AS x, generate_subscripts(vector, 1) AS place
    FROM {VALID_EMBEDDINGS} WHERE label IS NOT NULL
), errors AS (
    SELECT vec_id, label, (x - avg(x) OVER (PARTITION BY label, place)) ** 2 AS error
    FROM coordinates
), clusters AS (
    SELECT label, count(DISTINCT vec_id) AS size, min(vec_id) AS first_id,
           CASE WHEN sum(error) < 1e-9 THEN 0 ELSE sum(error) END AS sse
    FROM errors GROUP BY label
)
SELECT label AS cluster, row_number() OVER (ORDER BY size DESC, first_id)::INT AS rank, size, sse,
       sum(sse) OVER () AS total_sse
FROM clusters
"""
