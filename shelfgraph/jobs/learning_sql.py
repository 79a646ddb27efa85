"""DuckDB reference query for the only closed-form model in :mod:`shelfgraph.jobs.learning`."""

RATING_BIAS_MODEL = """
WITH scored AS (
    SELECT *, avg(rating) OVER () AS global_mean FROM ratings
    WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND rating BETWEEN 1 AND 10
),
book_biases AS (
    SELECT isbn, count(*) AS score_count, sum(rating - global_mean) / (count(*) + 5) AS bias, global_mean
    FROM scored GROUP BY ALL
)
SELECT 'book' AS vertex_type, isbn AS raw_id, score_count, bias, global_mean FROM book_biases
UNION ALL
SELECT 'user', user_id::VARCHAR, count(*), sum(rating - global_mean - bias) / (count(*) + 5), global_mean
FROM scored JOIN book_biases USING (isbn, global_mean) GROUP BY user_id, global_mean
"""
