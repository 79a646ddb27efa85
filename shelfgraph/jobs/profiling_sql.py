"""DuckDB reference queries for the jobs in :mod:`shelfgraph.jobs.profiling` that have exact results."""

from shelfgraph.jobs.shared_sql import AUTHORS

MOST_ACTIVE_USERS = """
SELECT *, row_number() OVER (ORDER BY row_count DESC, user_id)::INTEGER AS place
FROM (SELECT user_id, count(*) AS row_count FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)
QUALIFY place <= 10
"""

TOP_RATED_BOOKS = """
WITH scores AS (SELECT isbn, rating FROM ratings WHERE isbn IS NOT NULL AND rating BETWEEN 1 AND 10)
SELECT *, row_number() OVER (ORDER BY round(damped_score, 9) DESC, isbn)::INTEGER AS place
FROM (
    SELECT isbn, count(*) AS score_count, avg(rating) AS avg_score,
        (sum(rating) + 5 * (SELECT avg(rating) FROM scores)) / (count(*) + 5) AS damped_score
    FROM scores SEMI JOIN books USING (isbn) GROUP BY isbn HAVING count(*) >= 5
)
QUALIFY place <= 100
"""

USER_PROFILES = f"""
WITH {AUTHORS},
favourites AS (
    SELECT user_id, first(author ORDER BY titles DESC, author) AS top_author
    FROM (
        SELECT user_id, author, count(DISTINCT isbn) AS titles
        FROM ratings JOIN authors USING (isbn) GROUP BY ALL
    )
    GROUP BY user_id
)
SELECT user_id, count(*) AS row_count, count(DISTINCT isbn) AS books_read,
    count(*) FILTER (rating = 0) AS zero_count,
    avg(rating) FILTER (rating BETWEEN 1 AND 10) AS avg_score,
    stddev_pop(rating) FILTER (rating BETWEEN 1 AND 10) AS score_spread,
    top_author
FROM ratings LEFT JOIN favourites USING (user_id)
WHERE user_id IS NOT NULL GROUP BY ALL
"""
