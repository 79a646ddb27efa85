"""DuckDB reference queries for the jobs in :mod:`shelfgraph.jobs.filtering`."""

POPULAR_BOOKS = """
SELECT isbn, count(*) AS row_count, count(rating) AS rating_count
FROM ratings WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(rating) >= 5
"""

FILTER_RATINGS = f"""
SELECT isbn, user_id, rating, rating_count FROM ratings JOIN ({POPULAR_BOOKS}) USING (isbn)
"""

DATASET_STATS = f"""
SELECT (SELECT count(*) FROM books) AS total_books,
    (SELECT count(*) FROM ratings) AS total_ratings,
    (SELECT count(*) FROM ({FILTER_RATINGS})) AS filtered_ratings,
    (SELECT count(*) FROM ({POPULAR_BOOKS})) AS popular_books
"""

BOOK_RATING_COUNTS = """
SELECT isbn, count(*) AS row_count, count(rating) AS rating_count,
    count(DISTINCT user_id) AS readers, avg(rating) AS avg_rating, count(rating) >= 5 AS popular
FROM ratings WHERE isbn IS NOT NULL GROUP BY isbn
"""

MIN_SUPPORT_SWEEP = """
WITH counted AS (
    SELECT user_id, isbn, count(rating) OVER (PARTITION BY isbn) AS rating_count
    FROM ratings WHERE isbn IS NOT NULL
)
SELECT min_ratings, count(isbn) AS kept_rows, count(DISTINCT isbn) AS kept_books,
    count(DISTINCT user_id) AS kept_users,
    count(DISTINCT user_id || ':' || isbn)::DOUBLE / nullif(kept_users * kept_books, 0) AS density
FROM (SELECT unnest([1, 2, 3, 5, 10, 20, 50, 100]) AS min_ratings)
LEFT JOIN counted ON rating_count >= min_ratings
GROUP BY min_ratings
"""
