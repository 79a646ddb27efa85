"""DuckDB reference queries for the jobs in :mod:`shelfgraph.jobs.structure`."""

from shelfgraph.jobs.shared_sql import FILTERED_RATINGS, iterations

RATING_GRAPH_TABLES = f"""
WITH {FILTERED_RATINGS}
SELECT vertex_type, raw_id, count(*) AS degree, coalesce(sum(rating), 0)::BIGINT AS weight_sum
FROM (
    SELECT 'book' AS vertex_type, isbn AS raw_id, rating FROM kept
    UNION ALL SELECT 'user', user_id::VARCHAR, rating FROM kept
)
GROUP BY ALL
"""

GRAPH_VERTICES = f"""
WITH {FILTERED_RATINGS}
SELECT 'user:' || user_id AS id, 'user' AS type FROM kept
UNION SELECT 'book:' || isbn, 'book' FROM kept
"""

GRAPH_EDGES = f"""
WITH {FILTERED_RATINGS} SELECT 'user:' || user_id AS src, 'book:' || isbn AS dst, rating AS weight FROM kept
"""

DEGREE_DISTRIBUTION = f"""
SELECT vertex_type, degree, count(*) AS vertices, max(edge_share) AS edge_share
FROM (
    SELECT vertex_type, degree,
        (sum(degree) OVER (PARTITION BY vertex_type ORDER BY degree DESC))::DOUBLE
            / sum(degree) OVER (PARTITION BY vertex_type) AS edge_share
    FROM ({RATING_GRAPH_TABLES})
)
GROUP BY ALL
"""

DENSE_RATING_CORE = """
WITH RECURSIVE peeled AS (
    SELECT 0 AS step, user_id, isbn, count(*) OVER (PARTITION BY user_id) AS user_books,
        count(*) OVER (PARTITION BY isbn) AS book_users
    FROM (SELECT DISTINCT user_id, isbn FROM ratings WHERE user_id IS NOT NULL AND isbn IS NOT NULL)
    UNION ALL
    SELECT step + 1, user_id, isbn, count(*) OVER (PARTITION BY user_id),
        count(*) OVER (PARTITION BY isbn)
    FROM (SELECT *, min(least(user_books, book_users)) OVER () AS weakest FROM peeled)
    WHERE weakest < 5 AND least(user_books, book_users) >= 5
)
SELECT user_id, isbn, user_books, book_users FROM peeled
QUALIFY min(least(user_books, book_users)) OVER (PARTITION BY step) >= 5
"""

_LABEL_STEP = """
users_{this} AS (
    SELECT user_id, first(label ORDER BY votes DESC, label) AS label
    FROM (
        SELECT user_id, label, count(*) AS votes
        FROM links JOIN books_{last} USING (isbn) GROUP BY ALL
    )
    GROUP BY user_id
),
books_{this} AS (
    SELECT isbn, first(label ORDER BY votes DESC, label) AS label
    FROM (
        SELECT isbn, label, count(*) AS votes
        FROM links JOIN users_{this} USING (user_id) GROUP BY ALL
    )
    GROUP BY isbn
)"""

READING_COMMUNITIES = f"""
WITH {FILTERED_RATINGS},
links AS (SELECT DISTINCT user_id, isbn FROM kept),
books_0 AS (
    SELECT isbn, struct_pack(links := count(*), name := isbn) AS label FROM links GROUP BY isbn
), {iterations(_LABEL_STEP)}
SELECT *, count(*) OVER (PARTITION BY community) AS community_size FROM (
    SELECT 'book' AS vertex_type, isbn AS raw_id, label.name AS community FROM books_5
    UNION ALL SELECT 'user', user_id::VARCHAR, label.name FROM users_5
)
"""
