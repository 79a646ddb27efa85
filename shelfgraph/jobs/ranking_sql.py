"""DuckDB reference queries for the jobs in :mod:`shelfgraph.jobs.ranking` that have exact results."""

from shelfgraph.jobs.shared_sql import (
    AUTHORS,
    FILTERED_RATINGS,
    ONE_WAY_RANKS,
    RANKS,
    READ_NEXT_EDGES,
    VALID_EVENTS,
    iterations,
    build_pagerank_sql,
)

TOP_BOOKS_PAGERANK = f"WITH {FILTERED_RATINGS}, {ONE_WAY_RANKS} SELECT * FROM top_books"

TOP_USERS_PAGERANK = f"WITH {FILTERED_RATINGS}, {ONE_WAY_RANKS} SELECT * FROM top_users"

PAGERANK_VERTICES = f"""
WITH {FILTERED_RATINGS}, {ONE_WAY_RANKS}
SELECT 'book' AS vertex_type, isbn AS raw_id, pagerank FROM book_ranks
UNION ALL SELECT 'user', user_id::VARCHAR, pagerank FROM user_ranks
"""

PAGERANK_WEIGHTED = f"""
WITH {FILTERED_RATINGS},
edges AS (
    SELECT 0 AS graph, 'u' || user_id AS src, 'b' || isbn AS dst, if(rating > 0, rating, 0) AS weight
    FROM kept
), {RANKS}
SELECT substr(id, 2) AS isbn, pagerank FROM ranks WHERE id LIKE 'b%'
"""

PAGERANK_EDGE_TABLE = f"""
WITH {FILTERED_RATINGS},
edges AS (SELECT 0 AS graph, 'user:' || user_id AS src, 'book:' || isbn AS dst, 1 AS weight FROM kept),
{RANKS}
SELECT id, pagerank FROM ranks
"""

PAGERANK_GIVEN_GRAPH = f"""
WITH vertices AS (
    SELECT 'user' AS vertex_type, user_id::VARCHAR AS raw_id, 'u' || user_id AS id
    FROM ratings WHERE user_id NOT NULL
    UNION SELECT 'book', isbn, 'b' || isbn FROM books WHERE isbn NOT NULL
),
edges AS (
    SELECT unnest(['plain', 'weighted']) AS graph, 'u' || user_id AS src, 'b' || isbn AS dst,
        unnest([1, if(rating > 0, rating, 0)]) AS weight
    FROM ratings SEMI JOIN books USING (isbn) WHERE user_id NOT NULL
),
ends AS (SELECT unnest([src, dst]) AS id FROM edges WHERE graph = 'plain'),
{build_pagerank_sql("SELECT unnest(['plain', 'weighted']) AS graph, id FROM vertices")}
SELECT vertex_type, raw_id, (SELECT count(*) FROM ends WHERE ends.id = vertices.id) AS degree,
    plain.pagerank, weighted.pagerank AS weighted_pagerank
FROM vertices JOIN ranks plain USING (id) JOIN ranks weighted USING (id)
WHERE plain.graph = 'plain' AND weighted.graph = 'weighted'
"""

PAGERANK_READ_NEXT = (
    f"WITH {READ_NEXT_EDGES}, {RANKS} SELECT id AS isbn, pagerank FROM ranks"
)

_HITS_STEP = """
books_{this} AS (
    SELECT isbn, sum(score) / max(sum(score)) OVER () AS score
    FROM kept JOIN users_{last} USING (user_id) GROUP BY isbn
),
users_{this} AS (
    SELECT user_id, sum(score) / max(sum(score)) OVER () AS score
    FROM kept JOIN books_{this} USING (isbn) GROUP BY user_id
)"""

HUBS_AND_AUTHORITIES = f"""
WITH {FILTERED_RATINGS},
users_0 AS (SELECT DISTINCT user_id, 1::DOUBLE AS score FROM kept), {iterations(_HITS_STEP)}
SELECT 'book' AS vertex_type, isbn AS raw_id, score FROM books_5
UNION ALL SELECT 'user', user_id::VARCHAR, score FROM users_5
"""

RANK_VS_POPULARITY = f"""
WITH {FILTERED_RATINGS}, {ONE_WAY_RANKS}
SELECT *, count_place - rank_place AS places_gained FROM (
    SELECT isbn, pagerank, row_count,
        rank() OVER (ORDER BY round(pagerank, 6) DESC) AS rank_place,
        rank() OVER (ORDER BY row_count DESC) AS count_place
    FROM book_ranks JOIN (SELECT isbn, count(*) AS row_count FROM kept GROUP BY isbn) USING (isbn)
)
"""

AUTHOR_INFLUENCE = f"""
WITH {FILTERED_RATINGS}, {ONE_WAY_RANKS}, {AUTHORS}
SELECT author, count(*) AS ranked_books, sum(pagerank) AS total_pagerank,
    first(isbn ORDER BY round(pagerank, 9) DESC, isbn) AS top_isbn
FROM book_ranks JOIN authors USING (isbn) GROUP BY author
"""

WEEKLY_RANK_HISTORY = f"""
WITH {VALID_EVENTS},
weeks AS (SELECT DISTINCT date_trunc('week', received_at)::DATE AS graph FROM rating_events),
winners AS (
    SELECT graph, user_id, isbn, rating, op
    FROM weeks JOIN usable ON received_at < graph + INTERVAL 7 DAY
    QUALIFY row_number() OVER (
        PARTITION BY graph, user_id, isbn ORDER BY rated_at DESC, event_id DESC
    ) = 1
),
stored AS (SELECT unnest((SELECT list(graph) FROM weeks)) AS graph, * FROM ratings),
standing AS (
    SELECT graph, user_id, isbn, rating FROM winners WHERE op = 'rate'
    UNION ALL
    SELECT graph, user_id, isbn, rating FROM stored ANTI JOIN winners USING (graph, user_id, isbn)
),
edges AS (
    SELECT graph, 'u' || user_id AS src, 'b' || isbn AS dst, 1 AS weight FROM standing
    QUALIFY count(rating) OVER (PARTITION BY graph, isbn) >= 5
        AND user_id IS NOT NULL AND isbn IS NOT NULL
), {RANKS}
SELECT graph AS week_start, substr(id, 2) AS isbn, pagerank,
    row_number() OVER (PARTITION BY graph ORDER BY round(pagerank, 9) DESC, id)::INTEGER AS place
FROM ranks WHERE id LIKE 'b%' QUALIFY place <= 100
"""
