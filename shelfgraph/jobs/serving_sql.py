"""DuckDB reference queries for the jobs in :mod:`shelfgraph.jobs.serving`."""

from shelfgraph.jobs.shared_sql import (
    AUTHORS,
    FILTERED_RATINGS,
    READ_NEXT_EDGES,
    lists,
    neighbours,
)

_ALL_USERS = "targets AS (SELECT DISTINCT user_id AS target_user_id FROM kept)"

_HOLDOUT_RATINGS = """
later AS (
    SELECT DISTINCT event_id, user_id, isbn, rating
    FROM rating_events ANTI JOIN ratings USING (user_id, isbn)
    WHERE op = 'rate' AND user_id IS NOT NULL AND isbn IS NOT NULL
)"""

_BOOK_SIMILARITIES = """
links AS (
    SELECT *, count(*) OVER (PARTITION BY isbn) AS readers
    FROM (SELECT DISTINCT user_id, isbn FROM kept)
),
alike AS (
    SELECT *, row_number() OVER (
        PARTITION BY isbn ORDER BY round(similarity, 9) DESC, similar_isbn
    )::INTEGER AS place
    FROM (
        SELECT a.isbn, b.isbn AS similar_isbn, count(*) AS common_readers,
            count(*) / sqrt(max(a.readers * b.readers)) AS similarity
        FROM links a JOIN links b ON a.user_id = b.user_id AND a.isbn <> b.isbn
        GROUP BY ALL HAVING count(*) >= 2
    )
    QUALIFY place <= 20
)"""

USER_NEIGHBOUR_GRAPH = f"""
WITH {FILTERED_RATINGS}, {_ALL_USERS}, {neighbours()}
SELECT target_user_id AS user_id, similar_user_id, common_books, place,
    EXISTS (
        SELECT 1 FROM neighbours back
        WHERE back.target_user_id = link.similar_user_id
          AND back.similar_user_id = link.target_user_id
    ) AS mutual
FROM neighbours link
"""

APPROX_SIMILAR_USER_PAIRS = f"""
WITH {FILTERED_RATINGS},
links AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, isbn FROM kept) QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common_books,
    count(*)::DOUBLE / (a.size + b.size - count(*)) AS jaccard
FROM links a JOIN links b ON a.isbn = b.isbn AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
"""

SIMILAR_BOOKS = f"WITH {FILTERED_RATINGS}, {_BOOK_SIMILARITIES} SELECT * FROM alike"

SIMILAR_AUTHORS = f"""
WITH {FILTERED_RATINGS}, {AUTHORS},
links AS (
    SELECT *, count(*) OVER (PARTITION BY author) AS readers
    FROM (SELECT DISTINCT user_id, author FROM kept JOIN authors USING (isbn))
)
SELECT *, row_number() OVER (
    PARTITION BY author ORDER BY round(similarity, 9) DESC, similar_author
)::INTEGER AS place
FROM (
    SELECT a.author, b.author AS similar_author, count(*) AS common_readers,
        count(*) / sqrt(max(a.readers * b.readers)) AS similarity
    FROM links a JOIN links b ON a.user_id = b.user_id AND a.author <> b.author
    GROUP BY ALL HAVING count(*) >= 2
)
QUALIFY place <= 20
"""

READ_NEXT_BOOKS = f"""
WITH {READ_NEXT_EDGES}
SELECT src AS isbn, dst AS next_isbn, count(*) AS steps,
    count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY src) AS share,
    row_number() OVER (PARTITION BY src ORDER BY count(*) DESC, dst)::INTEGER AS place
FROM edges WHERE src <> dst GROUP BY src, dst
QUALIFY place <= 5 AND steps >= 2
"""

RECOMMEND_ALL_USERS = f"""
WITH {FILTERED_RATINGS}, {_ALL_USERS}, {lists()}
SELECT target_user_id AS user_id, isbn, avg_rating, rating_count, place FROM lists
"""

RECOMMEND_ITEM_BASED = f"""
WITH {FILTERED_RATINGS}, {_BOOK_SIMILARITIES},
offers AS (
    SELECT user_id, similar_isbn AS isbn, sum(similarity) AS score, count(*) AS sources
    FROM links JOIN alike USING (isbn) GROUP BY user_id, similar_isbn
)
SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, isbn)::INTEGER AS place
FROM offers ANTI JOIN links USING (user_id, isbn)
WHERE isbn IN (SELECT isbn FROM books)
QUALIFY place <= 15
"""

EVALUATE_RECOMMENDATIONS = f"""
WITH {FILTERED_RATINGS}, {_HOLDOUT_RATINGS},
likes AS (SELECT DISTINCT user_id AS target_user_id, isbn FROM later WHERE rating BETWEEN 8 AND 10),
targets AS (SELECT DISTINCT target_user_id FROM likes), {lists()},
per_user AS (
    SELECT cutoff, target_user_id, count(*) AS liked, count(*) FILTER (place <= cutoff) AS found
    FROM (SELECT *, unnest([5, 10, 15]) AS cutoff FROM likes)
    LEFT JOIN lists USING (target_user_id, isbn)
    GROUP BY ALL
)
SELECT cutoff, count(target_user_id) AS test_users, coalesce(sum(found), 0)::BIGINT AS hits,
    sum(found)::DOUBLE / (cutoff * test_users) AS mean_precision,
    avg(found::DOUBLE / liked) AS mean_recall
FROM (SELECT unnest([5, 10, 15]) AS cutoff) LEFT JOIN per_user USING (cutoff)
GROUP BY cutoff
"""

NEIGHBOUR_COUNT_SWEEP = f"""
WITH {FILTERED_RATINGS}, {_HOLDOUT_RATINGS},
tests AS (SELECT *, unnest([5, 10, 20, 50]) AS k FROM later WHERE rating BETWEEN 0 AND 10),
targets AS (SELECT DISTINCT user_id AS target_user_id FROM tests), {neighbours(50)},
asked AS MATERIALIZED (
    SELECT k, event_id, isbn, rating AS actual, similar_user_id AS user_id
    FROM tests JOIN neighbours ON target_user_id = user_id AND place <= k
),
errors AS (
    SELECT k, event_id, avg(rating) - max(actual) AS miss
    FROM asked JOIN kept USING (user_id, isbn) GROUP BY ALL HAVING count(rating) >= 2
)
SELECT k, count(event_id) AS tests, count(miss) AS predicted, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM (SELECT unnest([5, 10, 20, 50]) AS k)
LEFT JOIN tests USING (k) LEFT JOIN errors USING (k, event_id)
GROUP BY k
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {FILTERED_RATINGS}, {_ALL_USERS}, {lists()}
SELECT isbn, readers, count(place) AS times_listed, count(*) FILTER (place = 1) AS times_first,
    count(place)::DOUBLE / nullif((SELECT count(*) FROM lists), 0) AS exposure_share
FROM (SELECT isbn, count(DISTINCT user_id) AS readers FROM kept GROUP BY isbn)
LEFT JOIN lists USING (isbn)
WHERE isbn IN (SELECT isbn FROM books) GROUP BY isbn, readers
"""

BOOK_ASSOCIATION_RULES = """
WITH items AS (SELECT DISTINCT user_id, isbn FROM ratings WHERE user_id IS NOT NULL AND isbn IS NOT NULL),
premises AS (
    SELECT *, count(*) OVER (PARTITION BY first_isbn, second_isbn) AS holders FROM (
        SELECT a.user_id, a.isbn AS first_isbn, b.isbn AS second_isbn
        FROM items a JOIN items b ON a.user_id = b.user_id AND a.isbn < b.isbn
        UNION ALL SELECT user_id, isbn, NULL FROM items
    )
    QUALIFY holders >= 20
),
rules AS (
    SELECT first_isbn, second_isbn, isbn AS then_isbn, count(*) AS support,
        count(*)::DOUBLE / max(holders) AS confidence
    FROM premises JOIN items USING (user_id)
    WHERE isbn <> first_isbn AND isbn IS DISTINCT FROM second_isbn
    GROUP BY ALL HAVING support >= 20 AND confidence >= 0.5
),
shares AS (
    SELECT isbn AS then_isbn, count(*)::DOUBLE / (SELECT count(DISTINCT user_id) FROM items) AS part
    FROM items GROUP BY isbn
)
SELECT rules.*, confidence / part AS lift FROM rules JOIN shares USING (then_isbn)
"""

NEW_BOOK_AUDIENCE = f"""
WITH {AUTHORS},
fans AS (
    SELECT author, user_id, count(DISTINCT isbn) AS liked_books FROM ratings JOIN authors USING (isbn)
    WHERE user_id NOT NULL AND rating BETWEEN 8 AND 10 GROUP BY ALL
)
SELECT isbn, author, user_id, liked_books,
    row_number() OVER (PARTITION BY isbn ORDER BY liked_books DESC, user_id)::INTEGER AS place
FROM authors JOIN fans USING (author) ANTI JOIN ratings USING (isbn, user_id)
WHERE isbn NOT NULL AND (SELECT count(rating) FROM ratings own WHERE own.isbn = authors.isbn) < 5
QUALIFY place <= 20
"""
