"""DuckDB reference queries for the final output of the exact jobs in :mod:`shelfgraph.jobs.streams`."""

from shelfgraph.jobs.shared_sql import (
    AUTHORS,
    DELIVERED_RATINGS,
    LISTED_TARGETS,
    MERGED_RATINGS,
    kept,
    lists,
)

_DISTINCT_EVENTS = "once AS (SELECT DISTINCT * FROM rating_events)"

STREAM_RATING_FILES = f"""
SELECT isbn, count(*) AS row_count, count(rating) AS rating_count, count(rating) >= 5 AS popular
FROM ({DELIVERED_RATINGS}) WHERE isbn IS NOT NULL GROUP BY isbn
"""

STREAM_INGEST_EVENTS = f"""
WITH {_DISTINCT_EVENTS}
SELECT event_id, user_id, isbn, rating, op, received_at::DATE AS received_on,
    CASE
        WHEN user_id IS NULL OR isbn IS NULL OR rated_at IS NULL
            OR op NOT IN ('rate', 'remove') OR rating NOT BETWEEN 0 AND 10 THEN 'rejected'
        WHEN received_at > rated_at + INTERVAL 24 HOUR THEN 'late'
        ELSE 'ok'
    END AS status
FROM once
"""

STREAM_BOOK_SCORES = f"""
WITH {MERGED_RATINGS}
SELECT isbn, count(rating) AS rating_count, avg(rating) AS avg_rating
FROM merged WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(rating) > 0
"""

STREAM_POPULAR_BOOKS = f"""
WITH {_DISTINCT_EVENTS}
SELECT * FROM (
    SELECT isbn,
        (SELECT count(ratings.rating) FROM ratings WHERE ratings.isbn = once.isbn) AS stored_count,
        event_id, received_at AS reached_at
    FROM once WHERE op = 'rate' AND isbn IS NOT NULL AND rating IS NOT NULL
)
QUALIFY stored_count + row_number() OVER (PARTITION BY isbn ORDER BY reached_at, event_id) = 5
"""

STREAM_DAILY_AUTHOR_RATINGS = f"""
WITH {_DISTINCT_EVENTS}, {AUTHORS}
SELECT rated_at::DATE AS rated_on, author, count(*) AS rating_count, avg(rating) AS avg_rating
FROM once JOIN authors USING (isbn)
WHERE op = 'rate' AND rated_at IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
"""

STREAM_TRENDING_BOOKS = f"""
WITH {_DISTINCT_EVENTS},
windowed AS (
    SELECT rated_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, isbn FROM once
    WHERE op = 'rate' AND isbn IS NOT NULL AND rated_at IS NOT NULL AND rating IS NOT NULL
)
SELECT *,
    row_number() OVER (PARTITION BY window_start ORDER BY rating_count DESC, isbn)::INTEGER AS place
FROM (SELECT window_start, isbn, count(*) AS rating_count FROM windowed GROUP BY ALL)
QUALIFY place <= 100
"""

STREAM_RATING_SESSIONS = f"""
WITH {_DISTINCT_EVENTS},
marked AS (
    SELECT user_id, isbn, rated_at,
        rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) + INTERVAL 30 MINUTE
            AS opens
    FROM once WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM marked
)
SELECT user_id, min(rated_at) AS first_at, max(rated_at) AS last_at, count(*) AS event_count,
    count(DISTINCT isbn) AS book_count
FROM numbered GROUP BY user_id, sitting
"""

STREAM_UNLISTED_RATINGS = f"""
WITH {_DISTINCT_EVENTS},
listings AS (
    SELECT * FROM book_changes WHERE op = 'put'
    QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY changed_at, change_id) = 1
)
SELECT event_id, once.isbn, change_id, title,
    CASE WHEN change_id IS NOT NULL
        THEN greatest(epoch_us(changed_at) - epoch_us(rated_at), 0) // 1000000
    END AS wait_seconds
FROM once
LEFT JOIN listings ON listings.isbn = once.isbn AND changed_at <= rated_at + INTERVAL 7 DAY
WHERE once.op = 'rate' AND rated_at IS NOT NULL AND once.isbn IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM books WHERE books.isbn = once.isbn)
"""

STREAM_RECOMMENDATIONS = f"""
WITH {MERGED_RATINGS}, {kept("merged")}, {LISTED_TARGETS}, {lists()} SELECT * FROM lists
"""
