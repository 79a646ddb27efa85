"""DuckDB reference queries for the jobs in :mod:`shelfgraph.jobs.updating`."""

from shelfgraph.jobs.shared_sql import (
    FILTERED_RATINGS,
    LISTED_TARGETS,
    MERGED_RATINGS,
    kept,
    lists,
    neighbours,
)

MERGE_RATING_EVENTS = f"WITH {MERGED_RATINGS} SELECT * FROM merged"

MERGE_BOOK_CHANGES = """
WITH winners AS (
    SELECT * FROM book_changes WHERE op IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT isbn, title, author, pub_year, publisher, changed_at AS updated_at
FROM winners WHERE op = 'put'
UNION ALL
SELECT isbn, title, author, pub_year, publisher, NULL FROM books ANTI JOIN winners USING (isbn)
"""

REFRESH_FILTERED_RATINGS = f"""
WITH {MERGED_RATINGS}
SELECT isbn, user_id, rating, count(rating) OVER (PARTITION BY isbn) AS rating_count,
    (SELECT count(ratings.rating) FROM ratings WHERE ratings.isbn = merged.isbn) < 5 AS newly_popular
FROM merged WHERE isbn IS NOT NULL QUALIFY rating_count >= 5
"""

REFRESH_RECOMMENDATIONS = f"""
WITH {MERGED_RATINGS}, {LISTED_TARGETS}, {FILTERED_RATINGS}, {lists()}, {kept("merged", "_new")}, {lists("_new")}
SELECT target_user_id, isbn, lists.place AS old_place, lists_new.place AS new_place
FROM lists FULL JOIN lists_new USING (target_user_id, isbn)
"""

ERASE_USERS = f"""
WITH remaining AS (SELECT * FROM ratings ANTI JOIN target_list USING (user_id)),
targets AS (SELECT DISTINCT user_id AS target_user_id FROM remaining WHERE user_id NOT NULL),
{FILTERED_RATINGS}, {neighbours()}, {kept("remaining", "_new")}, {neighbours(suffix="_new")},
changed AS (
    SELECT DISTINCT target_user_id
    FROM neighbours FULL JOIN neighbours_new USING (target_user_id, similar_user_id)
    WHERE neighbours.place IS NULL OR neighbours_new.place IS NULL
)
SELECT target_user_id AS user_id, similar_user_id, common_books, place
FROM changed LEFT JOIN neighbours_new USING (target_user_id)
"""
