"""DuckDB reference query for the job in :mod:`shelfgraph.jobs.full_run`."""

from shelfgraph.jobs.shared_sql import (
    DELIVERED_BOOKS,
    DELIVERED_RATINGS,
    FILTERED_RATINGS,
    LISTED_TARGETS,
    ONE_WAY_RANKS,
    TITLED_RECOMMENDATIONS,
    lists,
)

RANK_AND_RECOMMEND_RUN = f"""
WITH ratings AS ({DELIVERED_RATINGS}), books AS ({DELIVERED_BOOKS}),
{FILTERED_RATINGS}, {ONE_WAY_RANKS}, {LISTED_TARGETS}, {lists()}, {TITLED_RECOMMENDATIONS}
SELECT 'recommendations' AS result_name, target_user_id AS user_id, isbn, title, author,
    avg_rating AS score, rating_count
FROM titled
UNION ALL SELECT 'top_books', NULL, isbn, title, author, pagerank, NULL FROM top_books
UNION ALL SELECT 'top_users', user_id, NULL, NULL, NULL, pagerank, NULL FROM top_users
"""
