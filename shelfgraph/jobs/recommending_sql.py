"""DuckDB reference queries for the jobs in :mod:`shelfgraph.jobs.recommending`."""

from shelfgraph.jobs.shared_sql import (
    AUTHORS,
    FILTERED_RATINGS,
    LISTED_TARGETS,
    RANKS,
    TITLED_RECOMMENDATIONS,
    WORKS,
    iterations,
    kept,
    lists,
)

_PIPELINE_CTES = (
    f"WITH {FILTERED_RATINGS}, {LISTED_TARGETS}, {lists()}, {TITLED_RECOMMENDATIONS}"
)

_MOST_ACTIVE = """
targets AS (
    SELECT user_id AS target_user_id FROM ratings WHERE user_id IS NOT NULL
    GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT {count}
)"""

_SCORES = """
scores AS (
    SELECT user_id, isbn, max(rating) AS score FROM kept WHERE rating BETWEEN 1 AND 10 GROUP BY ALL
)"""

_TWO_WAY_EDGES = """
edges AS (
    SELECT 0 AS graph, 'u' || user_id AS src, 'b' || isbn AS dst, 1 AS weight FROM kept
    UNION ALL SELECT 0, 'b' || isbn, 'u' || user_id, 1 FROM kept
)"""

_IS_UNREAD_AND_CATALOGUED = """
    offer.isbn IN (SELECT isbn FROM books)
    AND NOT EXISTS (SELECT 1 FROM kept WHERE user_id = target_user_id AND kept.isbn = offer.isbn)"""

RECOMMEND_BATCH = f"{_PIPELINE_CTES} SELECT * FROM titled"

RECOMMEND_SINGLE = f"""
WITH {FILTERED_RATINGS}, {_MOST_ACTIVE.format(count=1)}, {lists()}, {TITLED_RECOMMENDATIONS}
SELECT isbn, title, author, avg_rating, rating_count FROM titled
"""

RECOMMEND_FOR_MOST_ACTIVE = f"""
WITH {FILTERED_RATINGS}, {_MOST_ACTIVE.format(count=10)}, {lists()}, {TITLED_RECOMMENDATIONS} SELECT * FROM titled
"""

TARGET_HISTORY = f"""
{_PIPELINE_CTES} SELECT target_user_id, isbn, rating FROM targets JOIN kept ON user_id = target_user_id
"""

SIMILAR_USERS = f"{_PIPELINE_CTES} SELECT * FROM neighbours"

NEIGHBOUR_RATINGS = f"""
{_PIPELINE_CTES}
SELECT target_user_id, similar_user_id, isbn, rating
FROM neighbours JOIN kept ON user_id = similar_user_id
"""

UNSEEN_CANDIDATES = f"{_PIPELINE_CTES} SELECT * FROM unseen"

CANDIDATE_SCORES = f"""
{_PIPELINE_CTES}
SELECT *, EXISTS (SELECT 1 FROM books WHERE books.isbn = candidates.isbn) AS catalogued
FROM candidates
"""

ENRICHED_CANDIDATES = f"""
{_PIPELINE_CTES}
SELECT target_user_id, isbn, title, author, avg_rating, rating_count
FROM candidates JOIN books USING (isbn)
"""

RECOMMENDATIONS_SAMPLE = f"""
{_PIPELINE_CTES}
SELECT * FROM titled
ORDER BY target_user_id, avg_rating DESC, isbn, title NULLS FIRST, author NULLS FIRST LIMIT 20
"""

BATCH_COVERAGE = f"""
{_PIPELINE_CTES}
SELECT *, recommendations > 0 AS served FROM (
    SELECT t.target_user_id,
        (SELECT count(*) FROM kept WHERE user_id = t.target_user_id) AS history_rows,
        (SELECT count(*) FROM neighbours WHERE target_user_id = t.target_user_id) AS neighbours,
        (SELECT count(*) FROM candidates WHERE target_user_id = t.target_user_id) AS candidates,
        (SELECT count(*) FROM titled WHERE target_user_id = t.target_user_id) AS recommendations
    FROM targets t
)
"""

SIMILAR_USERS_COSINE = f"""
WITH {FILTERED_RATINGS}, {LISTED_TARGETS}, {_SCORES},
normed AS (SELECT *, sqrt(sum(score * score) OVER (PARTITION BY user_id)) AS norm FROM scores)
SELECT *, row_number() OVER (
    PARTITION BY target_user_id ORDER BY round(similarity, 9) DESC, similar_user_id
)::INTEGER AS place
FROM (
    SELECT target_user_id, other.user_id AS similar_user_id, count(*) AS common_books,
        sum(own.score * other.score) / max(own.norm * other.norm) AS similarity
    FROM targets
    JOIN normed own ON own.user_id = target_user_id
    JOIN normed other ON other.isbn = own.isbn AND other.user_id <> own.user_id
    GROUP BY ALL HAVING count(*) >= 2
)
QUALIFY place <= 20
"""

RECOMMEND_WEIGHTED = f"""
{_PIPELINE_CTES}, {_SCORES},
means AS (SELECT user_id, avg(score) AS mean FROM scores GROUP BY user_id),
predicted AS (
    SELECT target_user_id, isbn,
        max(own.mean) + sum(common_books * (score - theirs.mean)) / sum(common_books) AS prediction,
        count(*) AS raters
    FROM neighbours
    JOIN scores ON scores.user_id = similar_user_id
    JOIN means theirs ON theirs.user_id = similar_user_id
    JOIN means own ON own.user_id = target_user_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT *, row_number() OVER (
    PARTITION BY target_user_id ORDER BY round(prediction, 9) DESC, isbn
)::INTEGER AS place
FROM predicted offer WHERE {_IS_UNREAD_AND_CATALOGUED}
QUALIFY place <= 15
"""

RECOMMEND_WITH_FALLBACK = f"""
{_PIPELINE_CTES},
influence AS (
    SELECT isbn, round(sum(part), 9) AS inflow
    FROM (SELECT isbn, 1::DOUBLE / count(*) OVER (PARTITION BY user_id) AS part FROM kept)
    GROUP BY isbn
),
offers AS (SELECT unnest((SELECT list(target_user_id) FROM targets)) AS target_user_id, * FROM influence)
SELECT * FROM (
    SELECT target_user_id, isbn,
        row_number() OVER (
            PARTITION BY target_user_id ORDER BY lists.place NULLS LAST, inflow DESC, isbn
        )::INTEGER AS place,
        if(lists.place IS NULL, 'pagerank', 'neighbours') AS origin
    FROM offers offer LEFT JOIN lists USING (target_user_id, isbn)
    WHERE {_IS_UNREAD_AND_CATALOGUED}
)
WHERE place <= 15
"""

RECOMMEND_VARIED_AUTHORS = f"""
{_PIPELINE_CTES}, {AUTHORS}
SELECT *, row_number() OVER (PARTITION BY target_user_id ORDER BY avg_rating DESC, isbn)::INTEGER AS place
FROM (
    SELECT target_user_id, isbn, author, avg_rating, rating_count
    FROM candidates LEFT JOIN authors USING (isbn) WHERE isbn IN (SELECT isbn FROM books)
    QUALIFY author IS NULL
        OR row_number() OVER (PARTITION BY target_user_id, author ORDER BY avg_rating DESC, isbn) = 1
)
QUALIFY place <= 15
"""

EXPLAIN_RECOMMENDATIONS = f"""
{_PIPELINE_CTES},
sized AS (SELECT user_id, isbn, count(*) OVER (PARTITION BY isbn) AS book_rows FROM kept),
ties AS (
    SELECT target_user_id, similar_user_id, common_books,
        first(own.isbn ORDER BY own.book_rows, own.isbn) AS shared_isbn
    FROM neighbours
    JOIN kept theirs ON theirs.user_id = similar_user_id
    JOIN sized own ON own.user_id = target_user_id AND own.isbn = theirs.isbn
    GROUP BY ALL
)
SELECT target_user_id, isbn, similar_user_id, avg(rating) AS neighbour_rating, common_books,
    shared_isbn
FROM lists
JOIN unseen USING (target_user_id, isbn)
JOIN ties USING (target_user_id, similar_user_id)
WHERE rating IS NOT NULL GROUP BY ALL
"""

RECOMMEND_DISTINCT_WORKS = f"""
WITH {WORKS},
pooled AS (
    SELECT user_id, coalesce(work_isbn, isbn) AS isbn, rating FROM ratings LEFT JOIN works USING (isbn)
), {kept("pooled")}, {LISTED_TARGETS}, {lists()}
SELECT target_user_id, isbn AS work_isbn, avg_rating, rating_count, place FROM lists
"""

RECOMMEND_FOR_INFLUENCERS = f"""
WITH {FILTERED_RATINGS}, {_TWO_WAY_EDGES}, {RANKS},
targets AS (
    SELECT try_cast(substr(id, 2) AS BIGINT) AS target_user_id, rank AS user_rank
    FROM rank_5 WHERE id LIKE 'u%' ORDER BY round(rank, 9) DESC, target_user_id LIMIT 10
), {lists()}
SELECT target_user_id, user_rank, isbn, avg_rating, rating_count, place
FROM lists JOIN targets USING (target_user_id)
"""

_WALK_STEP = """
walk_{this} AS (
    SELECT target_user_id, id, sum(score) AS score FROM (
        SELECT target_user_id, dst AS id, 0.85::DOUBLE * score / degree AS score
        FROM walk_{last} JOIN steps ON src = id
        UNION ALL SELECT target_user_id, id, 0.15::DOUBLE FROM walk_0
    )
    GROUP BY ALL
)"""

PAGERANK_PERSONALISED = f"""
WITH {FILTERED_RATINGS}, {LISTED_TARGETS}, {_TWO_WAY_EDGES},
steps AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS degree FROM edges),
walk_0 AS (SELECT target_user_id, 'u' || target_user_id AS id, 1::DOUBLE AS score FROM targets),
{iterations(_WALK_STEP)}
SELECT *, row_number() OVER (
    PARTITION BY target_user_id ORDER BY printf('%.8e', score)::DOUBLE DESC, isbn
)::INTEGER AS place
FROM (SELECT target_user_id, substr(id, 2) AS isbn, score FROM walk_5 WHERE id LIKE 'b%') offer
WHERE {_IS_UNREAD_AND_CATALOGUED}
QUALIFY place <= 15
"""


def _build_impact_query(minimum: int) -> str:
    def count_rows(table: str, *join_keys: str) -> str:
        baseline_joins = "".join(
            f" SEMI JOIN {table}_5 USING (target_user_id, {column})"
            for column in join_keys
        )
        target_filter = "own.target_user_id = targets.target_user_id"
        return f"(SELECT count(*) FROM {table}_{minimum} own{baseline_joins} WHERE {target_filter})"

    return f"""
SELECT {minimum} AS min_ratings, target_user_id,
    (SELECT count(*) FROM kept_{minimum} WHERE user_id = target_user_id) AS history_rows,
    {count_rows("neighbours")} AS neighbours, {count_rows("candidates")} AS candidates,
    {count_rows("lists")} AS recommendations,
    {count_rows("neighbours", "similar_user_id")} AS same_neighbours, {count_rows("lists", "isbn")} AS same_books,
    isbn AS top_isbn
FROM targets LEFT JOIN (SELECT * FROM lists_{minimum} WHERE place = 1) USING (target_user_id)"""


_MIN_RATINGS_THRESHOLDS = (1, 2, 3, 5, 10, 20, 50, 100)
_THRESHOLD_CTES = ",".join(
    f"{kept(suffix=f'_{n}', minimum=n)}, {lists(f'_{n}')}"
    for n in _MIN_RATINGS_THRESHOLDS
)

MIN_SUPPORT_IMPACT = f"WITH {LISTED_TARGETS}, {_THRESHOLD_CTES} {' UNION ALL '.join(map(_build_impact_query, _MIN_RATINGS_THRESHOLDS))}"
