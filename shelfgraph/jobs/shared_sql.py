"""Common table expressions (CTEs) shared by the DuckDB reference queries.

Each ``<topic>_sql`` module defines its jobs' expected output, favouring clarity over performance.
The tests compare job output against these queries.
"""


def kept(source: str = "ratings", suffix: str = "", minimum: int = 5) -> str:
    """Build the ``kept`` CTE: rows with a non-null user whose book has at least ``minimum`` ratings."""
    return f"""
kept{suffix} AS (
    SELECT user_id, isbn, rating FROM {source}
    WHERE user_id IS NOT NULL
      AND isbn IN (SELECT isbn FROM {source} GROUP BY isbn HAVING count(rating) >= {minimum})
)"""


def neighbours(top_k: int = 20, suffix: str = "") -> str:
    """Build the ``neighbours`` CTE: the ``top_k`` most similar users in ``kept`` for each of ``targets``."""
    return f"""
neighbours{suffix} AS (
    SELECT *, row_number() OVER (
        PARTITION BY target_user_id ORDER BY common_books DESC, similar_user_id
    )::INTEGER AS place
    FROM (
        SELECT target_user_id, other.user_id AS similar_user_id, count(*) AS common_books
        FROM targets
        JOIN kept{suffix} own ON own.user_id = target_user_id
        JOIN kept{suffix} other ON other.isbn = own.isbn AND other.user_id <> own.user_id
        GROUP BY ALL
    )
    QUALIFY place <= {top_k}
)"""


def lists(suffix: str = "") -> str:
    """Build the ``neighbours``, ``unseen``, ``candidates`` and ``lists`` CTEs for ``targets``."""
    return f"""{neighbours(suffix=suffix)},
unseen{suffix} AS (
    SELECT target_user_id, similar_user_id, isbn, rating
    FROM neighbours{suffix} JOIN kept{suffix} theirs ON theirs.user_id = similar_user_id
    WHERE NOT EXISTS (
        SELECT 1 FROM kept{suffix} own WHERE own.user_id = target_user_id AND own.isbn = theirs.isbn
    )
),
candidates{suffix} AS (
    SELECT target_user_id, isbn, avg(rating) AS avg_rating, count(rating) AS rating_count
    FROM unseen{suffix} GROUP BY ALL HAVING count(rating) >= 2
),
lists{suffix} AS (
    SELECT *, row_number() OVER (
        PARTITION BY target_user_id ORDER BY avg_rating DESC, isbn
    )::INTEGER AS place
    FROM candidates{suffix} WHERE isbn IN (SELECT isbn FROM books)
    QUALIFY place <= 15
)"""


def iterations(template: str, count: int = 5) -> str:
    """Unroll ``template`` ``count`` times, with ``{this}`` and ``{last}`` as the current and previous index."""
    return ",".join(template.format(this=i, last=i - 1) for i in range(1, count + 1))


FILTERED_RATINGS = kept()

LISTED_TARGETS = """
targets AS (SELECT DISTINCT user_id AS target_user_id FROM target_list WHERE user_id IS NOT NULL)"""

TITLED_RECOMMENDATIONS = """
titled AS (
    SELECT target_user_id, isbn, title, author, avg_rating, rating_count
    FROM candidates JOIN books USING (isbn)
    QUALIFY row_number() OVER (
        PARTITION BY target_user_id
        ORDER BY avg_rating DESC, isbn, title NULLS FIRST, author NULLS FIRST
    ) <= 15
)"""

AUTHORS = """
authors AS (SELECT isbn, min(author) AS author FROM books WHERE author <> '' GROUP BY isbn)"""

WORKS = r"""
spellings AS (
    SELECT isbn,
        trim(regexp_replace(upper(nfc_normalize(title)), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS title,
        trim(regexp_replace(upper(nfc_normalize(author)), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS writer
    FROM books WHERE isbn IS NOT NULL
),
works AS (
    SELECT a.isbn, min(coalesce(b.isbn, a.isbn)) AS work_isbn
    FROM spellings a LEFT JOIN (SELECT * FROM spellings WHERE title <> '' AND writer <> '') b
        ON a.title = b.title AND a.writer = b.writer
    GROUP BY a.isbn
)"""

VALID_EVENTS = """
usable AS (
    SELECT * FROM rating_events
    WHERE op IN ('rate', 'remove')
      AND user_id IS NOT NULL AND isbn IS NOT NULL AND rated_at IS NOT NULL
)"""

MERGED_RATINGS = f"""{VALID_EVENTS},
winners AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY rated_at DESC, event_id DESC) = 1
),
merged AS (
    SELECT user_id, isbn, rating, rated_at AS updated_at FROM winners WHERE op = 'rate'
    UNION ALL
    SELECT user_id, isbn, rating, NULL FROM ratings ANTI JOIN winners USING (user_id, isbn)
)"""

READ_NEXT_EDGES = """
edges AS (
    SELECT 0 AS graph, isbn AS src,
        lead(isbn) OVER (PARTITION BY user_id ORDER BY rated_at, event_id) AS dst, 1 AS weight
    FROM (SELECT DISTINCT * FROM rating_events)
    WHERE op = 'rate' AND user_id IS NOT NULL AND isbn IS NOT NULL AND rated_at IS NOT NULL
    QUALIFY dst IS NOT NULL
)"""

_RANK_STEP = """
rank_{this} AS (
    SELECT graph, id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(inflow, 0) AS rank
    FROM rank_0 LEFT JOIN (
        SELECT shares.graph, dst AS id, sum(rank * part) AS inflow
        FROM shares JOIN rank_{last} sender ON sender.id = src AND sender.graph = shares.graph
        GROUP BY ALL
    ) USING (graph, id)
)"""


def build_pagerank_sql(
    vertices: str = "SELECT graph, src AS id FROM edges UNION SELECT graph, dst FROM edges",
) -> str:
    """Build CTEs for five PageRank iterations over ``edges (graph, src, dst, weight)``, per ``graph``."""
    return f"""
shares AS (
    SELECT graph, src, dst,
        coalesce(weight::DOUBLE / nullif(sum(weight) OVER (PARTITION BY graph, src), 0), 0) AS part
    FROM edges
),
rank_0 AS (SELECT graph, id, 1::DOUBLE AS rank FROM ({vertices})),{iterations(_RANK_STEP)},
ranks AS (SELECT graph, id, rank / avg(rank) OVER (PARTITION BY graph) AS pagerank FROM rank_5)"""


RANKS = build_pagerank_sql()

ONE_WAY_RANKS = f"""
edges AS (SELECT 0 AS graph, 'u' || user_id AS src, 'b' || isbn AS dst, 1 AS weight FROM kept),
{RANKS},
book_ranks AS (SELECT substr(id, 2) AS isbn, pagerank FROM ranks WHERE id LIKE 'b%'),
user_ranks AS (
    SELECT try_cast(substr(id, 2) AS BIGINT) AS user_id, pagerank FROM ranks WHERE id LIKE 'u%'
),
top_books AS (
    SELECT isbn, title, author, pagerank FROM book_ranks JOIN books USING (isbn)
    ORDER BY round(pagerank, 9) DESC, isbn, title NULLS FIRST, author NULLS FIRST LIMIT 100
),
top_users AS (SELECT * FROM user_ranks ORDER BY round(pagerank, 9) DESC, user_id LIMIT 100)"""


FIELDS = r"""list_transform(
    regexp_extract_all(';' || line_text, ';("(?:[^"\\]|\\.)*"?|[^;]*)', 1),
    lambda field: nullif(
        CASE WHEN field LIKE '"%'
            THEN regexp_replace(regexp_extract(field, '"((?:[^"\\]|\\.)*)', 1), '\\(.)', '\1', 'g')
            ELSE field
        END, '')
)"""


def _fields(table: str) -> str:
    """Build a subquery that splits archived lines into fields, skipping headers and blank lines."""
    return f"(SELECT {FIELDS} AS fields FROM {table} WHERE line_no <> 1 AND trim(line_text, ' ') <> '')"


def parse_integer_field(position: int | str, sql_type: str) -> str:
    field = f"fields[{position}]"
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), try_cast({field} AS {sql_type}), NULL)"


DELIVERED_RATINGS = f"""
SELECT {parse_integer_field(1, "BIGINT")} AS user_id, fields[2] AS isbn, {parse_integer_field(3, "INTEGER")} AS rating,
    len(fields) <> 3
        OR (fields[1] IS NOT NULL AND user_id IS NULL)
        OR (fields[3] IS NOT NULL AND rating IS NULL) AS malformed
FROM {_fields("rating_lines")}"""

DELIVERED_BOOKS = f"""
SELECT fields[1] AS isbn, fields[2] AS title, fields[3] AS author,
    {parse_integer_field(4, "INTEGER")} AS pub_year, fields[5] AS publisher,
    len(fields) <> 5 OR (fields[4] IS NOT NULL AND pub_year IS NULL) AS malformed
FROM {_fields("book_lines")}"""
