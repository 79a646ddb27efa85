"""DuckDB reference queries for the jobs in :mod:`shelfgraph.jobs.loading`."""

from shelfgraph.jobs.shared_sql import (
    DELIVERED_BOOKS,
    DELIVERED_RATINGS,
    FIELDS,
    parse_integer_field,
)

LOAD_RATING_FILES = DELIVERED_RATINGS

LOAD_CATALOGUE_FILES = DELIVERED_BOOKS

EXPORT_CATALOGUE_CSV = """
SELECT nullif(isbn, '') AS isbn, nullif(title, '') AS title, nullif(author, '') AS author,
    (SELECT count(rating) FROM ratings WHERE ratings.isbn = books.isbn) AS rating_count
FROM books
"""


def _headings_occur_once(*headers: str) -> str:
    return " AND ".join(
        f"len(list_filter(headings, lambda one: one = '{name}')) = 1"
        for name in headers
    )


def _heading_position(kind: str, header: str) -> str:
    return f"if(kind = '{kind}', list_position(headings, '{header}'), NULL)"


LOAD_DELIVERY_BY_HEADING = f"""
WITH lines AS (
    SELECT *, {FIELDS} AS fields
    FROM (
        SELECT 'rating_lines' AS source_table, * FROM rating_lines
        UNION ALL SELECT 'book_lines', * FROM book_lines
    )
),
files AS (
    SELECT source_table, file_id,
        list_transform(any_value(fields) FILTER (line_no = 1), lambda one: lower(one)) AS headings
    FROM lines GROUP BY source_table, file_id
),
kinds AS (
    SELECT *, CASE
        WHEN {_headings_occur_once("user-id", "isbn", "book-rating")} THEN 'ratings'
        WHEN {_headings_occur_once("isbn", "book-title", "book-author")} THEN 'books'
        ELSE 'refused'
    END AS kind
    FROM files
)
SELECT source_table, file_id, kind,
    {parse_integer_field(_heading_position("ratings", "user-id"), "BIGINT")} AS user_id,
    fields[list_position(headings, 'isbn')] AS isbn,
    {parse_integer_field(_heading_position("ratings", "book-rating"), "INTEGER")} AS rating,
    fields[{_heading_position("books", "book-title")}] AS title,
    fields[{_heading_position("books", "book-author")}] AS author,
    len(fields) <> len(headings)
        OR (fields[{_heading_position("ratings", "user-id")}] IS NOT NULL AND user_id IS NULL)
        OR (fields[{_heading_position("ratings", "book-rating")}] IS NOT NULL AND rating IS NULL) AS malformed
FROM lines JOIN kinds USING (source_table, file_id)
WHERE kind <> 'refused' AND line_no <> 1 AND trim(line_text, ' ') <> ''
UNION ALL
SELECT source_table, file_id, kind, NULL, NULL, NULL, NULL, NULL, true FROM kinds WHERE kind = 'refused'
"""
