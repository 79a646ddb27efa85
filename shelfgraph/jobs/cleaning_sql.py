"""DuckDB reference queries for the jobs in :mod:`shelfgraph.jobs.cleaning`."""

from shelfgraph.jobs.shared_sql import WORKS

VALIDATE_RATINGS = """
WITH checked AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, isbn) AS copies,
        EXISTS (SELECT 1 FROM books WHERE books.isbn = ratings.isbn) AS listed
    FROM ratings
)
SELECT *, (SELECT count(*) FROM ratings) AS total_rows FROM (
    SELECT 'null_user' AS check_name, count(*) AS failed_rows FROM checked WHERE user_id IS NULL
    UNION ALL SELECT 'null_isbn', count(*) FROM checked WHERE isbn IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM checked WHERE rating IS NULL
    UNION ALL SELECT 'rating_range', count(*) FROM checked WHERE rating NOT BETWEEN 0 AND 10
    UNION ALL SELECT 'isbn_form', count(*) FROM checked
        WHERE NOT regexp_full_match(isbn, '[0-9]{9}[0-9X]')
    UNION ALL SELECT 'not_in_catalogue', count(isbn) FROM checked WHERE NOT listed
    UNION ALL SELECT 'repeated_pair', count(*) FROM checked
        WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND copies > 1
)
"""

_REPAIRS = """
WITH spellings AS (
    SELECT isbn, replace(replace(replace(isbn, ' ', ''), '-', ''), 'x', 'X') AS bare
    FROM (SELECT isbn FROM ratings UNION SELECT isbn FROM books) WHERE isbn IS NOT NULL
),
attempts AS (
    SELECT isbn, unnest(CASE
        WHEN regexp_full_match(bare, '978[0-9]{10}')
            AND list_sum([(ascii(bare[i]) - 48) * (3 - 2 * (i % 2)) FOR i IN range(1, 14)]) % 10 = 0
            THEN [bare[4:12] || ending FOR ending IN string_split('0123456789X', '')]
        WHEN length(bare) BETWEEN 7 AND 9 THEN [lpad(bare, 10, '0')]
        ELSE [bare]
    END) AS code
    FROM spellings
),
valid AS (
    SELECT isbn, code FROM attempts
    WHERE regexp_full_match(code, '[0-9]{9}[0-9X]')
      AND list_sum([(strpos('0123456789X', code[i]) - 1) * (11 - i) FOR i IN range(1, 11)]) % 11 = 0
)"""

REPAIR_ISBNS = f"""{_REPAIRS}
SELECT isbn, code AS standard_isbn,
    CASE WHEN code IS NULL THEN 'invalid' WHEN code = isbn THEN 'valid' ELSE 'repaired' END AS status,
    (SELECT count(*) FROM ratings WHERE ratings.isbn = spellings.isbn) AS rating_rows
FROM spellings LEFT JOIN valid USING (isbn)
"""

CLEAN_RATINGS = f"""{_REPAIRS}
SELECT user_id, code AS isbn, max(rating) AS rating, count(*) AS source_rows
FROM ratings JOIN valid USING (isbn)
WHERE user_id IS NOT NULL AND rating BETWEEN 0 AND 10 GROUP BY user_id, code
"""

UNCATALOGUED_POPULAR_BOOKS = """
SELECT isbn, count(rating) AS rating_count, avg(rating) AS avg_rating,
    count(DISTINCT user_id) AS readers
FROM ratings ANTI JOIN books USING (isbn)
WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(rating) >= 5
"""

DEDUPE_CATALOGUE = """
WITH variants AS (
    SELECT isbn, title, author, pub_year, publisher, count(*) AS copies
    FROM books WHERE isbn IS NOT NULL GROUP BY ALL
)
SELECT isbn, title, author, pub_year, publisher,
    (sum(copies) OVER (PARTITION BY isbn))::BIGINT AS listings,
    count(*) OVER (PARTITION BY isbn) > 1 AS conflicting
FROM variants
QUALIFY row_number() OVER (
    PARTITION BY isbn
    ORDER BY list_count([title, author, pub_year::VARCHAR, publisher]) DESC,
        title NULLS LAST, author NULLS LAST, pub_year NULLS LAST, publisher NULLS LAST
) = 1
"""

EDITION_GROUPS = f"""
WITH {WORKS}
SELECT isbn, work_isbn, count(*) OVER work AS editions,
    coalesce(sum(rating_count) OVER work, 0)::BIGINT AS work_rating_count
FROM works
LEFT JOIN (SELECT isbn, count(rating) AS rating_count FROM ratings GROUP BY isbn) USING (isbn)
WINDOW work AS (PARTITION BY work_isbn)
"""
