"""Book catalogue operators. An ISBN may have several listings, and a work may have several ISBNs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.nulls import null_to_zero, all_not_null
from shelfgraph.functions.text import normalize_text
from shelfgraph.operators.support import rating_counts
from shelfgraph.plans.joins import join_for_reuse, join_lookup
from shelfgraph.plans.ordering import top_per_group
from shelfgraph.plans.scratch import materialize

DETAIL_COLUMNS = ("title", "author", "pub_year", "publisher")


def listed_isbns(books: DataFrame) -> DataFrame:
    return books.filter(all_not_null("isbn")).select("isbn").distinct()


def filter_catalogued(
    df: DataFrame, books: DataFrame, column: str = "isbn"
) -> DataFrame:
    """Return the rows of ``df`` whose ``column`` matches an ISBN in the catalogue."""
    return join_lookup(
        df, listed_isbns(books).toDF(column), column, "left_semi"
    ).select(*df.columns)


def mark_catalogued(df: DataFrame, books: DataFrame) -> DataFrame:
    """Add a ``catalogued`` flag indicating whether the row's ISBN is in the catalogue."""
    catalogued_flags = listed_isbns(books).withColumn("catalogued", F.lit(True))
    return join_lookup(df, catalogued_flags, "isbn", "left").fillna(False, "catalogued")


def with_listings(df: DataFrame, books: DataFrame, list_length: int) -> DataFrame:
    """Join materialized ``df`` to each listing's title and author, before truncation to ``list_length``.

    Listings of an ISBN are ranked by title and author. Those ranked beyond ``list_length`` cannot
    appear in the final list, so they are dropped before the join.
    """
    required_isbns = df.select("isbn").distinct()
    listings = join_lookup(
        books.select("isbn", "title", "author"), required_isbns, "isbn", "left_semi"
    )
    top_listings = top_per_group(listings, ["isbn"], ["title", "author"], list_length)
    return join_lookup(df, top_listings.drop("place"), "isbn")


def book_authors(books: DataFrame) -> DataFrame:
    """Return the first non-empty ``author`` in byte order for each ISBN."""
    books_with_author = books.filter(all_not_null("isbn") & (F.col("author") != ""))
    return books_with_author.groupBy("isbn").agg(F.min("author").alias("author"))


def with_rating_count(df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the ``rating_count`` of each row's ISBN, defaulting to 0."""
    with_counts = join_lookup(
        df, rating_counts(ratings).drop("row_count"), "isbn", "left"
    )
    return with_counts.withColumn("rating_count", null_to_zero("rating_count"))


def deduplicate_listings(books: DataFrame) -> DataFrame:
    """Return the most complete listing per ISBN, with a ``listings`` count and a ``conflicting`` flag.

    Ties are broken by the detail columns, nulls last.
    """
    null_flags = [F.col(name).isNull().cast("int") for name in DETAIL_COLUMNS]
    sort_key = F.struct(
        sum(null_flags),
        *(
            field
            for is_null, name in zip(null_flags, DETAIL_COLUMNS)
            for field in (is_null, name)
        ),
    )
    return (
        books.filter(all_not_null("isbn"))
        .groupBy("isbn")
        .agg(
            F.min(sort_key).alias("best"),
            F.max(sort_key).alias("worst"),
            F.count("*").alias("listings"),
        )
        .select(
            "isbn",
            *(f"best.{name}" for name in DETAIL_COLUMNS),
            "listings",
            (F.col("best") != F.col("worst")).alias("conflicting"),
        )
    )


def map_isbns_to_works(books: DataFrame) -> DataFrame:
    """Map each ISBN to its ``work_isbn``, the smallest ISBN with the same title and author.

    Matching normalizes Unicode form, case and whitespace. It is not transitive, so one incorrect
    listing cannot merge two works.
    """
    # Hash the key to avoid shuffling long titles. The newline separator cannot occur in either field.
    work_key = F.concat(
        normalize_text(F.col("title")), F.lit("\n"), normalize_text(F.col("author"))
    )
    listings = materialize(
        books.filter(all_not_null("isbn")).select(
            "isbn", F.unhex(F.sha2(work_key, 256)).alias("work")
        )
    )
    canonical_editions = listings.groupBy("work").agg(
        F.min("isbn").alias("first_edition")
    )
    return (
        join_lookup(listings, canonical_editions, "work", "left")
        .groupBy("isbn")
        .agg(F.min(F.coalesce("first_edition", "isbn")).alias("work_isbn"))
    )


def edition_groups(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Extend :func:`map_isbns_to_works` with each work's number of ``editions`` and total rating count."""
    editions = materialize(with_rating_count(map_isbns_to_works(books), ratings))
    work_totals = editions.groupBy("work_isbn").agg(
        F.count("*").alias("editions"), F.sum("rating_count").alias("work_rating_count")
    )
    return join_lookup(editions.drop("rating_count"), work_totals, "work_isbn").select(
        "isbn", "work_isbn", "editions", "work_rating_count"
    )


def ratings_by_work(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Replace each rating's ISBN with the canonical ISBN of its work."""
    isbn_mapping = materialize(
        map_isbns_to_works(books).filter(F.col("isbn") != F.col("work_isbn"))
    )
    return join_for_reuse(ratings, isbn_mapping, "isbn", "left").select(
        "user_id", F.coalesce("work_isbn", "isbn").alias("isbn"), "rating"
    )
