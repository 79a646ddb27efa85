"""Cold-start audiences: match books with too few ratings to be recommended to fans of their author."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.nulls import null_to_zero, all_not_null
from shelfgraph.functions.ratings import is_like
from shelfgraph.operators.catalogue import book_authors
from shelfgraph.operators.support import popular_books
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.ordering import join_top_entries, number_within, top_per_group
from shelfgraph.plans.scratch import materialize


def find_book_audiences(
    ratings: DataFrame, books: DataFrame, min_ratings: int, top_n: int
) -> DataFrame:
    """Return ``isbn, author, user_id, liked_books, place`` for books with fewer than ``min_ratings`` ratings.

    Each author's fans are ranked once. A book joins only enough of that ranking to leave ``top_n`` users
    after its existing readers are excluded, which avoids a cross join of a prolific author's books and fans.
    """
    authors = materialize(book_authors(books))
    user_ratings = ratings.filter(all_not_null("user_id"))
    likes = join_lookup(user_ratings.filter(is_like()), authors, "isbn")
    fans = materialize(
        likes.groupBy("author", "user_id").agg(
            F.count_distinct("isbn").alias("liked_books")
        )
    )
    ranked_fans = number_within(
        fans, ["author"], [F.desc("liked_books"), "user_id"], "position"
    )

    new_books = materialize(
        authors.join(popular_books(ratings, min_ratings), "isbn", "left_anti")
    )
    readers = materialize(
        join_lookup(user_ratings, new_books, "isbn", "left_semi")
        .select("isbn", "user_id")
        .distinct()
    )
    reader_counts = new_books.join(readers.groupBy("isbn").count(), "isbn", "left")
    rank_limits = materialize(
        reader_counts.select(
            "isbn", "author", (null_to_zero("count") + top_n).alias("depth")
        )
    )
    candidates = join_top_entries(rank_limits, ranked_fans, within=["author"]).join(
        readers, ["isbn", "user_id"], "left_anti"
    )
    return top_per_group(candidates, ["isbn"], ["position"], top_n).select(
        "isbn", "author", "user_id", "liked_books", "place"
    )
