"""Nearest-neighbour search by feature overlap: users by shared books, books by shared readers.

Overlaps are computed as the product of the sparse link matrix and its transpose.
High-degree features are handled by :mod:`shelfgraph.operators.packed_links`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph.defaults import NEIGHBOURS
from shelfgraph.functions.nulls import null_to_zero
from shelfgraph.operators.crowds import Crowds
from shelfgraph.operators.packed_links import PackedLinks
from shelfgraph.plans.codes import Codes
from shelfgraph.plans.joins import join_for_reuse, join_lookup
from shelfgraph.plans.ordering import top_per_group
from shelfgraph.plans.products import SparseProduct
from shelfgraph.plans.scratch import Workspace, materialize

LINK_KEYS = ["user_id", "similar_user_id"]


def build_user_links(user_books: DataFrame) -> DataFrame:
    return user_books.selectExpr(
        "user_id as entity", "isbn as feature", "copies as weight"
    )


def _build_book_links(user_books: DataFrame) -> DataFrame:
    return user_books.selectExpr("isbn as entity", "user_id as feature", "1 as weight")


def _build_sparse_product(
    query_links: DataFrame, candidate_links: DataFrame
) -> SparseProduct:
    """Build a sparse product of packed links, with query entities as rows and candidates as columns."""

    def get_column_names(axis: str, weight_col: str) -> list[str]:
        return [
            axis,
            "key",
            weight_col,
            *(f"{axis}_{name}" for name in query_links.columns[3:]),
        ]

    return SparseProduct(
        query_links.toDF(*get_column_names("row", "weight")),
        candidate_links.toDF(*get_column_names("col", "value")),
    )


class OverlapSearch:
    """Exact top-``count`` neighbour search over materialized ``links``, for all entities or only ``owners``."""

    def __init__(
        self,
        links: DataFrame,
        count: int,
        *,
        cosine: bool = False,
        owners: DataFrame | None = None,
    ) -> None:
        packed = PackedLinks(links, sized=cosine)
        profile_links = packed.met_by_profile(
            count, ["size", "entity"] if cosine else ["entity"]
        )
        query_links, candidate_links = map(
            DataFrame.union, packed.compared_in_full(), profile_links
        )
        if owners is not None:
            query_links = join_for_reuse(
                query_links, materialize(owners), "entity", "left_semi"
            )
        self.product = _build_sparse_product(query_links, candidate_links)
        self._count = count
        self._scorer = packed.scorer(cosine=cosine)

    def best(self, min_overlap: int = 1) -> DataFrame:
        """Return the top-scoring cells per row of ``product``, with the overlap in ``support``."""
        return self.product.best_cells(
            self._count, self._scorer, min_support=min_overlap, skip_diagonal=True
        )


def user_neighbours(
    user_books: DataFrame, count: int = NEIGHBOURS, *, users: DataFrame | None = None
) -> DataFrame:
    """Return the neighbours with the most books in common, for all users or only the given ``users``.

    ``user_books`` must be materialized. Duplicate rows multiply: two rows matched with three for the
    same book count as six ``common_books``. Ties are broken by ascending user ID.
    """
    query_entities = (
        None if users is None else users.selectExpr("user_id as entity").distinct()
    )
    nearest = OverlapSearch(
        build_user_links(user_books), count, owners=query_entities
    ).best()
    return nearest.select("row", "col", "support", "place").toDF(
        *LINK_KEYS, "common_books", "place"
    )


def user_neighbours_by_join(
    queries: DataFrame,
    candidates: DataFrame,
    high_degree: Crowds,
    count: int,
    *,
    asker: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Compute :func:`user_neighbours` for the user-book rows in ``queries`` using plain joins.

    ``candidates`` must be materialized and contain every user's rows for those books. This is cheaper
    for a few users, as it processes no other books and starts no Python workers. ``asker`` is the
    query key; extra columns allow several queries per user, each with a different set of books.
    """
    queries, candidates = queries.selectExpr(
        *asker, "isbn as feature", "copies as weight"
    ), build_user_links(candidates)

    def compute_overlaps(candidate_links: DataFrame) -> DataFrame:
        return (
            join_lookup(
                candidate_links,
                queries.withColumnRenamed("weight", "own_weight"),
                "feature",
            )
            .filter("entity != user_id")
            .groupBy(*asker, F.col("entity").alias("similar_user_id"))
            .agg(F.expr("sum(weight * own_weight) as common_books"))
        )

    def compute_overlaps_with_profiles() -> DataFrame:
        high_degree_links = candidates.filter(high_degree.is_crowded())
        profiles = materialize(
            high_degree_links.groupBy("entity").agg(high_degree.profile())
        )
        query_profiles = queries.groupBy(*asker).agg(
            high_degree.profile().alias("own_profile")
        )
        representatives = high_degree.representatives(
            high_degree_links.join(profiles, "entity"), count, ["entity"]
        )
        pairs = compute_overlaps(
            candidates.filter(~high_degree.is_crowded()).unionByName(
                representatives.drop("profile")
            )
        )
        profile_overlap = null_to_zero(high_degree.overlap("own_profile", "profile"))
        return (
            join_lookup(pairs, query_profiles, asker)
            .join(
                profiles.withColumnRenamed("entity", "similar_user_id"),
                "similar_user_id",
                "left",
            )
            .select(
                *asker,
                LINK_KEYS[1],
                (F.col("common_books") + profile_overlap).alias("common_books"),
            )
        )

    pairs = (
        compute_overlaps_with_profiles()
        if high_degree.features
        else compute_overlaps(candidates)
    )
    return top_per_group(
        pairs, asker, [F.desc("common_books"), "similar_user_id"], count
    )


def mark_mutual(neighbours: DataFrame) -> DataFrame:
    """Add a ``mutual`` flag indicating whether the reverse link also exists."""
    is_mutual = (
        F.count("*").over(
            Window.partitionBy(F.least(*LINK_KEYS), F.greatest(*LINK_KEYS))
        )
        == 2
    )
    return neighbours.withColumn("mutual", is_mutual)


def _nearest_by_cosine(links: DataFrame, count: int, min_overlap: int) -> DataFrame:
    """Find cosine neighbours in materialized ``links``, encoding long entity names as integers for the shuffle."""
    codes = Codes(links.select("entity"))
    with Workspace(links.sparkSession) as workspace:
        search = OverlapSearch(
            materialize(codes.encode(links, "entity")), count, cosine=True
        )
        nearest = workspace.keep(search.best(min_overlap))
    return codes.decode(nearest, "row", "col")


def similar_books(
    user_books: DataFrame, count: int = NEIGHBOURS, *, min_readers: int = 2
) -> DataFrame:
    """Return each book's neighbours by cosine similarity of reader sets. ``user_books`` must be materialized."""
    nearest = _nearest_by_cosine(_build_book_links(user_books), count, min_readers)
    return nearest.selectExpr(
        "row as isbn",
        "col as similar_isbn",
        "support as common_readers",
        "score as similarity",
        "place",
    )


def similar_authors(
    filtered_ratings: DataFrame,
    authors: DataFrame,
    count: int = NEIGHBOURS,
    *,
    min_readers: int = 2,
) -> DataFrame:
    """Return each author's neighbours by cosine similarity of reader sets, taken across all their books."""
    with Workspace(filtered_ratings.sparkSession) as workspace:
        author_readers = join_lookup(filtered_ratings, authors, "isbn").selectExpr(
            "author as entity", "user_id as feature"
        )
        links = workspace.keep(author_readers.distinct()).withColumn("weight", F.lit(1))
    nearest = _nearest_by_cosine(links, count, min_readers)
    return nearest.selectExpr(
        "row as author",
        "col as similar_author",
        "support as common_readers",
        "score as similarity",
        "place",
    )


def books_read_together(user_books: DataFrame, min_readers: int) -> DataFrame:
    """Return ``isbn, other_isbn, common_readers`` for pairs sharing at least ``min_readers``, in both orders.

    A book's profile packs fewer than ``min_readers`` readers, so every qualifying pair also matches on
    an unpacked reader. The users with the most books thus add to counts but never generate pairs.
    """
    codes = Codes(user_books.select("isbn"))
    with Workspace(user_books.sparkSession) as workspace:
        links = materialize(codes.encode(_build_book_links(user_books), "entity"))
        packed = PackedLinks(links, most_slots=min_readers - 1)
        product = _build_sparse_product(*packed.compared_in_full())
        pairs = product.best_cells(
            None, packed.scorer(), min_support=min_readers, skip_diagonal=True
        )
        pairs = workspace.keep(pairs.select("row", "col", "support"))
    return codes.decode(pairs, "row", "col").toDF(
        "isbn", "other_isbn", "common_readers"
    )
