"""How the work of the searches grows with the input, counted in terms and jobs rather than seconds."""

import numpy as np
import pyarrow as pa
import pytest

from shelfgraph.jobs import recommending
from shelfgraph.operators import single
from shelfgraph.operators.overlap import OverlapSearch
from shelfgraph.plans.scratch import materialize
from shelfgraph.sources.dataset import read_table

pytestmark = pytest.mark.together


def generate_zipf_ratings(spark, users: int):
    """Eight made-up ratings per user, of books whose popularity falls as one over their rank."""
    popularity = 1 / np.arange(1, users // 2)
    books = np.random.default_rng(0).choice(
        len(popularity), 8 * users, p=popularity / popularity.sum()
    )
    rows = spark.createDataFrame(
        pa.table({"entity": np.arange(8 * users) // 8, "feature": books})
    )
    return materialize(
        rows.groupBy("entity", "feature").count().withColumnRenamed("count", "weight")
    )


def test_pair_terms_grow_about_linearly_on_zipf_ratings(spark):
    searches = (
        OverlapSearch(generate_zipf_ratings(spark, users), 20)
        for users in (25_000, 50_000)
    )
    fewer, more = (
        search.product.keys.selectExpr("sum(height * width)").first()[0]
        for search in searches
    )
    assert more < 2.3 * fewer


def test_one_user_is_pushed_into_the_scan_and_costs_under_half_the_jobs_of_a_batch(
    spark, small_data
):
    ratings = read_table(spark, small_data, "ratings")
    context = spark.sparkContext
    plan = (
        single.get_user_books(ratings, [42], ratings)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(user_id,42)" in plan

    def jobs_of(job, **options) -> int:
        context.setLocalProperty("spark.jobGroup.id", job.__name__)
        job(spark, small_data, **options).collect()
        context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(job.__name__))

    assert 2 * jobs_of(recommending.recommend_single) < jobs_of(
        recommending.recommend_batch
    )
