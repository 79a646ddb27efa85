"""Constants and column expressions for the rating scale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0 means "read but not scored"; explicit scores range from 1 to 10, and 8 or higher counts as a like.
UNSCORED = 0
MIN_SCORE = 1
MIN_LIKE_SCORE = 8
MAX_SCORE = 10


def is_valid_rating() -> Column:
    return F.col("rating").between(UNSCORED, MAX_SCORE)


def is_score() -> Column:
    return F.col("rating").between(MIN_SCORE, MAX_SCORE)


def is_like() -> Column:
    return F.col("rating").between(MIN_LIKE_SCORE, MAX_SCORE)


def score() -> Column:
    """Return the rating if it is an explicit score, otherwise null."""
    return F.when(is_score(), F.col("rating"))


def clip_to_scores(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(float(MIN_SCORE))), F.lit(float(MAX_SCORE)))
