"""Transition graph linking each book to the next one rated by the same user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.nulls import all_not_null
from shelfgraph.plans.ordering import number_rows, top_per_group
from shelfgraph.plans.scratch import materialize


def read_next_edges(events: DataFrame) -> DataFrame:
    """Return one ``src, dst`` edge for each pair of consecutive ratings by a user.

    Events are numbered across partitions and self-joined to their successors. This avoids skew: a window
    partitioned by user would put all of a very active user's events into a single task.
    """
    sort_cols = ["user_id", "rated_at", "event_id"]
    rating_events = events.filter(
        (F.col("op") == "rate") & all_not_null("user_id", "isbn", "rated_at")
    )
    numbered = number_rows(
        rating_events.select(*sort_cols, "isbn").distinct(), sort_cols, "number"
    )
    predecessors = numbered.selectExpr("user_id", "number + 1 as number", "isbn as src")
    successors = numbered.selectExpr("user_id", "number", "isbn as dst")
    return predecessors.join(successors, ["user_id", "number"]).select("src", "dst")


def get_top_successors(edges: DataFrame, top_n: int, min_transitions: int) -> DataFrame:
    """Return each book's most frequent successors and their ``share`` of its transitions, excluding self-loops."""
    transitions = materialize(
        edges.filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("steps"))
    )
    outgoing_totals = transitions.groupBy("src").agg(F.sum("steps").alias("all_steps"))
    top = top_per_group(
        transitions.filter(F.col("steps") >= min_transitions),
        ["src"],
        [F.desc("steps"), "dst"],
        top_n,
    )
    return top.join(outgoing_totals, "src").selectExpr(
        "src as isbn",
        "dst as next_isbn",
        "steps",
        "steps / all_steps as share",
        "place",
    )
