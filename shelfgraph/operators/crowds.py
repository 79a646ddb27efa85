"""Candidate pruning for high-degree features in neighbour searches for a few target entities.

Without pruning, a target with a bestseller would be joined to all of its readers. The all-entity
search uses :mod:`shelfgraph.operators.packed_links` instead. Here, as many high-degree features as fit
in one 64-bit integer are handled separately, in plain SQL and with exact results:

* An entity's weights for these features are bit-packed into its *profile*. For a pair matched on
  another feature, the two profiles give the high-degree features' contribution to the overlap.
* For pairs that share only high-degree features, take the shared feature of lowest degree. All other
  shared features precede it in the profile. Entities with that feature and the same profile prefix
  (``kind``) rank in the same order for every target, so only the top few per prefix can reach any
  top-k list. Only these *representatives* are used as candidates.

Link tables have the columns ``entity, feature, weight`` and one row per entity and feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.nulls import null_to_zero
from shelfgraph.plans.ordering import top_per_group

# A feature is packed if it is linked to more entities than this and still fits in the profile.
# All other features are compared exhaustively.
HIGH_DEGREE_THRESHOLD = 500
PROFILE_BITS = 63


@dataclass(frozen=True)
class Crowds:
    """The packed high-degree ``features``, by descending degree, and their bit field ``widths``."""

    features: tuple
    widths: tuple[int, ...]

    @classmethod
    def find(cls, links: DataFrame, max_features: int = PROFILE_BITS) -> "Crowds":
        aggregations = F.count("*").alias("holders"), F.max("weight").alias("heaviest")
        return cls.among(links.groupBy("feature").agg(*aggregations), max_features)

    @classmethod
    def among(
        cls, feature_stats: DataFrame, max_features: int = PROFILE_BITS
    ) -> "Crowds":
        """Select the features to pack from their degrees (``holders``) and maximum weights (``heaviest``)."""
        high_degree = feature_stats.filter(
            F.col("holders") > HIGH_DEGREE_THRESHOLD
        ).orderBy(F.desc("holders"), "feature")
        features, widths = [], []
        for feature, max_weight in high_degree.select("feature", "heaviest").take(
            min(max_features, PROFILE_BITS)
        ):
            if sum(widths) + max_weight.bit_length() <= PROFILE_BITS:
                features.append(feature)
                widths.append(max_weight.bit_length())
        return cls(tuple(features), tuple(widths))

    @property
    def _offsets(self) -> list[int]:
        return list(accumulate(self.widths, initial=0))[:-1]

    def _unit(self) -> Column:
        """Return ``1 << offset`` for the bit field of a link's feature, or null if it is not packed."""
        if not self.features:
            return F.lit(None).cast("long")
        multipliers = F.lit([1 << offset for offset in self._offsets]).cast(
            "array<long>"
        )
        return F.try_element_at(
            F.map_from_arrays(F.lit(list(self.features)), multipliers), F.col("feature")
        )

    def is_crowded(self) -> Column:
        return F.col("feature").isin(*self.features)

    def profile(self) -> Column:
        """Return an aggregate expression that packs an entity's link weights into its ``profile``."""
        return null_to_zero(F.sum(F.col("weight") * self._unit())).alias("profile")

    def overlap(self, left_col: str, right_col: str) -> Column:
        """Return the dot product of the weights packed in two profile columns."""

        def weight_sql(profile_col: str, offset: int, width: int) -> str:
            return f"(shiftright({profile_col}, {offset}) & {(1 << width) - 1}L)"

        fields = zip(self._offsets, self.widths)
        products = [
            f"{weight_sql(left_col, *field)} * {weight_sql(right_col, *field)}"
            for field in fields
        ]
        return F.expr(" + ".join(["0L", *products]))

    def representatives(
        self, profiled_links: DataFrame, count: int, tie_breakers: Sequence[str]
    ) -> DataFrame:
        """Return the packed-feature links whose entities can rank in a target's top ``count``.

        Input links must include their entity's profile. Output weights are 0, as the profiles include them.
        """
        packed_links = profiled_links.filter(self.is_crowded()).withColumn(
            "kind", F.col("profile") % self._unit()
        )
        # Keep one extra row, since the target itself may rank among the top of its own group.
        top_links = top_per_group(
            packed_links,
            ["feature", "kind"],
            [F.desc("weight"), *tie_breakers],
            count + 1,
        )
        return top_links.withColumn("weight", F.lit(0)).select(*profiled_links.columns)
