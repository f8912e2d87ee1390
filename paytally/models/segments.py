"""Cluster partners by commission volume and mix."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.models.linear import DECIMALS, standardize_columns
from paytally.sources.scratch import materialize

NUM_SEGMENTS = 5

_FEATURES = ("log_items", "single_share", "renewal_share", "negative_share")
_MAX_ITERATIONS = 30
# K-means has converged when every centroid moves less than this many standard deviations.
_TOLERANCE = 0.01


def build_partner_profiles(commissions: DataFrame, partners: DataFrame) -> DataFrame:
    """Build the clustering features for each registered partner.

    The features are the log item count and the shares of single-premium, renewal and negative items.
    """

    def share(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    profiles = commissions.groupBy("partner_code").agg(
        F.log(F.count("*")).alias("log_items"),
        share(F.col("frequency") == codes.SINGLE_PREMIUM).alias("single_share"),
        share(F.col("component_year") > 1).alias("renewal_share"),
        share(F.col("com_amount") < 0).alias("negative_share"),
    )
    return profiles.join(partners, "partner_code", "left_semi")


def segment_partners(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign a ``segment`` by k-means on standardized features. Segment 0 has the lowest volume.

    Centroids are initialized from the distinct feature vectors with the lowest partner code hashes,
    so the result is independent of row order and partitioning.
    """
    profiles = materialize(profiles)
    points = profiles.withColumn(
        "point", F.array(*standardize_columns(profiles, _FEATURES))
    )
    candidates = (
        points.groupBy("point")
        .agg(F.min(F.xxhash64("partner_code")).alias("lot"))
        .sort("lot")
    )
    centroids = sorted(row.point for row in candidates.take(num_segments))
    coordinates = (F.col("point")[axis] for axis in range(len(_FEATURES)))
    mean = F.array(*(F.round(F.avg(value), DECIMALS) for value in coordinates))
    for _ in range(_MAX_ITERATIONS):
        new_centroids = dict(points.groupBy(_nearest(centroids)).agg(mean).collect())
        converged = all(
            math.dist(centroids[i], centroid) < _TOLERANCE
            for i, centroid in new_centroids.items()
        )
        centroids = sorted(new_centroids.values())
        if converged:
            break
    return points.select(*profiles.columns, _nearest(centroids))


def _nearest(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid nearest to ``point``."""

    def squared_distance(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(point[{axis}] - ({value}D), 2)" for axis, value in enumerate(centroid)
        )

    distances = (
        f"CAST(array({', '.join(map(squared_distance, centroids))}) AS array<double>)"
    )
    return F.expr(
        f"int(array_position({distances}, array_min({distances})) - 1) AS segment"
    )
