"""Audience segmentation by k-means clustering on each user's views, distinct pages and active hours."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    expr,
    lit,
    log1p,
    when,
)

from hopboard.functions.clock import HOUR, floor_time
from hopboard.operators.ordered import SkewAwareWindow
from hopboard.operators.visits import filter_identified_views
from hopboard.sources.logs import read_views
from hopboard.storage import materialize

ACTIVITY_FEATURES = ("views", "unique_pages", "active_hours")
NUM_SEGMENTS = 5
# K-means has converged when at most this fraction of users would be reassigned to another segment.
REASSIGNMENT_TOLERANCE = 0.01

Centroids = list[list[float]]


def compute_activity_features(views: DataFrame) -> DataFrame:
    """Count views, distinct pages and distinct active hours for each identified user."""
    return (
        filter_identified_views(views)
        .groupBy("userid")
        .agg(
            count("*").alias("views"),
            count_distinct("pageid").alias("unique_pages"),
            count_distinct(floor_time("ts", HOUR)).alias("active_hours"),
        )
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to a row's log-scaled activity features."""

    def squared_distance(centroid: list[float]) -> Column:
        return expr(
            " + ".join(
                f"pow(log1p({name}) - {coordinate!r}D, 2)"
                for name, coordinate in zip(ACTIVITY_FEATURES, centroid, strict=True)
            )
        )

    distances = array(*map(squared_distance, centroids)).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _update_centroids(
    points: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[Centroids, int]:
    """Return the centroid of each segment and the number of users reassigned since ``previous_assignment``.

    Sums use decimals, so the means do not depend on the order in which tasks finish.
    """
    users = col("users")
    centroid = [
        F.sum(log1p(name).cast("decimal(14, 12)") * users).cast("double") / F.sum(users)
        for name in ACTIVITY_FEATURES
    ]
    reassigned_count = F.sum(
        when(col("segment") != previous_assignment, users).otherwise(0)
    )
    segment_stats = sorted(
        points.withColumn("segment", assignment)
        .groupBy("segment")
        .agg(array(*centroid), reassigned_count)
        .collect()
    )
    return [row[1] for row in segment_stats], sum(row[2] for row in segment_stats)


def segment_viewers(features: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a ``segment`` column to the materialized output of :func:`compute_activity_features`.

    Centroids are initialized from equal-sized groups ordered by views rather than at random, so the result is
    deterministic and can only improve on that split. Iterations run over distinct feature vectors, not over users.
    """
    user_count = features.count()
    ranked_users = SkewAwareWindow(features, [], ["views", "userid"]).running_sums(
        features, place=lit(1)
    )
    initial_assignment = expr(f"(place - 1) * {num_segments} div {max(user_count, 1)}")
    centroids, _ = _update_centroids(
        ranked_users.withColumn("users", lit(1)), initial_assignment, initial_assignment
    )

    points = materialize(
        features.groupBy(*ACTIVITY_FEATURES).agg(count("*").alias("users"))
    )
    assignment = lit(-1)
    while True:
        next_assignment = _nearest_centroid(centroids)
        centroids, reassigned_count = _update_centroids(
            points, next_assignment, assignment
        )
        if reassigned_count <= REASSIGNMENT_TOLERANCE * user_count:
            return features.withColumn("segment", assignment)
        assignment = next_assignment


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments, as an alternative to gender for ranking pages by audience."""
    return segment_viewers(
        materialize(compute_activity_features(read_views(spark, data_dir)))
    )
