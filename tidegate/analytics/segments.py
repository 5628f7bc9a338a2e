"""User segmentation by hourly activity profile."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    get,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tidegate.functions.constants import array_literal
from tidegate.plans.scratch import Stored

HOURS_PER_DAY = 24

Centroids = Mapping[int, list[float]]

_PROFILE_TYPE = "array<double>"
_CONVERGENCE_THRESHOLD = 0.01
_DISTANCE_EPSILON = 1e-18


def build_hourly_profiles(actions: DataFrame) -> DataFrame:
    """Return each non-null user's record count, earliest peak hour, and sparse hourly activity ``shares``."""
    hourly = (
        actions.dropna(subset="user_id")
        .groupBy("user_id", F.hour("event_time").alias("hour"))
        .count()
    )
    by_hour = sort_array(collect_list(struct("hour", "count")))
    users = (
        hourly.repartition("user_id")
        .groupBy("user_id")
        .agg(F.sum("count").alias("records"), by_hour.alias("hours"))
    )
    counts = col("hours.count")
    peak_hour = get(
        "hours.hour", (array_position(counts, array_max(counts)) - 1).cast("int")
    )
    shares = transform(
        "hours",
        lambda entry: struct(
            entry["hour"].alias("hour"),
            (entry["count"] / col("records")).alias("share"),
        ),
    )
    return users.select(
        "user_id", "records", peak_hour.alias("peak_hour"), shares.alias("shares")
    )


def cluster_profiles(profiles: DataFrame, k: int = 4) -> tuple[DataFrame, DataFrame]:
    """Run k-means on the output of :func:`build_hourly_profiles`.

    Return the profiles with ``cluster_id`` and ``distance`` added, and each cluster's centroid.

    Clusters are initialised by bucketing users by peak hour. This makes the result deterministic and, since no
    iteration increases the cost, at least as compact as that bucketing. Iteration stops once at most 1% of users
    would be reassigned.
    """
    stored = Stored(profiles)
    assignment = floor(col("peak_hour") * k / HOURS_PER_DAY).cast("int")
    centroids, _ = _compute_centroids(stored.df, assignment, assignment)
    while centroids:
        candidates = _reseed_empty_cluster(stored.df, centroids, k)
        new_assignment = _nearest_cluster_id(candidates)["cluster_id"]
        new_centroids, reassigned_count = _compute_centroids(
            stored.df, new_assignment, assignment
        )
        if (
            len(candidates) == len(centroids)
            and reassigned_count <= _CONVERGENCE_THRESHOLD * stored.rows
        ):
            break
        assignment = new_assignment
        centroids = new_centroids
    assigned = stored.df.withColumn("cluster_id", assignment)
    cluster_ids = profiles.sparkSession.range(k, numPartitions=1).select(
        col("id").cast("int").alias("cluster_id")
    )
    return (
        assigned.withColumn("distance", sqrt(_squared_distance(centroids))),
        cluster_ids.withColumn("hourly_shares", _assigned_centroid(centroids)).dropna(),
    )


def _compute_centroids(
    profiles: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[Centroids, int]:
    """Return each cluster's centroid and the number of users reassigned since ``previous_assignment``."""
    is_first_entry = col("place") == 0
    totals = (
        profiles.withColumns(
            {"cluster_id": assignment, "previous": previous_assignment}
        )
        .select("cluster_id", "previous", posexplode("shares").alias("place", "entry"))
        .groupBy("cluster_id", "entry.hour")
        .agg(
            F.sum("entry.share").alias("shares"),
            count_if(is_first_entry).alias("users"),
            count_if(is_first_entry & (col("cluster_id") != col("previous"))).alias(
                "moved"
            ),
        )
        .collect()
    )
    centroids = {row.cluster_id: [0.0] * HOURS_PER_DAY for row in totals}
    sizes = {
        cluster_id: sum(row.users for row in totals if row.cluster_id == cluster_id)
        for cluster_id in centroids
    }
    for row in totals:
        centroids[row.cluster_id][row.hour] = row.shares / sizes[row.cluster_id]
    return centroids, sum(row.moved for row in totals)


def _nearest_cluster_id(centroids: Centroids) -> Column:
    """Return a struct holding the nearest centroid's ``cluster_id``.

    The profile's squared norm is the same for every centroid, so it is omitted from the distance.
    """

    def distance_score(centroid: list[float]) -> Column:
        values = array_literal(centroid, _PROFILE_TYPE)
        squared_norm = lit(sum(value * value for value in centroid))
        return aggregate(
            "shares",
            squared_norm,
            lambda acc, entry: acc - 2 * entry["share"] * values[entry["hour"]],
        )

    candidates = [
        struct(
            distance_score(centroid).alias("remoteness"),
            lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, centroid in centroids.items()
    ]
    return array_min(array(*candidates))


def _dense_profile() -> Column:
    shares = map_from_entries("shares")
    return transform(
        sequence(lit(0), lit(HOURS_PER_DAY - 1)),
        lambda hour: coalesce(shares[hour], lit(0.0)),
    )


def _assigned_centroid(centroids: Centroids) -> Column:
    cases = (
        when(col("cluster_id") == cluster_id, array_literal(mean, _PROFILE_TYPE))
        for cluster_id, mean in centroids.items()
    )
    return coalesce(*cases, lit(None).cast(_PROFILE_TYPE))


def _squared_distance(centroids: Centroids) -> Column:
    squared_diffs = zip_with(
        _dense_profile(), _assigned_centroid(centroids), lambda x, y: (x - y) * (x - y)
    )
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _reseed_empty_cluster(
    profiles: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Reseed the first empty cluster, if any, with the profile farthest from its nearest centroid."""
    empty_ids = sorted(set(range(k)) - set(centroids))
    if not empty_ids:
        return centroids
    distance = _squared_distance(centroids)
    assigned = profiles.withColumn(
        "cluster_id", _nearest_cluster_id(centroids)["cluster_id"]
    )
    [((max_distance, profile),)] = assigned.agg(
        F.max(struct(distance, _dense_profile()))
    ).collect()
    return (
        {**centroids, empty_ids[0]: profile}
        if max_distance > _DISTANCE_EPSILON
        else centroids
    )
