"""K-means clustering for standby points and vehicle segmentation."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from cabledger.functions.geo import nearest
from cabledger.functions.lookup import array_literal
from cabledger.functions.money import cents
from cabledger.functions.telemetry import IDLE, has_status, is_usable
from cabledger.operators.ordering import top
from cabledger.operators.zones import UNKNOWN
from cabledger.scratch import materialize

_MAX_STARTS = 50


def find_standby_points(trips: DataFrame, k: int = 20) -> DataFrame:
    """Find standby points for idle vehicles by clustering pickup locations in known zones."""
    points = materialize(
        trips.filter(col("pickup_zone") != UNKNOWN)
        .groupBy(col("pickup_lat").alias("x"), col("pickup_lon").alias("y"))
        .agg(count("*").alias("weight"))
    )
    centres = fit_centres(points, k)
    pickup_counts = (
        points.groupBy(get(centres, _nearest(centres)).alias("centre"))
        .agg(F.sum("weight").alias("pickups"))
        .selectExpr("centre.x AS lat", "centre.y AS lon", "pickups")
    )
    return top(pickup_counts, k, "lat", "lon", most=k).withColumnRenamed(
        "position", "point_no"
    )


def cluster_vehicles_by_behaviour(
    readings: DataFrame, k: int = 3, min_readings: int = 50
) -> DataFrame:
    """Cluster vehicles by idle share and earnings per reading; group 1 is the least idle."""
    vehicles = materialize(
        readings.filter(is_usable())
        .select(
            "event_seq",
            "vehicle_id",
            has_status(IDLE).alias("idle"),
            cents().alias("cents"),
        )
        .distinct()
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("readings"),
            avg(col("idle").cast("int")).alias("idle_share"),
            (avg(zeroifnull("cents")) / 100).alias("earnings_per_reading"),
        )
        .filter(col("readings") >= min_readings)
    )
    features = {"x": "idle_share", "y": "earnings_per_reading"}
    stats = vehicles.agg(
        *(_scaling_stats(name).alias(axis) for axis, name in features.items())
    ).first()
    scaled = vehicles.withColumns(
        {
            axis: zeroifnull((col(name) - stats[axis].mean) / stats[axis].deviation)
            for axis, name in features.items()
        }
    )
    points = materialize(scaled.groupBy("x", "y").agg(count("*").alias("weight")))
    group_no = _nearest(fit_centres(points, k)) + 1
    return scaled.select("vehicle_id", *features.values(), group_no.alias("group_no"))


def fit_centres(points: DataFrame, k: int) -> Column:
    """Fit `k` centres to distinct `(x, y, weight)` points and return a sorted array of `(x, y)`.

    If there are at most `k` points, they are used directly as the centres.
    """
    centres = [tuple(point) for point in points.select("x", "y").take(k + 1)]
    if len(centres) > k:
        centres = [
            tuple(centre.tolist())
            for centre in _fit_k_means(points, k).clusterCenters()
        ]
    sorted_centres = [{"x": x, "y": y} for x, y in sorted(centres)]
    return array_literal(sorted_centres, "struct<x double, y double>")


def _fit_k_means(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying on empty clusters, which default initialisation can give on few points."""
    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        points
    )
    estimator = KMeans(k=k, weightCol="weight", maxIter=100, seed=0)
    for _ in range(_MAX_STARTS):
        model = estimator.fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
        estimator.setInitMode("random").setSeed(estimator.getSeed() + 1)
    raise RuntimeError(
        f"none of {_MAX_STARTS} starts gave {k} groups that all have points"
    )


def _nearest(centres: Column) -> Column:
    return nearest(centres, col("x"), col("y"))


def _scaling_stats(column: str) -> Column:
    """Aggregate a column's mean and standard deviation. The latter is null for a constant column."""
    stddev = when(F.min(column) < F.max(column), stddev_pop(column))
    return struct(avg(column).alias("mean"), stddev.alias("deviation"))
