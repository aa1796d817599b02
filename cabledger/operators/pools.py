"""Group vehicles that share drivers into pools, so their earnings can be evaluated together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, nullif

from cabledger.functions.money import cents, sum_cents
from cabledger.operators.graphs import connected_components
from cabledger.operators.joins import join_aggregates
from cabledger.scratch import materialize


def vehicle_pools(readings: DataFrame) -> DataFrame:
    """Return each vehicle that has had a driver, with its pool's id, size and earnings.

    The pool id is the smallest vehicle id in the pool. Empty ids create no edges, as they would
    connect the whole fleet into one pool.
    """
    vehicle_drivers = materialize(
        readings.filter(col("vehicle_id") != "")
        .groupBy("vehicle_id", nullif("driver_id", lit("")).alias("driver_id"))
        .agg(F.sum(cents()).alias("cents"))
    )
    valid_pairs = vehicle_drivers.filter(isnotnull("driver_id"))
    # Each driver is represented by one of their vehicles, so the graph has only vehicle nodes.
    anchors = valid_pairs.groupBy("driver_id").agg(F.min("vehicle_id").alias("anchor"))
    edges = join_aggregates(valid_pairs, anchors, ["driver_id"]).select(
        "vehicle_id", "anchor"
    )
    components = connected_components(edges)

    driver_counts = anchors.groupBy(col("anchor").alias("vehicle_id")).count()
    members = (
        vehicle_drivers.groupBy("vehicle_id")
        .agg(F.sum("cents").alias("cents"), count("driver_id").alias("pairings"))
        .filter("pairings > 0")
        .join(components.toDF("vehicle_id", "root"), "vehicle_id", "left")
        .withColumn("pool_id", coalesce("root", "vehicle_id"))
    )
    pools = (
        members.join(driver_counts, "vehicle_id", "left")
        .groupBy("pool_id")
        .agg(
            count("*").alias("pool_vehicles"),
            F.sum("count").alias("pool_drivers"),
            sum_cents("cents").alias("pool_earnings"),
        )
    )
    return join_aggregates(members, pools, ["pool_id"]).select(
        "vehicle_id", *pools.columns
    )
