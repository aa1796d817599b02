"""Estimate the fleet's tariff from historical fares."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regr_intercept, regr_slope, struct, when

from cabledger.functions.clock import timestamp_literal
from cabledger.operators.trips import TRIP
from cabledger.scratch import materialize


def check_fares(
    trips: DataFrame, train_before: datetime, max_ratio: float = 2.0
) -> DataFrame:
    """Fit a base fare and per-kilometre rate on trips before `train_before` and score the rest.

    A trip is `overcharged` if its fare exceeds `max_ratio` times the prediction. The least-squares
    fit is a single aggregation; it is null unless training has at least two distinct distances.
    """
    paid_trips = trips.filter("fare > 0 AND distance_km > 0")
    examples = materialize(
        paid_trips.select(*TRIP, "distance_km", "fare", "dropoff_at")
    )
    is_training = col("dropoff_at") < timestamp_literal(train_before)
    coefficients = struct(
        regr_intercept("fare", "distance_km").alias("base_fare"),
        regr_slope("fare", "distance_km").alias("per_km"),
    )
    has_variance = F.min("distance_km") < F.max("distance_km")
    tariff = examples.filter(is_training).agg(when(has_variance, coefficients)).scalar()
    return (
        examples.filter(~is_training)
        .withColumn("tariff", tariff)
        .select(*TRIP, "distance_km", "fare", "tariff.*")
        .withColumn("predicted_fare", expr("base_fare + per_km * distance_km"))
        .withColumn("overcharged", col("fare") > col("predicted_fare") * max_ratio)
    )
