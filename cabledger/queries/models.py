"""Queries that fit and apply machine learning models on historical fleet data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cabledger.models import clusters, demand, fares, loss_risk
from cabledger.operators.trips import (
    aggregate_trips_with_distance,
    aggregate_trip_endpoints,
    with_end_zones,
)
from cabledger.queries import defaults
from cabledger.sources.snapshot import Snapshot


def standby_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find 20 standby points for idle vehicles, with the pickups nearest to each."""
    snapshot = Snapshot(spark, folder)
    return clusters.find_standby_points(
        with_end_zones(aggregate_trip_endpoints(snapshot.readings), snapshot.zones)
    )


def vehicle_behaviour_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vehicles into three groups, from busy to mostly idle."""
    return clusters.cluster_vehicles_by_behaviour(Snapshot(spark, folder).readings)


def fare_model(
    spark: SparkSession,
    folder: str,
    train_before: datetime = defaults.TARIFF_LEARNED_BEFORE,
) -> DataFrame:
    """Fit a fare model on trips before `train_before`, score later trips and flag overcharges."""
    return fares.check_fares(
        aggregate_trips_with_distance(Snapshot(spark, folder).readings), train_before
    )


def loss_risk_model(
    spark: SparkSession,
    folder: str,
    first_day: date = defaults.FIRST_RISK_DAY,
    last_day: date = defaults.LAST_RISK_DAY,
) -> DataFrame:
    """Return the predicted loss probability and actual outcome per vehicle-day in a date range."""
    return loss_risk.predict_losses(
        Snapshot(spark, folder)["stored_profit"], first_day, last_day
    )


def zone_demand_forecast(
    spark: SparkSession,
    folder: str,
    learn_from: datetime = defaults.DEMAND_LEARNED_FROM,
    forecast_from: datetime = defaults.FORECAST_FROM,
    forecast_until: datetime = defaults.FORECAST_UNTIL,
) -> DataFrame:
    """Return predicted and actual trip counts per zone and hour for the forecast period."""
    snapshot = Snapshot(spark, folder)
    return demand.forecast_trips(
        snapshot.zoned_readings,
        snapshot["zones"],
        learn_from,
        forecast_from,
        forecast_until,
    )
