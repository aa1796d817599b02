"""Evaluate models on held-out data and check that it does not leak into training."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from cabledger.functions.clock import timestamp_literal
from cabledger.models import clusters, demand, fares, loss_risk
from cabledger.queries import defaults, duckdb_sql, models
from cabledger.schemas import MONEY, PROFIT
from cabledger.sources.snapshot import Snapshot
from tests.support import at, data_folder, create_dataframe, reading, readings, values

PICKUP_SCHEMA = {
    "pickup_lat": "double",
    "pickup_lon": "double",
    "pickup_zone": "string",
}


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request):
    return data_folder(request.param)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


@pytest.mark.parametrize("positions", [1, 20, 22])
def test_standby_point_count_matches_distinct_positions_up_to_limit(spark, positions):
    dense_pickups = [(0.0, 0.0, "West")] * 50 + [
        (1e-6 * n, 0.0, "West") for n in range(1, positions - 1)
    ]
    outliers = [(5.0, 5.0, "East")] * (positions > 1) + [
        (9.0, 9.0, "Unknown"),
        (None, None, None),
    ]
    points = values(
        clusters.find_standby_points(
            create_dataframe(spark, PICKUP_SCHEMA, dense_pickups + outliers)
        ),
        "pickups",
    )
    assert len(points) == min(positions, 20)
    assert sum(pickups for (pickups,) in points) == 49 + positions


def test_behaviour_clusters_are_compact_and_ordered_by_idle_ratio(spark, folder):
    _, idle_ratios, earnings, cluster_ids = zip(
        *values(models.vehicle_behaviour_groups(spark, folder))
    )
    features = np.array([idle_ratios, earnings]).T
    labels = np.array(cluster_ids) - 1
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(3)])

    assert centroids[0, 0] < centroids[1, 0] < centroids[2, 0]
    assert (
        squared_distances(scaled, centroids).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.3 * (scaled**2).sum()


def test_clustering_groups_identical_vehicles_and_ignores_duplicate_readings(spark):
    statuses = {"V1": "idle", "V2": "idle", "V3": "on_trip"}
    rows = [
        reading("08:00", s, vehicle_id=v)
        for v, s in statuses.items()
        for _ in range(50)
    ]
    duplicates = [reading("08:00", vehicle_id="V4")] * 50
    assert values(
        clusters.cluster_vehicles_by_behaviour(readings(spark, *rows, *duplicates))
    ) == [
        ("V1", 1.0, 0.0, 2),
        ("V2", 1.0, 0.0, 2),
        ("V3", 0.0, 0.0, 1),
    ]


def test_fare_model_trains_only_on_trips_before_cutoff(spark):
    schema = {"trip_id": "string", "distance_km": "double", "fare": MONEY}
    trips = [
        ("a", 1.0, 240),
        ("b", 3.0, 420),
        ("free", 9.0, 0),
        ("y", 2.0, 659),
        ("z", 2.0, 661),
    ]
    rows = ((*trip, at(f"0{hour}:00"), "V1") for hour, trip in enumerate(trips))
    trips_df = create_dataframe(
        spark, {**schema, "dropoff_at": "timestamp", "vehicle_id": "string"}, rows
    )

    assert values(
        fares.check_fares(trips_df, at("03:00")), "overcharged", "base_fare", "per_km"
    ) == [
        (False, pytest.approx(150), pytest.approx(90)),
        (True, pytest.approx(150), pytest.approx(90)),
    ]
    assert (
        values(fares.check_fares(trips_df, at("01:00")), "overcharged") == [(None,)] * 3
    )


def test_loss_risk_meets_holdout_auc_threshold_and_is_calibrated(spark, folder):
    rows = values(models.loss_risk_model(spark, folder), "is_unprofitable", "risk")
    is_loss, risk = (np.array(column) for column in zip(*rows))
    assert 0 <= risk.min() and risk.max() <= 1
    assert (
        np.sign(risk[is_loss][:, None] - risk[~is_loss][None]).mean() + 1
    ) / 2 >= 0.62
    assert risk.mean() == pytest.approx(is_loss.mean(), abs=0.08)


def test_loss_risk_has_no_leakage_from_same_or_later_days(spark):
    profit_df = Snapshot(spark, data_folder("sf0.001"))["stored_profit"]
    day = date(2026, 2, 25)
    future_df = profit_df.filter(col("report_date") >= day)
    inverted_columns = {
        "is_unprofitable": ~future_df.is_unprofitable,
        "profit": -future_df.profit,
    }
    altered_df = profit_df.filter(col("report_date") < day).union(
        future_df.withColumns(inverted_columns)
    )

    def predict_risks(df):
        predictions_df = loss_risk.predict_losses(
            df, defaults.FIRST_RISK_DAY, defaults.LAST_RISK_DAY
        )
        return dict(
            values(
                predictions_df.filter(col("report_date") == day), "vehicle_id", "risk"
            )
        )

    assert predict_risks(altered_df) == pytest.approx(predict_risks(profit_df))


def test_loss_risk_defaults_to_half_without_history(spark):
    day = date(2026, 3, 3)
    profit_df = create_dataframe(
        spark, PROFIT, [{"report_date": day, "vehicle_id": "", "is_unprofitable": True}]
    )
    assert values(loss_risk.predict_losses(profit_df, day, day), "risk") == [(0.5,)]


def test_demand_forecast_has_no_leakage_from_forecast_period(spark):
    snapshot = Snapshot(spark, data_folder("sf0.001"))
    period = (
        defaults.DEMAND_LEARNED_FROM,
        defaults.FORECAST_FROM,
        defaults.FORECAST_UNTIL,
    )

    def predict_demand(df):
        forecast = values(demand.forecast_trips(df, snapshot["zones"], *period))
        return {(hour, zone): predicted for hour, zone, _, predicted in forecast}

    readings_df = snapshot.zoned_readings
    history_only_forecast = predict_demand(
        readings_df.filter(
            col("event_time") < timestamp_literal(defaults.FORECAST_FROM)
        )
    )
    assert predict_demand(readings_df) == pytest.approx(history_only_forecast)
    assert min(history_only_forecast.values()) >= 0
