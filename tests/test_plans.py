"""Check the query plan properties required to scale to very large fleets."""

import re
from pathlib import Path

import pytest

import cabledger
from cabledger.operators.joins import join_aggregates
from cabledger.queries import catalog
from tests.support import data_folder, get_physical_plan


def get_query_plan(spark, name: str) -> str:
    return get_physical_plan(catalog()[name](spark, data_folder("sf0.001")))


def get_readings_scan_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each scan of the telemetry readings table."""
    read_schemas = re.findall(
        r"telemetry_readings\.parquet.*?ReadSchema: struct<(.*?)>", plan, re.DOTALL
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in read_schemas]


@pytest.mark.parametrize(
    "name, columns, shuffles",
    [
        ("assign_zone", "event_seq lat lon", 0),
        (
            "latest_per_vehicle",
            "event_seq driver_id vehicle_id lat lon status event_time",
            1,
        ),
        ("vehicle_day_earnings", "trip_id vehicle_id fare event_time", 2),
        ("zone_window_metrics", "trip_id vehicle_id lat lon status fare event_time", 2),
        ("daily_profitability", "trip_id vehicle_id lat lon fare event_time", 3),
        (
            "trip_summaries",
            "event_seq trip_id vehicle_id lat lon status fare event_time",
            2,
        ),
        ("earnings_rollup", "trip_id vehicle_id lat lon fare event_time", 3),
    ],
)
def test_plan_scans_readings_once_with_column_pruning(spark, name, columns, shuffles):
    plan = get_query_plan(spark, name)
    assert get_readings_scan_columns(plan) == [set(columns.split())]
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


@pytest.mark.parametrize(
    "name, samples", [("daily_profitability", 0), ("trip_summaries", 1)]
)
def test_building_plan_reads_zones_and_at_most_one_sample(spark, name, samples):
    sc = spark.sparkContext
    sc.setJobGroup(f"building {name}", "")
    try:
        get_query_plan(spark, name)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(f"building {name}")) == 1 + samples


def test_source_has_no_python_udfs_rdds_cross_joins_or_local_checkpoints():
    packages = (
        "functions",
        "operators",
        "models",
        "sources",
        "streaming",
        "plans",
        "queries",
    )
    modules = [
        p for n in packages for p in Path(cabledger.__file__).with_name(n).glob("*.py")
    ]
    banned_apis = re.compile(
        r"InPandas|InArrow|udf\(|\.rdd\b|crossJoin|localCheckpoint"
    )
    assert modules and not [
        path.name for path in modules if banned_apis.search(path.read_text())
    ]


def test_fare_filter_is_pushed_down(spark):
    assert re.search(
        r"PushedFilters: .*IsNotNull\(fare\)",
        get_query_plan(spark, "vehicle_day_earnings"),
    )


def test_payload_is_parsed_once(spark):
    assert get_query_plan(spark, "parse_telemetry").count("from_json(") == 1


@pytest.mark.parametrize("name", ["alert_feed", "recent_zone_windows"])
def test_top_n_queries_avoid_full_sort(spark, name):
    assert "TakeOrderedAndProject" in get_query_plan(spark, name)


def test_join_aggregates_uses_skew_join_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 50_000, numPartitions=8).selectExpr(
        "IF(id < 999, id, 0) AS key", "id"
    )

    joined_df = join_aggregates(skewed_df, skewed_df.groupBy("key").count(), ["key"])

    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined_df)
