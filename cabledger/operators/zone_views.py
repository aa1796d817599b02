"""Dashboard views over stored or freshly computed hourly zone metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    max_by,
    struct,
    when,
)

from cabledger.functions.clock import HOUR, period_index, period_start
from cabledger.functions.lookup import array_literal
from cabledger.functions.money import total
from cabledger.operators.ordering import check_limit, top
from cabledger.operators.zone_metrics import zone_windows
from cabledger.schemas import MONEY, ZONE_WINDOWS
from cabledger.scratch import materialize

FRESH_HOURS = 2
MAX_WINDOW_ROWS = 200


def newest_zone_windows(
    zoned_readings: DataFrame, hours: int = FRESH_HOURS + 1
) -> DataFrame:
    """Compute exact metrics for the latest `hours` hourly windows that have readings.

    Views of recent windows return the same rows from this subset as from the full history.
    Finding the cutoff scans one column, whereas aggregating the older hours would scan seven.
    """
    cutoff = (
        zoned_readings.select(period_index("event_time", HOUR).alias("hour"))
        .distinct()
        .orderBy(desc("hour"))
        .limit(hours)
        .agg(period_start(F.min("hour"), HOUR))
    )
    return zone_windows(zoned_readings.filter(col("event_time") >= cutoff.scalar()))


def latest_windows(
    metrics: DataFrame, lookback: timedelta = FRESH_HOURS * HOUR
) -> DataFrame:
    """Return the latest window for each zone, which may still be open.

    Zones inactive for longer than `lookback` are excluded so retired zones do not appear forever.
    """
    metrics_struct = struct(
        "window_start",
        "window_end",
        "active_vehicles",
        col("trips_completed").alias("trips_per_hour"),
        "idle_ratio",
        "earnings",
    )
    latest = materialize(
        metrics.groupBy("zone")
        .agg(max_by(metrics_struct, "window_start").alias("latest"))
        .select("zone", "latest.*")
    )
    cutoff = latest.agg(F.max("window_start") - lit(lookback)).scalar()
    return latest.filter(col("window_start") >= cutoff)


def overview(fleet_snapshot: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add the count and latest-hour earnings of recently active zones to the fleet snapshot."""
    summary_struct = struct(
        count("*").alias("fresh_zones"),
        total("earnings").alias("total_earnings_latest_hour"),
    )
    summary = latest_windows(metrics).agg(summary_struct).scalar()
    return fleet_snapshot.withColumn("zones", summary).select(
        *fleet_snapshot.columns, "zones.*"
    )


def recent_windows(
    metrics: DataFrame, limit: int = 24, zone: str | None = None
) -> DataFrame:
    """Return the latest rows, optionally filtered to one zone. `limit` counts rows, not hours."""
    filtered = metrics if zone is None else metrics.filter(col("zone") == zone)
    return top(
        filtered.select(*ZONE_WINDOWS), limit, *_newest_first(), most=MAX_WINDOW_ROWS
    )


def pivot_earnings(metrics: DataFrame, limit: int = 96) -> DataFrame:
    """Pivot the latest rows' earnings for charting: one row per window, one column per zone."""
    check_limit(limit, MAX_WINDOW_ROWS)
    recent = materialize(
        metrics.select("window_start", "zone", "earnings")
        .orderBy(*_newest_first())
        .limit(limit)
    )
    zones = sorted({row.zone for row in recent.select("zone").collect()})
    # Zone names are free text, so apply them last and never resolve them as column references.
    columns = [total(when(col("zone") == zone, col("earnings"))) for zone in zones]
    pivoted = (
        recent.groupBy("window_start").agg(*columns)
        if zones
        else recent.select("window_start")
    )
    return pivoted.orderBy("window_start").toDF("window_start", *zones)


def unpivot_earnings(pivoted: DataFrame) -> DataFrame:
    """Unpivot `pivot_earnings` output to long format for consumers that need a fixed schema."""
    zones = pivoted.columns[1:]
    aliases = [f"zone_{index}" for index in range(len(zones))]
    earnings_by_zone = map_from_arrays(
        array_literal(zones, "string"), array(*aliases).cast(f"array<{MONEY}>")
    )
    return pivoted.toDF("window_start", *aliases).select(
        "window_start", explode(earnings_by_zone).alias("zone", "earnings")
    )


def _newest_first() -> tuple[Column, Column]:
    return desc("window_start"), asc("zone")
