"""Full-history jobs that rebuild a lost store or apply new zone boundaries.

Stop the streaming job while they run. Each step is idempotent, so rerun after an interruption.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cabledger.functions.clock import HOUR, timestamp_literal, utc_date
from cabledger.functions.money import cents, sum_cents
from cabledger.operators.alerts import loss_alerts, backfill_idle_alerts
from cabledger.operators.expenses import normalize
from cabledger.operators.idle_spells import (
    IDLE_LIMIT,
    find_long_idle_periods,
    rebuild_status_from_history,
)
from cabledger.operators.profit import to_profit_table_rows, daily_profit_with_zone
from cabledger.operators.zone_metrics import zone_windows
from cabledger.operators.zones import ZoneMap
from cabledger.parallel import run_concurrently
from cabledger.scratch import materialize
from cabledger.sources.lake import Lake
from cabledger.sources.landing import LandingFolder
from cabledger.sources.store import Store
from cabledger.sources.tables import KeyedTable


def rebuild_store(
    lake: Lake,
    landing: LandingFolder,
    store: Store,
    now: datetime,
    window: timedelta = HOUR,
    idle_limit: timedelta = IDLE_LIMIT,
) -> None:
    """Rebuild status, zone metrics, profit and the alert log from only the lake and expense files.

    Readings, including late ones, are processed in event-time order. Profit covers the days with
    an expense file. Unchanged rows keep their timestamps, and existing alerts keep their IDs.
    """
    readings, days = lake.read(), landing.days()

    def upsert_changes(table: KeyedTable, df: DataFrame, timestamp_col: str) -> None:
        existing = table.read().drop(timestamp_col)
        table.upsert(
            df.select(*existing.columns)
            .subtract(existing)
            .withColumn(timestamp_col, timestamp_literal(now))
        )

    def write_profit_and_loss_alerts() -> None:
        profit = materialize(
            daily_profit_with_zone(lake.read(days), normalize(landing.rows(days)))
        )
        upsert_changes(store.profit, to_profit_table_rows(profit, now), "computed_at")
        store.append_alerts(loss_alerts(profit, store.alerts.read()), now)

    def write_idle_alerts() -> None:
        idle_periods = materialize(
            find_long_idle_periods(readings, idle_limit, place=("zone",))
        )
        store.append_alerts(
            backfill_idle_alerts(idle_periods, store.alerts.read()), now
        )

    run_concurrently(
        lake.spark,
        lambda: upsert_changes(
            store.status, rebuild_status_from_history(readings), "updated_at"
        ),
        lambda: upsert_changes(
            store.zone_metrics, zone_windows(readings, window), "updated_at"
        ),
        write_profit_and_loss_alerts,
        write_idle_alerts,
    )


def rezone(
    lake: Lake, store: Store, zones: ZoneMap, now: datetime, window: timedelta = HOUR
) -> DataFrame:
    """Relabel every lake reading with a new zone map and recompute metrics for the lake's dates.

    Metrics for zones left without readings are deleted. Returns one row per date and zone with
    reading counts and earnings before and after, readings moved in and out, and hours with metrics.
    """
    before = lake.read()
    lake.rewrite(zones.label)
    after = lake.read()
    store.zone_metrics.rewrite(
        zone_windows(after, window).withColumn("updated_at", timestamp_literal(now))
    )
    return _compare_zone_assignments(
        zones.label(before, name="new_zone"), after, store.zone_metrics.read()
    )


def _compare_zone_assignments(
    before: DataFrame, after: DataFrame, metrics: DataFrame
) -> DataFrame:
    keys = ["event_date", "zone"]
    moved_expr = "IF(zone = new_zone, 0, readings)"
    stack_expr = f"""stack(2, zone, readings, cents, 0L, {moved_expr}, new_zone, 0L, 0L, {moved_expr}, 0L)
               AS (zone, readings_before, cents, moved_in, moved_out)"""
    totals_before = (
        before.groupBy(*keys, "new_zone")
        .agg(count("*").alias("readings"), F.sum(cents()).alias("cents"))
        .selectExpr("event_date", stack_expr)
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("readings_before", "moved_in", "moved_out")
            ),
            sum_cents("cents").alias("earnings_before"),
        )
    )
    totals_after = after.groupBy(*keys).agg(
        count("*").alias("readings_after"), sum_cents(cents()).alias("earnings_after")
    )
    hour_counts = metrics.groupBy(
        utc_date("window_start").alias("event_date"), "zone"
    ).count()
    count_cols = ("readings_before", "readings_after", "moved_in", "moved_out")
    return (
        totals_before.join(totals_after, keys, "full")
        .join(hour_counts.withColumnRenamed("count", "metric_hours"), keys, "left")
        .select(*keys, *count_cols, "earnings_before", "earnings_after", "metric_hours")
        .fillna(0)
    )
