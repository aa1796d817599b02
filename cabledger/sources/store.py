"""The serving store: five result tables written by the batch and speed layers, read by all views."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cabledger import schemas
from cabledger.functions.clock import DAY, timestamp_literal, utc_date_sql
from cabledger.operators.alerts import LONG_IDLE, UNPROFITABLE, to_log_rows
from cabledger.operators.expenses import VEHICLE_DAY_KEY
from cabledger.operators.health import OK, deduplicate_heartbeats
from cabledger.sources.tables import KeyedTable

TABLE_NAMES = ("status", "alerts", "profit", "zone_metrics", "heartbeats")

# The streaming and daily jobs write different alert types, so their writes never conflict.
_ALERT_PARTITIONS = {
    "kind": f"IF(alert_type IN ('{LONG_IDLE}', '{UNPROFITABLE}'), alert_type, 'OTHER')",
    "week": f"trunc({utc_date_sql('ifnull(sim_time, created_at)')}, 'week')",
}


class Store:
    """The serving tables under one root directory. An unwritten table reads as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._highest_alert_id = 0
        self.status = KeyedTable(
            spark, f"{path}/status", schemas.VEHICLE_STATUS, ["vehicle_id"]
        )
        self.alerts = KeyedTable(
            spark,
            f"{path}/alerts",
            schemas.ALERTS,
            ["alert_id"],
            _ALERT_PARTITIONS,
            file_order=["resolved", "alert_id"],
        )
        self.profit = KeyedTable(
            spark,
            f"{path}/profit",
            schemas.PROFIT,
            VEHICLE_DAY_KEY,
            {"report_date": "report_date"},
        )
        self.zone_metrics = KeyedTable(
            spark,
            f"{path}/zone_metrics",
            schemas.ZONE_METRICS,
            ["window_start", "zone"],
            {"window_date": utc_date_sql("window_start")},
        )
        # Partition by component so that components can write heartbeats concurrently.
        self.heartbeats = KeyedTable(
            spark,
            f"{path}/heartbeats",
            schemas.LATEST_HEARTBEATS,
            ["component"],
            {"owner": "md5(component)"},
        )

    def alerts_around(self, alert_type: str, days: Iterable[date]) -> DataFrame:
        """Read idle or loss alerts for the weeks containing `days`, pruning other partitions."""
        return self.alerts.read(
            kind=[alert_type], week={day - day.weekday() * DAY for day in days}
        )

    def append_alerts(self, alerts_df: DataFrame, now: datetime) -> None:
        """Assign new IDs to the alerts and append them to the log."""
        self.alerts.amend(to_log_rows(alerts_df, self.highest_alert_id(), now))

    def highest_alert_id(self) -> int:
        """Return the highest alert ID, with a minimum of 0.

        IDs are never deleted from the log, so only those above the cached maximum are read.
        """
        new_ids_df = self.alerts.keys().filter(col("alert_id") > self._highest_alert_id)
        self._highest_alert_id = (
            new_ids_df.agg(F.max("alert_id")).first()[0] or self._highest_alert_id
        )
        return self._highest_alert_id

    def record_beats(self, heartbeats_df: DataFrame) -> None:
        """Merge heartbeats with the stored ones, keeping the latest for each component."""
        self.heartbeats.merge(
            heartbeats_df,
            lambda stored, new: deduplicate_heartbeats(stored.unionByName(new)),
        )

    def beat(
        self, component: str, now: datetime, cycle: int, record_count: int, details: str
    ) -> None:
        """Record a component's completed cycle, overwriting its previous heartbeat."""
        columns: dict[str, Column] = {
            "component": lit(component),
            "last_seen": timestamp_literal(now),
            "status": lit(OK),
            "records_last": lit(record_count),
            "details": lit(details),
            "beat_id": lit(cycle),
        }
        self.heartbeats.rewrite(
            self._spark.range(0, 1, numPartitions=1).withColumns(columns)
        )
