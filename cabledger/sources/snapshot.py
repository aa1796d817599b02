"""Snapshots: directories containing an export of every fleet table as `<name>.parquet`."""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cabledger import schemas
from cabledger.operators.expenses import normalize, filter_daily_files
from cabledger.operators.zones import ZoneMap, build_zone_map
from cabledger.parallel import run_concurrently
from cabledger.scratch import create_scratch_folder
from cabledger.sources.lake import Lake
from cabledger.sources.store import Store

TABLES = {
    "telemetry_readings": schemas.READINGS,
    "telemetry_messages": schemas.MESSAGES,
    "zones": schemas.ZONES,
    "expense_files": schemas.EXPENSE_FILES,
    "expense_rows": schemas.EXPENSE_ROWS,
    "heartbeats": schemas.HEARTBEAT_LOG,
    "stored_status": schemas.VEHICLE_STATUS,
    "stored_alerts": schemas.ALERTS,
    "stored_profit": schemas.PROFIT,
    "stored_zone_metrics": schemas.ZONE_METRICS,
    "staged_alerts": schemas.ALERTS,
    "staged_zone_metrics": {**schemas.ZONE_METRICS, "idle_ratio": schemas.RATE},
    "staged_heartbeats": {
        name: dtype
        for name, dtype in schemas.LATEST_HEARTBEATS.items()
        if name != "beat_id"
    },
}

HISTORY_LOAD = "history"


class Snapshot:
    """Read-only access to a snapshot. Jobs get scratch copies of the tables they modify."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = path

    def __getitem__(self, table: str) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(TABLES[table]))
        return reader.parquet(f"{self._path}/{table}.parquet")

    @cached_property
    def zones(self) -> ZoneMap:
        return build_zone_map(self["zones"])

    @property
    def readings(self) -> DataFrame:
        return self["telemetry_readings"]

    @property
    def zoned_readings(self) -> DataFrame:
        return self.zones.label(self.readings)

    @property
    def expenses(self) -> DataFrame:
        return normalize(self["expense_rows"])

    def expense_days(self) -> list[date]:
        """Return the sorted days that have a daily expense file."""
        days_df = filter_daily_files(self["expense_files"]).select("report_date")
        return sorted(day for (day,) in days_df.collect())

    def restore_lake(self) -> Lake:
        """Create a scratch lake containing all readings under the load ID `HISTORY_LOAD`."""
        lake = Lake(self.spark, create_scratch_folder(self.spark, "lake"))
        lake.append(self.zoned_readings, HISTORY_LOAD)
        return lake

    def restore_store(self, *tables: str) -> Store:
        """Restore the named tables (e.g. "alerts") to a scratch store, leaving the rest empty."""
        store = Store(self.spark, create_scratch_folder(self.spark, "store"))
        copy_tasks = (
            partial(getattr(store, name).rewrite, self[f"stored_{name}"])
            for name in tables
        )
        run_concurrently(self.spark, *copy_tasks)
        return store
