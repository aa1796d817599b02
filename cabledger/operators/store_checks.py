"""Serving store checks for internal consistency, drift from the lake and database constraints.

Upserts never delete and alerts are never retracted, so over time the store drifts from what a
recomputation would produce. These checks are read-only and only report discrepancies.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnull,
    length,
    lit,
    struct,
    when,
)

from cabledger.functions.clock import day_start, format_utc_timestamp
from cabledger.functions.telemetry import IDLE, STATUSES, has_status
from cabledger.operators.alerts import (
    SEVERITIES,
    UNPROFITABLE,
    exceeds_idle_limit,
    open_idle_alerts,
)
from cabledger.operators.audits import (
    DEGREES_LIMIT,
    MARGIN_LIMIT,
    MAX_ID_LENGTH,
    find_rule_violations,
)
from cabledger.operators.expenses import VEHICLE_DAY_KEY
from cabledger.schemas import MONEY, PROFIT_REPORT

_AMOUNT_LIMIT = 10**10
_INT_RANGE = (-(2**31), 2**31 - 1)


@dataclass(frozen=True)
class Constraints:
    """Table constraints: a unique `key`, string `widths`, numeric `limits` and value `domains`.

    Only the `optional` columns are nullable, and the `integers` columns must fit in 32 bits.
    """

    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    limits: Mapping[str, int] = field(default_factory=dict)
    integers: tuple[str, ...] = ()
    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per `row_key` (the key as a string) and violated `rule`."""
        required = (name for name in df.columns if name not in self.optional)
        rules = {
            **{f"{name}_null": isnull(name) for name in required},
            **{f"{name}_too_long": length(name) > n for name, n in self.widths.items()},
            **{
                f"{name}_out_of_range": F.abs(name) >= n
                for name, n in self.limits.items()
            },
            **{
                f"{name}_out_of_range": ~col(name).between(*_INT_RANGE)
                for name in self.integers
            },
            **{
                f"{name}_unknown": ~col(name).isin(*allowed)
                for name, allowed in self.domains.items()
            },
        }
        keyed = df.withColumn("row_key", concat_ws(" / ", *self._key_text(df)))
        duplicate_keys = keyed.groupBy("row_key").count().filter("count > 1")
        key_violations = duplicate_keys.select("row_key", lit("duplicate_key"))
        return (
            find_rule_violations(keyed, rules, "row_key")
            .union(key_violations)
            .distinct()
        )

    def _key_text(self, df: DataFrame) -> list[Column]:
        timestamp_columns = {name for name, dtype in df.dtypes if dtype == "timestamp"}
        return [
            format_utc_timestamp(name) if name in timestamp_columns else col(name)
            for name in self.key
        ]


# Table constraints of a serving database that mirrors the store.
SERVING_CONSTRAINTS = {
    "status": Constraints(
        key=("vehicle_id",),
        optional=("driver_id", "zone", "status", "lat", "lon", "idle_since"),
        widths={"vehicle_id": MAX_ID_LENGTH, "driver_id": MAX_ID_LENGTH, "zone": 20},
        limits={"lat": DEGREES_LIMIT, "lon": DEGREES_LIMIT},
        domains={"status": STATUSES},
    ),
    "alerts": Constraints(
        key=("alert_id",),
        optional=("vehicle_id", "zone", "sim_time"),
        widths={"alert_type": 30, "vehicle_id": MAX_ID_LENGTH, "zone": 20},
        integers=("alert_id",),
        domains={"severity": SEVERITIES},
    ),
    "profit": Constraints(
        key=("report_date", "vehicle_id"),
        optional=("distance_covered", "profit_margin"),
        widths={"vehicle_id": MAX_ID_LENGTH},
        limits={
            "earnings": _AMOUNT_LIMIT,
            "distance_covered": 10**8,
            "fuel_cost": _AMOUNT_LIMIT,
            "maintenance_cost": _AMOUNT_LIMIT,
            "total_cost": _AMOUNT_LIMIT,
            "profit": _AMOUNT_LIMIT,
            "profit_margin": MARGIN_LIMIT,
        },
        integers=("trips",),
    ),
    "zone_metrics": Constraints(
        key=("window_start", "zone"),
        widths={"zone": 20},
        limits={"idle_ratio": 10, "earnings": _AMOUNT_LIMIT},
        integers=(
            "active_vehicles",
            "on_trip_events",
            "idle_events",
            "enroute_events",
            "trips_completed",
        ),
    ),
    "heartbeats": Constraints(
        key=("component",),
        optional=("records_last", "details"),
        widths={"component": 40, "status": 10},
        integers=("records_last",),
    ),
}


def find_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the table, key and violated rule of rows that a serving database would reject."""
    violations = (
        SERVING_CONSTRAINTS[name]
        .violations(df)
        .select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, violations)


def audit_alert_log(
    alert_log: DataFrame, vehicle_status: DataFrame, profit: DataFrame
) -> DataFrame:
    """Find violations of the one-alert-per-condition rule, with the alert count in `alerts`.

    Idle violations refer to a vehicle's open alerts and have a null `sim_time`. Loss violations
    refer to the day that begins at `sim_time`.
    """
    alert_count = col("alerts")
    idle_rules = {
        "idle_alert_missing": (alert_count == 0) & exceeds_idle_limit(),
        "idle_alert_repeated": alert_count > 1,
        "idle_alert_not_resolved": (alert_count > 0) & ~has_status(IDLE),
        "idle_alert_unknown_vehicle": isnull("last_event_ts"),
    }
    loss_rules = {
        "loss_alert_missing": (alert_count == 0) & col("is_unprofitable"),
        "loss_alert_repeated": alert_count > 1,
        "loss_alert_without_loss": (alert_count > 0)
        & ~col("is_unprofitable").eqNullSafe(True),
    }
    vehicles = _with_alert_count(
        vehicle_status, open_idle_alerts(alert_log), "vehicle_id"
    )
    vehicle_days = _with_alert_count(
        profit.withColumn("sim_time", day_start("report_date")),
        alert_log.filter(col("alert_type") == UNPROFITABLE),
        "vehicle_id",
        "sim_time",
    )
    return find_rule_violations(
        vehicle_days, loss_rules, "vehicle_id", "sim_time", "alerts"
    ).unionByName(
        find_rule_violations(vehicles, idle_rules, "vehicle_id", "alerts"),
        allowMissingColumns=True,
    )


def _with_alert_count(
    conditions: DataFrame, alerts: DataFrame, *keys: str
) -> DataFrame:
    counts = alerts.groupBy(*keys).agg(count("*").alias("alerts"))
    return conditions.join(counts, list(keys), "full").fillna({"alerts": 0})


def metrics_drift(stored: DataFrame, exact: DataFrame) -> DataFrame:
    """Return stored minus exact metrics for each zone window where they differ.

    Every window in either input is compared. A zone or window missing from one side counts as 0.
    """
    keys = ["window_start", "zone"]
    metrics = {
        "readings_error": expr("on_trip_events + idle_events + enroute_events"),
        "vehicles_error": col("active_vehicles"),
        "trips_error": col("trips_completed"),
        "earnings_error": col("earnings"),
    }
    signed = stored.withColumn("sign", lit(1)).unionByName(
        exact.withColumn("sign", lit(-1)), allowMissingColumns=True
    )
    errors = (
        F.sum(metric * col("sign")).alias(name) for name, metric in metrics.items()
    )
    return (
        signed.groupBy(*keys)
        .agg(*errors)
        .filter(" OR ".join(f"{name} != 0" for name in metrics))
        .withColumn("earnings_error", col("earnings_error").cast(MONEY))
    )


def profit_restatements(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Diff recomputed profit rows against the stored rows of the same days to preview an upsert.

    A row's `change` is "added", "restated", or "orphaned" if the new run no longer produces it, in
    which case the upsert leaves it in place. Unchanged rows are omitted.
    """

    def pack_metrics(df: DataFrame, name: str) -> DataFrame:
        return df.select(*VEHICLE_DAY_KEY, struct(*PROFIT_REPORT).alias(name))

    change = (
        when(isnull("old"), "added")
        .when(isnull("new"), "orphaned")
        .otherwise("restated")
    )
    return (
        pack_metrics(stored, "old")
        .join(pack_metrics(recomputed, "new"), VEHICLE_DAY_KEY, "full")
        .filter("old IS DISTINCT FROM new")
        .select(
            *VEHICLE_DAY_KEY,
            change.alias("change"),
            col("old.profit").alias("stored_profit"),
            col("new.profit").alias("fresh_profit"),
            expr("old.is_unprofitable != new.is_unprofitable").alias("verdict_changed"),
        )
    )
