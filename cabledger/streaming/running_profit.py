"""Running daily profit per vehicle, using the previous day's cost as the cost estimate."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    expr,
    isnotnull,
    some,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions.clock import DAY
from cabledger.functions.money import cents, sum_cents, amount_or_zero
from cabledger.functions.telemetry import (
    ARRIVAL_ORDER,
    initial_arrival_columns,
    has_fare,
)
from cabledger.operators.expenses import VEHICLE_DAY_KEY, daily_costs
from cabledger.operators.profit import with_report_date
from cabledger.operators.slices import Slices
from cabledger.schemas import MONEY
from cabledger.scratch import cached, materialize
from cabledger.sources.tables import KeyedTable
from cabledger.streaming.batches import Batch, StreamConfig

_RUNNING_PROFIT_SCHEMA = {
    "report_date": "date",
    "vehicle_id": "string",
    "earnings": MONEY,
    "yesterday_cost": MONEY,
    "running_profit": MONEY,
    "break_even_at": "timestamp",
}


def running_profit_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the running profit table, with one row per vehicle-day that has a fare."""
    return KeyedTable(
        spark,
        path,
        _RUNNING_PROFIT_SCHEMA,
        VEHICLE_DAY_KEY,
        {"report_date": "report_date"},
    )


def start_running_profit(
    readings: DataFrame,
    load_expenses: Callable[[Sequence[date]], DataFrame],
    table: KeyedTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Add each batch's fares exactly once and record the arrival time of the first break-even fare.

    A batch writes only the vehicle-days it has fares for. `load_expenses` returns the typed expense
    rows for the given dates. It is called again for a date until it returns rows, so a file that
    arrives while the job is running takes effect from each vehicle's next fare.
    """
    cost_cache = _CostCache(load_expenses)
    fares = with_report_date(readings.filter(has_fare())).select(
        *VEHICLE_DAY_KEY, *ARRIVAL_ORDER, cents().alias("cents")
    )

    def process_batch(batch: Batch) -> None:
        if table.has_load(batch.load_id):
            return
        # Duplicate fares arrive together, so they form a single increment of the running sum.
        with cached(
            batch.rows.groupBy(*fares.columns).agg(F.sum("cents").alias("step"))
        ) as increments:
            report_dates = [
                row.report_date
                for row in increments.select("report_date").distinct().collect()
            ]
            if not report_dates:
                return
            changed_keys = increments.select(*VEHICLE_DAY_KEY).distinct()
            costs = cost_cache.of_days_before(report_dates).join(
                changed_keys, VEHICLE_DAY_KEY, "left_semi"
            )
            state = table.lookup(changed_keys, report_date=report_dates).join(
                costs, VEHICLE_DAY_KEY, "full"
            )
            with cached(state):
                table.amend(_add_fares(state, increments), batch.load_id)

    return config.start("running-profit", fares, process_batch)


class _CostCache:
    """Caches the most recently loaded costs to avoid rereading expense files for every batch."""

    def __init__(self, load_expenses: Callable[[Sequence[date]], DataFrame]):
        self._expenses_of = load_expenses
        self._days = set()
        self._costs = None

    def of_days_before(self, report_dates: Sequence[date]) -> DataFrame:
        """Return each vehicle's previous-day `cost` for at least the given report dates."""
        if not self._days.issuperset(report_dates):
            costs = daily_costs(self._expenses_of([day - DAY for day in report_dates]))
            self._costs = materialize(
                costs.withColumn("report_date", date_add("report_date", 1))
            )
            self._days = {
                day for (day,) in self._costs.select("report_date").distinct().collect()
            }
        return self._costs


def _add_fares(state: DataFrame, increments: DataFrame) -> DataFrame:
    """Apply a batch of fares, in arrival order, to the stored rows joined with their `cost`."""
    cost = coalesce("cost", "yesterday_cost")
    # Seed the running sum with the current profit in cents, so zero is the break-even point.
    opening_balances = state.select(
        *VEHICLE_DAY_KEY,
        *initial_arrival_columns(),
        ((amount_or_zero("earnings") - amount_or_zero(cost)) * 100)
        .cast("bigint")
        .alias("step"),
        "earnings",
        cost.alias("cost"),
        "break_even_at",
    )
    combined = opening_balances.unionByName(increments, allowMissingColumns=True)
    slices = Slices(combined, VEHICLE_DAY_KEY, ARRIVAL_ORDER)
    is_fare = isnotnull("cents")
    # For duplicates of a negative fare, the running sum is highest after the first one.
    breaks_even = is_fare & expr("running - step + greatest(step, cents) >= 0")
    break_even_at = when(count("cost") > 0, F.min(when(breaks_even, col("arrived_at"))))
    earnings = amount_or_zero(F.max("earnings")) + sum_cents(when(is_fare, col("step")))
    return (
        slices.rows.withColumn("running", slices.running_sum(col("step")))
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(
            when(some(is_fare | isnotnull("earnings")), earnings).alias("earnings"),
            F.max("cost").alias("yesterday_cost"),
            coalesce(F.max("break_even_at"), break_even_at).alias("break_even_at"),
        )
        .filter(isnotnull("earnings"))
        .withColumn("running_profit", expr("earnings - yesterday_cost"))
    )
