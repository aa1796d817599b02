"""Helpers for building small test inputs and comparing results regardless of row order."""

import json
import math
import os
import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cabledger.schemas import (
    EXPENSES,
    MONEY,
    RATE,
    READINGS,
    SHARE,
    TRACKER_FIELDS,
    Schema,
    to_ddl,
)
from cabledger.sources.snapshot import TABLES

NOW = datetime(2026, 3, 17, 0, 30, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(18, 2),
    SHARE: pa.decimal128(5, 4),
    RATE: pa.decimal128(22, 4),
}
_serials = count(1)


def data_folder(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def at(text: str) -> datetime:
    """Parse an ISO string as a UTC timestamp. The date defaults to 2026-03-03 if omitted."""
    timestamp_str = text if "-" in text else f"2026-03-03 {text}"
    return datetime.fromisoformat(timestamp_str).replace(tzinfo=timezone.utc)


def reading(time: str, status: str | None = "idle", **fields) -> dict:
    """Build a reading. Defaults to vehicle V1 in zone West with no arrival delay."""
    defaults = {"event_seq": next(_serials), "vehicle_id": "V1", "lat": 0.5, "lon": 0.5}
    return {
        **defaults,
        "status": status,
        "event_time": at(time),
        "arrived_at": at(time),
        **fields,
    }


def fare(time: str, amount: float, trip_id: str | None = "T1", **fields) -> dict:
    """Build a reading that completes a trip with the given fare."""
    return reading(time, "on_trip", fare=float(amount), trip_id=trip_id, **fields)


def readings(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_dataframe(spark, READINGS, rows)


def message(sent: Mapping) -> dict:
    """Serialize a `reading` as a topic message with a JSON payload."""
    body = {name: sent.get(name) for name in TRACKER_FIELDS}
    payload = json.dumps({**body, "timestamp": sent["event_time"].isoformat()})
    return {
        "message_id": sent["event_seq"],
        "payload": payload,
        "arrived_at": sent["arrived_at"],
    }


def expenses(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build typed expense rows in file order from (date, vehicle, fuel, maintenance) tuples."""
    return create_dataframe(
        spark,
        {"row_seq": "bigint", **EXPENSES},
        ((n, *row) for n, row in enumerate(rows)),
    )


class Inbox:
    """A streaming source directory. All files delivered between two job runs form one batch."""

    def __init__(self, directory: Path, schema: Schema = READINGS):
        directory.mkdir()
        self.path, self._schema = str(directory), schema

    def deliver(self, *rows: Mapping, days_old: int = 0) -> None:
        staging_path = Path(self.path, ".unfinished")
        pq.write_table(create_arrow_table(self._schema, rows), staging_path)
        os.utime(staging_path, (time.time() - days_old * 86_400,) * 2)
        staging_path.rename(staging_path.with_name(f"{next(_serials)}.parquet"))

    def stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(to_ddl(self._schema)).parquet(self.path)


@contextmanager
def stopped_at(owner: object, method: str, moment: str) -> Iterator[None]:
    """Inject a failure "before" or "after" a call to the method and assert that the block raises it."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if moment == "after":
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def create_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the given schema, filling missing fields with null."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def create_dataframe(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    row_dicts = (
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    )
    return spark.createDataFrame(create_arrow_table(schema, row_dicts))


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps converted to UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {
            k: v.astimezone(timezone.utc) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in table.to_pylist()
    ]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    sql_utils = df.sparkSession.sparkContext._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    assert plan.startswith("== Physical Plan ==")
    return plan


def count_rows_per_file(directory: Path) -> dict[Path, int]:
    """Return the row count of each Parquet file under the directory, recursively."""
    return {
        path: pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet")
    }


def write_snapshot(snapshot_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all snapshot tables as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for doubles only."""

    def sort_rows(rows: Iterable[Mapping]) -> list[dict]:
        key_sorted_rows = (dict(sorted(row.items())) for row in rows)
        return sorted(key_sorted_rows, key=lambda row: _sort_key(row.values()))

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            map(_values_equal, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, column order, types and rows."""

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(expected)
    assert_same_rows(records(actual), records(expected))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: Iterable) -> list:
    rounded_values = (
        Decimal(f"{value:.6g}") if isinstance(value, float) else value for value in row
    )
    return [(0, 0) if value is None else (1, value) for value in rounded_values]
