"""End-to-end CLI tests using one day of data for a two-vehicle fleet."""

import shlex
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabledger.cli import main
from cabledger.operators.expense_checks import HEADER
from cabledger.operators.messages import parse_messages
from cabledger.schemas import MESSAGES, READINGS, ZONES
from cabledger.sources.lake import Lake
from cabledger.sources.store import Store
from cabledger.sources.topics import FolderTopic
from cabledger.streaming.ingest import expense_table
from tests.support import Inbox, at, data_folder, fare, message, reading, values

DAILY_FOLDER_ARGS = (
    "--lake ~/lake --landing ~/landing --store ~/store --reports ~/reports"
)


@pytest.fixture(scope="module")
def home(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("fleet")


@pytest.fixture(scope="module")
def command(spark, home):
    """Return a CLI runner that expands `~` to the test directory."""
    return lambda command_line: main(
        [arg.replace("~", str(home)) for arg in shlex.split(command_line)], spark
    )


@pytest.fixture(scope="module", autouse=True)
def reconciled_day(command, home):
    (home / "zones.csv").write_text(",".join(ZONES) + '\n"West, old town",1,0,1,0,1\n')
    readings = [
        reading("08:00"),
        reading("08:30"),
        fare("08:40", 500, vehicle_id="V2", lon=7.0),
    ]
    readings.append(reading("08:20", "enroute", vehicle_id="V2", trip_id="T1"))
    Inbox(home / "topic", MESSAGES).deliver(*map(message, readings))
    (home / "landing").mkdir()
    (home / "landing/expenses_2026-03-02.csv").write_text("")
    (home / "landing/expenses_2026-03-03.csv").write_text(
        f"{HEADER}\nV1,80,0,5,\nV2,90,0,9,\n"
    )

    source_args = (
        "--topic-folder ~/topic --zones ~/zones.csv --checkpoint ~/progress --once"
    )
    assert (
        command(f"live {source_args} --lake ~/lake --store ~/store --idle-limit 30m")
        == 0
    )
    assert command(f"reconcile {DAILY_FOLDER_ARGS} --days 2026-03-03..2026-03-04") == 0


@pytest.mark.parametrize(
    "view, column, expected",
    [
        ("--stream-stale-seconds 3000 health", "status", ["healthy"]),
        ("health --now 2999-01-01", "stale", [3]),
        (
            "components",
            "component",
            ["batch_job", "speed_layer_metrics", "speed_layer_raw"],
        ),
        ("overview", "total_earnings_latest_hour", [500]),
        ("zones", "zone", ["Unknown", "West, old town"]),
        ("zone-windows --limit 1", "zone", ["Unknown"]),
        ("zone-windows --zone 'West, old town'", "idle_events", [2]),
        ("earnings-chart", "West, old town", [0]),
        ("vehicles --status idle", "idle_minutes", [30]),
        ("alerts --with-resolved", "alert_type", ["UNPROFITABLE", "LONG_IDLE"]),
        ("days", "fleet_profit", [330]),
        ("profit --date 2026-03-03", "profit", [-80, 410]),
        ("losses --date 2026-03-03", "vehicle_id", ["V1"]),
        ("losses --date 2026-03-04", "vehicle_id", []),
    ],
)
def test_show_outputs_expected_values_for_each_view(
    command, tmp_path, view, column, expected
):
    command(f"show --store ~/store {view} --output {tmp_path}/view")
    assert pq.read_table(tmp_path / "view")[column].to_pylist() == expected


def test_rejected_file_fails_run_and_logs_reason(command, caplog):
    assert command(f"reconcile {DAILY_FOLDER_ARGS} --days 2026-03-02") == 1
    assert "outcome rejected, reason empty" in caplog.text


def test_store_can_be_rebuilt_from_lake(spark, command, home):
    command("backfill --lake ~/lake --landing ~/landing --store ~/rebuilt")
    command("restate-metrics --lake ~/lake --store ~/rebuilt")
    live_store = Store(spark, home / "store")
    rebuilt_store = Store(spark, home / "rebuilt")
    for table in ("profit", "zone_metrics"):
        dfs = (
            getattr(s, table).read().drop("computed_at", "updated_at")
            for s in (live_store, rebuilt_store)
        )
        assert values(next(dfs)) == values(next(dfs))


def test_lost_store_can_be_rebuilt_and_rezoned(spark, command, home, caplog):
    command("compact --lake ~/lake --into ~/copy")
    command("rebuild --lake ~/copy --landing ~/landing --store ~/anew --idle-limit 30m")
    live_store = Store(spark, home / "store")
    rebuilt_store = Store(spark, home / "anew")
    ignored_columns = ("computed_at", "updated_at", "created_at", "alert_id")
    for table in ("status", "alerts", "profit", "zone_metrics"):
        dfs = (
            getattr(store, table).read().drop(*ignored_columns)
            for store in (live_store, rebuilt_store)
        )
        assert values(next(dfs)) == values(next(dfs))

    (home / "city.csv").write_text(",".join(ZONES) + "\nCity,1,0,1,0,9\n")
    command("rezone --zones ~/city.csv --lake ~/copy --store ~/anew")
    assert values(rebuilt_store.zone_metrics.read(), "zone", "active_vehicles") == [
        ("City", 2)
    ]
    assert "City gained 4 readings and lost 0" in caplog.text


def test_reports_can_be_written_for_any_day(command, home):
    command("report --store ~/store --reports ~/pack --days 2026-03-03..2026-03-04")
    assert len(list(home.glob("pack/*/*/[!.]*"))) == 6


def test_single_day_can_be_published_without_expense_validation(command, home):
    command(
        "daily --lake ~/lake --landing ~/landing --store ~/s --reports ~/r --date 2026-03-03"
    )
    assert len(list(home.glob("r/*/*/profitability_2026-03-03.*"))) == 2


def test_compaction_and_republishing_preserve_readings(spark, command, home):
    command("compact --lake ~/lake")
    command("compact --lake ~/lake --into ~/compacted")
    command("republish --lake ~/compacted --topic-folder ~/again")
    republished_df = parse_messages(FolderTopic(str(home / "again")).read(spark))
    assert values(republished_df) == values(
        Lake(spark, home / "lake").read(), *READINGS
    )


def test_watch_expenses_ingests_expense_files(spark, command, home):
    command(
        "watch-expenses --landing ~/landing --table ~/bills --checkpoint ~/progress --once"
    )
    assert values(expense_table(spark, home / "bills").read(), "fuel_cost") == [
        (80,),
        (90,),
    ]


@pytest.mark.parametrize(
    "job, column, expected",
    [
        ("ingest --zones ~/zones.csv --lake ~/second --positions", "readings", [4]),
        ("running-profit --landing ~/landing --table", "earnings", [500]),
        ("pickup-waits --zones ~/zones.csv --table", "wait_seconds", [1200]),
        ("unique-readings --table", "vehicle_id", ["V1", "V1", "V2", "V2"]),
        (
            "lateness-audit --zones ~/zones.csv --lake ~/third --table",
            "counted_readings",
            [1, 3],
        ),
    ],
)
def test_auxiliary_streaming_jobs_write_output_tables(
    spark, command, tmp_path, job, column, expected
):
    command(
        f"{job} {tmp_path}/table --topic-folder ~/topic --checkpoint {tmp_path}/done --once"
    )
    assert values(spark.read.parquet(f"{tmp_path}/table"), column) == [
        (x,) for x in expected
    ]


def test_query_prints_results(command, capsys):
    command(f"query fleet_snapshot --snapshot {data_folder('sf0.001')}")
    assert "fleet_size" in capsys.readouterr().out


@pytest.mark.parametrize(
    "wrong", ["--days 2026-02-30", "--days 2026-03-02..2026-03-01", "--window 5"]
)
def test_rejects_invalid_options(command, wrong):
    with pytest.raises(SystemExit, match="2"):
        command(f"restate-metrics --lake ~/lake --store ~/store {wrong}")
