from datetime import date

import pytest

from cabledger.operators.expense_checks import HEADER
from cabledger.plans.daily import DailyRun
from cabledger.schemas import PROFIT
from cabledger.sources.landing import LandingFolder
from cabledger.sources.report_files import ReportFolder
from tests.support import at, fare, create_dataframe, readings, stopped_at, values

MISSING, FAULTY, CLEAN = (date(2026, 3, day) for day in (1, 2, 3))
RUN_AT = at("2026-03-04 23:30")


@pytest.fixture
def daily(spark, zones, lake, store, tmp_path):
    """Build a run with three days of V1 fares and a stale profit row for a sold vehicle on CLEAN."""
    fares_df = readings(
        spark, *(fare(f"{day} 20:00", 100) for day in (MISSING, FAULTY, CLEAN))
    )
    lake.append(zones.label(fares_df), "history")
    stale_rows = [
        (CLEAN, vehicle_id, 0, 0, None, 9, 0, 9, -9, None, False, True)
        for vehicle_id in ("V1", "Sold")
    ]
    store.profit.rewrite(create_dataframe(spark, PROFIT, stale_rows))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / f"expenses_{FAULTY}.csv").write_text(f"{HEADER}\nV1,-5,0,0,false\n")
    (landing_dir / f"expenses_{CLEAN}.csv").write_text(
        f"{HEADER}\nV1,130,20,40,\nV2,0,0,0,true\n"
    )
    reports = ReportFolder(spark, tmp_path / "reports")
    return DailyRun(lake, LandingFolder(spark, landing_dir), store, reports, RUN_AT)


def assert_clean_day_is_published(store, tmp_path):
    assert values(
        store.profit.read(), "vehicle_id", "profit", "service_flag", "computed_at"
    ) == [
        ("Sold", -9, False, None),
        ("V1", -50, False, RUN_AT),
        ("V2", 0, True, RUN_AT),
    ]
    assert values(store.alerts.read(), "vehicle_id", "zone", "message") == [
        ("Sold", None, "Lost 9 LKR on 2026-03-03 (0 trips)"),
        ("V1", "West", "Lost 50 LKR on 2026-03-03 (1 trips)"),
    ]
    assert values(store.heartbeats.read(), "component", "records_last", "details") == [
        ("batch_job", 3, "2026-03-03: fleet profit -59.00, 2 unprofitable")
    ]
    assert sorted(path.name for path in tmp_path.glob("reports/*/*/[!.]*")) == [
        "loss_makers_2026-03-03.csv",
        "profitability_2026-03-03.csv",
        "profitability_2026-03-03.html",
    ]


def test_reconcile_continues_past_invalid_days_and_is_idempotent(
    daily, store, tmp_path
):
    assert values(daily.reconcile([MISSING, FAULTY, CLEAN])) == [
        (MISSING, "skipped", None, 0, 0, 0, 0),
        (FAULTY, "rejected", "V1: negative fuel_cost", 0, 0, 0, 0),
        (CLEAN, "reconciled", None, 3, -59, 2, 2),
    ]
    first_run_alerts = values(store.alerts.read())

    assert values(daily.reconcile()) == [(CLEAN, "reconciled", None, 3, -59, 2, 0)]
    assert values(store.alerts.read()) == first_run_alerts
    assert_clean_day_is_published(store, tmp_path)


def test_skipped_and_rejected_days_write_nothing(daily, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    daily.reconcile([MISSING, FAULTY])
    assert set(tmp_path.rglob("*")) == paths_before


def test_publish_day_logs_loss_report_path_and_reports_oversized_fares(
    spark, zones, daily, caplog
):
    daily.lake.append(
        zones.label(readings(spark, fare(f"{CLEAN} 21:00", 2e16))), "faulty"
    )
    with caplog.at_level("INFO", "cabledger"):
        daily.publish_day(CLEAN)
    assert daily.reports.path("losses", CLEAN) in caplog.text
    ((details,),) = values(daily.store.heartbeats.read(), "details")
    assert (
        "profit -59.00" in details
        and "1 fare(s) of 1,000,000,000,000 or more" in details
    )


def test_publish_day_raises_on_missing_expense_file(daily):
    with pytest.raises(FileNotFoundError, match="expenses_2026-03-01.csv"):
        daily.publish_day(MISSING)


@pytest.mark.parametrize(
    "table, write",
    [("profit", "rewrite"), ("alerts", "amend"), ("heartbeats", "rewrite")],
)
def test_rerun_recovers_from_write_failure_on_any_table(
    daily, store, tmp_path, table, write
):
    with stopped_at(getattr(store, table), write, "before"):
        daily.publish_day(CLEAN)
    assert store.heartbeats.read().isEmpty()

    daily.publish_day(CLEAN)
    assert_clean_day_is_published(store, tmp_path)
