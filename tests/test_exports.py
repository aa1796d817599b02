import csv
import html
import re
from datetime import date

import pytest
from cabledger.schemas import PROFIT, PROFIT_REPORT
from cabledger.sources.report_files import ReportFolder
from tests.support import create_dataframe, values

DAY, NEXT_DAY = date(2026, 3, 3), date(2026, 3, 4)


def create_profit_df(spark, *rows: tuple):
    """Build a DataFrame from (day, vehicle_id, profit) tuples, with earnings fixed at 1,000."""
    return create_dataframe(
        spark,
        PROFIT,
        (
            (
                day,
                vehicle_id,
                1,
                1000,
                None,
                1000 - profit,
                0,
                1000 - profit,
                profit,
                None,
                False,
                profit < 0,
            )
            for day, vehicle_id, profit in rows
        ),
    )


def test_report_is_single_sorted_file_overwritten_on_rerun(spark, tmp_path):
    reports = ReportFolder(spark, tmp_path)
    reports.write(create_profit_df(spark, (DAY, "draft", 1), (NEXT_DAY, "kept", 1)))
    reports.write(
        create_profit_df(spark, (DAY, "a", 5), (DAY, ' B,"1" ', 5), (DAY, "c", -20))
    )

    assert sorted(path.name for path in tmp_path.glob("kind=csv/*/[!.]*")) == [
        "profitability_2026-03-03.csv",
        "profitability_2026-03-04.csv",
    ]
    csv_text = next(
        tmp_path.glob("kind=csv/*/profitability_2026-03-03.csv")
    ).read_text()
    header, *rows = csv.reader(csv_text.splitlines())
    assert header == list(PROFIT_REPORT)
    assert [row[0] for row in rows] == ["c", ' B,"1" ', "a"]
    assert (
        csv_text.splitlines()[1]
        == "c,1,1000.00,,1020.00,0.00,1020.00,-20.00,,false,true"
    )


def test_writes_one_complete_file_per_day_and_kind_regardless_of_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "30")
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    profit_df = create_profit_df(
        session, *((DAY, f"V{n}", n * 37 % 500 - 3) for n in range(500))
    )
    reports = ReportFolder(session, tmp_path)
    reports.write(profit_df.repartition(4), [NEXT_DAY])

    assert len(list(tmp_path.glob("*/*/[!.]*"))) == 6
    for page in (path.read_text() for path in tmp_path.glob("*/*/*.html")):
        assert page.startswith("<!DOCTYPE html>") and page.endswith("</html>\n")
    (empty_loss_report,) = tmp_path.glob("*/*/loss_makers_2026-03-04.csv")
    assert empty_loss_report.read_text() == "vehicle_id,profit\n"
    assert values(reports.read_csv(), "line_no", "profit") == [
        (n + 1, n - 3) for n in range(500)
    ]
    assert values(reports.read_csv("losses"), "line_no", "profit") == [
        (1, -3),
        (2, -2),
        (3, -1),
    ]
    assert values(reports.read_pages().drop("cost_text", "profit_text")) == [
        (DAY, 500, 3, "500,000.00"),
        (NEXT_DAY, 0, 0, "0.00"),
    ]


def test_vehicle_ids_round_trip(spark, tmp_path):
    vehicle_ids = ["", " V1 ", 'a,"b"', "two\nlines", "<tr>é🚕"]
    reports = ReportFolder(spark, tmp_path)
    reports.write(
        create_profit_df(spark, *((DAY, vehicle_id, -1) for vehicle_id in vehicle_ids))
    )
    losses_df = reports.read_csv("losses", multiline=True)
    assert values(losses_df, "line_no", "vehicle_id") == list(
        enumerate(sorted(vehicle_ids), 1)
    )
    page = next(tmp_path.glob("*/*/*.html")).read_text()
    assert list(
        map(html.unescape, re.findall('scope="row">(.*?)</th>', page))
    ) == sorted(vehicle_ids)


def test_html_report_includes_totals_and_escapes_values(spark, tmp_path):
    # The malicious vehicle ID is synthetic test data.
    profit_df = create_profit_df(spark, (DAY, "<script>&", 700), (DAY, "V2", -1500))
    ReportFolder(spark, tmp_path).write(profit_df)

    page = next(tmp_path.glob("kind=html/*/profitability_2026-03-03.html")).read_text()
    assert page.startswith("<!DOCTYPE html>") and page.endswith("</html>\n")
    assert all(
        f"<dd>{x}</dd>" in page for x in ("2,000.00", "2,800.00", "-800.00", "1 of 2")
    )
    assert page.index('<tr class="loss"><th scope="row">V2') < page.index(
        "&lt;script&gt;&amp;"
    )
