"""The invalid amounts and files in this module are synthetic test data."""

from datetime import date
from decimal import Decimal

import pytest

from cabledger.operators.expense_checks import (
    HEADER,
    validate_daily_files,
    row_problems,
)
from cabledger.operators.expenses import normalize
from cabledger.schemas import EXPENSE_ROWS
from cabledger.sources.landing import LandingFolder
from cabledger.streaming.batches import await_queries
from cabledger.streaming.ingest import expense_table, start_expense_ingest
from tests.support import create_dataframe, values


def create_raw_expenses_df(spark, *rows: tuple):
    numbered_rows = (
        (row_seq, "expenses_2026-03-03.csv", *row) for row_seq, row in enumerate(rows)
    )
    return create_dataframe(spark, EXPENSE_ROWS, numbered_rows)


def test_amounts_are_parsed_exactly_and_strictly(spark):
    valid_amounts = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        "0.00499999999999999999999": "0.00",
        " +7. ": "7.00",
        ".5E1": "5.00",
        "0e99": "0.00",
        "1e-999999": "0.00",
        "999999999999.999999": "1000000000000.00",
    }
    invalid_amounts = [
        "1e12",
        "1,204.50",
        "NaN",
        "inf",
        "1d",
        "0x10",
        "1 2",
        "1\n",
        ".",
        "",
        "١٢",
    ]
    normalized_df = normalize(
        create_raw_expenses_df(
            spark, *((text, text) for text in [*valid_amounts, *invalid_amounts])
        )
    )
    assert dict(values(normalized_df, "vehicle_id", "fuel_cost")) == {
        **{text: Decimal(amount) for text, amount in valid_amounts.items()},
        **dict.fromkeys(invalid_amounts),
    }


def test_only_true_literal_sets_service_flag(spark):
    expected_flags = {
        "true": True,
        "TRUE": True,
        "1": False,
        "yes": False,
        " true": False,
        None: None,
    }
    normalized_df = normalize(
        create_raw_expenses_df(
            spark, *((flag, "0", "0", "0", flag) for flag in expected_flags)
        )
    )
    assert dict(values(normalized_df, "vehicle_id", "service_flag")) == expected_flags


def test_validation_errors_include_vehicle_and_field(spark):
    raw_df = create_raw_expenses_df(
        spark,
        ("V1", "-0.001", "-0", "1"),
        ("V1", "1", "n/a", "1"),
        ("V1", "1", "1", "1"),
        (None, "1", "1", None),
    )
    assert values(row_problems(raw_df), "row_seq", "problem") == [
        (0, "V1: negative fuel_cost"),
        (1, "V1: maintenance_cost is not a number ('n/a')"),
        (1, "duplicate vehicle V1"),
        (2, "duplicate vehicle V1"),
        (3, ": distance_covered is not a number ('')"),
    ]


def test_validates_daily_files_on_disk(spark, tmp_path):
    contents = [
        "",
        HEADER + "\n",
        "fuel_cost,vehicle_id\n1,2,3,4,true\n",
        HEADER + "".join(f"\nV{n},-1,0,0,false" for n in range(12, 0, -1)),
        HEADER + "\r\nV1,1,2,3,false\r\nV2,1,2,3,true\r\n",
        HEADER + '\n"V,1",1,2,3,false',
        "\ufeff" + HEADER + "\nV1,1,2,3,false",
    ]
    for day, content in enumerate(contents, start=1):
        (tmp_path / f"expenses_2026-03-0{day}.csv").write_bytes(content.encode())
    (tmp_path / "expenses_2026-03-08.csv.tmp").write_text(contents[-1])
    (tmp_path / "expenses_2026-02-30.csv").write_text(contents[-1])
    landing = LandingFolder(spark, tmp_path)

    validation_df = validate_daily_files(
        landing.headers(landing.days()), landing.rows(landing.days()), fleet_size=2
    )

    first_ten_errors = "; ".join(f"V{n}: negative fuel_cost" for n in range(12, 2, -1))
    assert values(validation_df) == [
        (date(2026, 3, 1), False, 0, 0, 0, "empty", False),
        (date(2026, 3, 2), False, 0, 0, 0, "empty", False),
        (date(2026, 3, 3), False, 1, 1, 0, "unexpected columns", False),
        (date(2026, 3, 4), False, 12, 12, 12, first_ten_errors, False),
        (date(2026, 3, 5), True, 2, 2, 0, None, False),
        (date(2026, 3, 6), True, 1, 1, 0, None, True),
        (date(2026, 3, 7), False, 1, 1, 0, "unexpected columns", False),
    ]


def test_row_order_is_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    vehicle_ids = [f"V{n * 37 % 300}" for n in range(300)]
    lines = [HEADER, *(f"{vehicle_id},1,2,3,false" for vehicle_id in vehicle_ids)]
    (tmp_path / "expenses_2026-03-03.csv").write_text("\n".join(lines))
    landing = LandingFolder(session, tmp_path)

    rows = values(landing.rows(landing.days()), "row_seq", "vehicle_id")

    assert [vehicle_id for _, vehicle_id in rows] == vehicle_ids
    assert values(landing.headers(landing.days()), "header_line") == [(HEADER,)]


def test_files_are_ingested_once_and_temp_files_are_ignored(spark, run, tmp_path):
    landing_dir = tmp_path / "landing"
    table = expense_table(spark, tmp_path / "expenses")
    landing_dir.mkdir()
    (landing_dir / "expenses_2026-03-02.csv").write_text(f"{HEADER}\nV1,1,0,0,false")
    temp_file = landing_dir / "expenses_2026-03-01.csv.tmp"
    temp_file.write_text(f"{HEADER}\nV2,1,0,0,false")

    await_queries(start_expense_ingest(LandingFolder(spark, landing_dir), table, run))
    assert values(table.read(), "vehicle_id") == [("V1",)]

    temp_file.rename(temp_file.with_suffix(""))
    await_queries(start_expense_ingest(LandingFolder(spark, landing_dir), table, run))
    assert values(table.read(), "vehicle_id") == [("V1",), ("V2",)]


@pytest.mark.parametrize("multiline", [False, True])
def test_header_line_is_skipped_regardless_of_content(spark, run, tmp_path, multiline):
    headers = [
        "",
        "   ",
        "\t",
        "\r",
        "\ufeff",
        " " * 5000 + "x",
        'a,"open',
        '5" nail',
        "V1,1,0,0,",
    ]
    landing_dir = tmp_path / "landing"
    table = expense_table(spark, tmp_path / "expenses")
    landing_dir.mkdir()
    for day, header in enumerate(headers, start=1):
        content = f'{header}\nV1,1,0,0,\n"V,2",2,0,0,\nV3,3,0,0,\n'
        (landing_dir / f"expenses_2026-03-0{day}.csv").write_bytes(content.encode())
    landing = LandingFolder(spark, landing_dir, multiline)
    await_queries(start_expense_ingest(landing, table, run))

    batch_rows = values(
        landing.rows(landing.days()), "file_name", "row_seq", "vehicle_id"
    )
    assert [row[-1] for row in batch_rows] == ["V1", "V,2", "V3"] * len(headers)
    stream_rows = values(table.read(), "report_date", "fuel_cost")
    assert [cost for _, cost in stream_rows] == [1, 2, 3] * len(headers)
