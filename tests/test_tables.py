from contextlib import ExitStack
from datetime import date
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from cabledger.parallel import run_concurrently
from cabledger.schemas import LAKE
from cabledger.session import default_applied, settings_applied
from cabledger.sources import tables
from cabledger.sources.commits import add_commit, get_latest_commit
from cabledger.sources.folder import Folder
from cabledger.sources.lake import Lake
from cabledger.sources.tables import KeyedTable
from tests.support import (
    at,
    create_dataframe,
    reading,
    readings,
    count_rows_per_file,
    stopped_at,
    values,
)

PRICE_SCHEMA = {"shop": "string", "item": "string", "price": "bigint"}


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(
        spark, tmp_path, PRICE_SCHEMA, ["shop", "item"], {"shop": "shop"}
    )


@pytest.fixture
def prices(spark):
    return lambda *rows: create_dataframe(spark, PRICE_SCHEMA, rows)


def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(
    open_table, prices
):
    table = open_table()
    table.upsert(prices(("a", "oil", 1), ("a", "tyre", 2), ("b", "oil", 3)))
    unaffected_files = table.read(shop=["b"]).inputFiles()

    assert table.upsert(prices(("a", "oil", None), ("c", "oil", 5))) == 2
    assert table.upsert(prices()) == 0

    expected = [("a", "oil", None), ("a", "tyre", 2), ("b", "oil", 3), ("c", "oil", 5)]
    assert values(open_table().read()) == expected
    assert table.read(shop=["b"]).inputFiles() == unaffected_files


def test_failed_write_leaves_table_unchanged(open_table, prices):
    table = open_table()
    table.upsert(prices(("a", "oil", 1)))
    bad_df = (
        prices(("a", "oil", 2))
        .repartition(2)
        .withColumn("price", raise_error("no price"))
    )
    with pytest.raises(Exception, match="no price"):
        table.rewrite(bad_df, "second")
    assert values(table.read()) == [("a", "oil", 1)]
    assert not table.has_load("second")


def test_uncommitted_files_are_ignored(open_table, prices):
    table = open_table()
    table.upsert(prices(("a", "oil", 1)))
    with stopped_at(Folder, "claim", "before"):
        table.upsert(prices(("a", "oil", 2), ("b", "oil", 2)), "second")

    assert values(table.read()) == [("a", "oil", 1)]
    table.upsert(prices(("a", "tyre", 3)), "second")
    assert values(table.read()) == [("a", "oil", 1), ("a", "tyre", 3)]
    assert table.has_load("second")


def test_reader_snapshot_is_isolated_from_later_write(open_table, prices):
    table = open_table()
    table.upsert(prices(("a", "oil", 1)))
    snapshot_df = table.read()
    table.upsert(prices(("a", "oil", 2)))
    assert values(snapshot_df) == [("a", "oil", 1)]


def test_writer_deletes_only_its_own_superseded_versions(
    open_table, prices, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    open_table().rewrite(prices(("a", "oil", 0)), "earlier")
    (earlier_version,) = tmp_path.glob("version=*")
    table = open_table()
    for price in (1, 2, 3):
        table.rewrite(prices(("a", "oil", price)), f"own{price}")

    assert (
        len(list(tmp_path.glob("version=*")))
        == len(list(tmp_path.glob("_commits/*/*")))
        == 2
    )
    assert table.superseded() == [f"file:{earlier_version}"]
    assert values(table.read()) == [("a", "oil", 3)]


def test_small_deltas_are_compacted_without_rewriting_large_partition(
    spark, open_table, prices, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 3)
    table, expected = open_table(), {("a", str(n)): -1 for n in range(20_000)}
    table.rewrite(prices(*((*key, price) for key, price in expected.items())))
    base_files = set(table.read().inputFiles())

    for step in range(7):
        changes = {("a", str(step % 3)): step, ("b", str(step // 2)): step}
        table.amend(
            prices(*((*key, price) for key, price in changes.items())), f"stream-{step}"
        )
        expected |= changes
        assert len(table.read().inputFiles()) <= 6

    assert values(open_table().read()) == sorted(
        (*key, price) for key, price in expected.items()
    )
    assert base_files < set(table.read().inputFiles()) and table.has_load("stream-6")


def test_read_does_not_list_version_directories(open_table, prices):
    open_table().amend(prices(("a", "oil", 1)))
    with mock.patch.object(
        Folder, "glob", autospec=True, side_effect=Folder.glob
    ) as mock_glob:
        assert values(open_table().read()) == [("a", "oil", 1)]
    assert [call.args[1].partition("/")[0] for call in mock_glob.call_args_list] == [
        "_commits"
    ] * 2


def test_concurrent_commits_do_not_lose_updates(spark, tmp_path):
    def write(writer: int):
        for step in range(8):
            add_commit(
                Folder(spark, tmp_path),
                lambda c: c.loads.update({f"{writer}.{step}": ""}),
            )

    run_concurrently(spark, *(partial(write, writer) for writer in range(5)))
    commit = get_latest_commit(Folder(spark, tmp_path))
    assert commit.number == len(commit.loads) == 40


def test_retried_load_overwrites_only_its_own_rows(spark, zones, lake):
    late = reading("2026-03-02 23:59:59", arrived_at=at("12:00"))
    lake.append(zones.label(readings(spark, reading("00:00"), late)), "first")
    for _ in range(2):
        lake.append(zones.label(readings(spark, reading("23:59:59"))), "second")

    day_df = lake.read([date(2026, 3, 3), date(2026, 3, 9)])
    assert values(day_df, "load_id") == [("first",), ("second",)]
    assert all("event_date=2026-03-03" in path for path in day_df.inputFiles())
    assert lake.read().count() == 3


def test_append_does_not_sort_or_shuffle(spark, zones, lake):
    df = zones.label(
        readings(spark, *(reading(f"2026-03-0{1 + n % 3}") for n in range(30)))
    )
    lake.append(df.coalesce(1), "mixed")

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan and "Exchange" not in plan
    assert values(lake.read(), *LAKE) == values(df, *LAKE)
    assert spark.conf.get(tables.MAX_OPEN_FILES_SETTING, None) is None


def test_append_exceeding_open_file_limit_writes_one_file_per_day(spark, zones, lake):
    num_days = tables.MAX_OPEN_FILES + 5
    interleaved_rows = (
        reading(f"2026-03-{1 + n % num_days:02}") for n in range(3 * num_days)
    )
    df = zones.label(readings(spark, *interleaved_rows))
    lake.append(df.coalesce(1), "mixed")
    assert values(lake.read(), *LAKE) == values(df, *LAKE)
    assert len(lake.read().inputFiles()) == num_days


def test_config_default_is_reference_counted_and_respects_explicit_setting(spark):
    key = tables.MAX_OPEN_FILES_SETTING
    with ExitStack() as first_context:
        first_context.enter_context(default_applied(spark, key, "7"))
        with default_applied(spark, key, "7"):
            first_context.close()
            assert spark.conf.get(key) == "7"
    assert spark.conf.get(key, None) is None
    with settings_applied(spark, {key: "3"}):
        with default_applied(spark, key, "7"):
            assert spark.conf.get(key) == "3"
        assert spark.conf.get(key) == "3"


def test_compaction_deduplicates_and_writes_evenly_sized_sorted_files(
    spark, zones, lake, tmp_path
):
    same_day_rows = [
        reading(f"08:{n % 60:02}", vehicle_id=f"V{n % 7}") for n in range(600)
    ]
    rows = [*same_day_rows, reading("2026-03-04", None, vehicle_id=None, lat=None)]
    for index, batch in enumerate([rows[:400], rows[300:], rows[-1:]]):
        lake.append(zones.label(readings(spark, *batch)).repartition(4), f"load{index}")
    compacted = Lake(spark, tmp_path / "compacted")

    for _ in range(2):
        lake.compact_into(compacted, rows_per_file=250)

    assert values(compacted.read(), *LAKE) == values(
        zones.label(readings(spark, *rows)), *LAKE
    )
    files = [
        pq.read_table(f) for f in Path(tmp_path, "compacted").glob("*03-03/*/*.parquet")
    ]
    assert len(files) == 3 and all(150 < file.num_rows <= 250 for file in files)
    for file in files:
        assert file["vehicle_id"].to_pylist() == sorted(file["vehicle_id"].to_pylist())
    assert lake.read().count() == 702


def test_in_place_compaction_handles_interruption_and_late_data(
    spark, zones, lake, tmp_path
):
    rows = [reading(f"2026-03-0{3 + n % 2} 08:00") for n in range(20)]
    lake.append(
        zones.label(readings(spark, *rows, *rows[:5])), col("event_seq").cast("string")
    )
    before = values(lake.read(), *LAKE)
    with stopped_at(Folder, "move", "before"):
        lake.compact()
    assert values(lake.read(), *LAKE) == before and len(lake.read().inputFiles()) >= 20

    lake.compact()
    row_counts = count_rows_per_file(tmp_path)
    lake.compact()
    reopened = Lake(spark, tmp_path / "lake")
    assert values(reopened.read(), *LAKE) == list(dict.fromkeys(before))
    assert (
        len(reopened.read().inputFiles()) == 2
        and count_rows_per_file(tmp_path) == row_counts
    )
    assert len(lake.superseded()) == 22

    lake.append(zones.label(readings(spark, reading("23:00"))), "late")
    assert lake.read([date(2026, 3, 3)]).count() == 11
    lake.compact()
    assert lake.read().count() == 21 and len(lake.read().inputFiles()) == 2


def test_late_data_is_added_to_archived_partition_without_overwriting(
    spark, zones, tmp_path
):
    archive = Lake(spark, tmp_path / "archive")
    for name, time in (("on time", "08:00"), ("stragglers", "09:00")):
        source = Lake(spark, tmp_path / name)
        source.append(zones.label(readings(spark, reading(time))), "load")
        source.compact_into(archive)
    assert values(archive.read(), "event_time") == [(at("08:00"),), (at("09:00"),)]


def test_compact_into_rejects_same_source_and_target(lake):
    with pytest.raises(ValueError, match="itself"):
        lake.compact_into(lake)
