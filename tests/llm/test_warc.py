"""All pages and archives in this module, including the corrupt ones, are synthetic test data."""

import gzip
import zlib
from pathlib import Path
from random import Random

import pytest

from cabledger.llm import tables, warc
from cabledger.llm.queries import archived_pages
from cabledger.llm.warc_records import format_record
from tests.llm import corpus
from tests.llm.corpus import PAGES, generate_text, run_reference_sql
from tests.support import NOW, assert_same_table, create_dataframe, records, values

LOOKS_LIKE_A_RECORD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n🚕\x00"


def round_trip_warc(spark, tmp_path, rows):
    pages_df = corpus.with_clashing_columns(create_dataframe(spark, PAGES, rows))
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    return archived_pages(spark, str(tmp_path))


def resource(block: bytes) -> bytes:
    return format_record({"WARC-Type": "resource"}, block)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_large_duplicate_payloads_become_revisit_records(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_limit)
    html_bodies = [
        *["é" * 500] * 30,
        *["x" * 999] * 2,
        None,
        "",
        LOOKS_LIKE_A_RECORD,
        generate_text(1, 300_000),
    ]
    urls = [None, "http://example.org/a b\r\nWARC-Type: forged", "http://example.org/é"]
    rows = [(n, urls[n % 3], html) for n, html in enumerate(html_bodies)]
    expected = run_reference_sql(
        "archived_pages", pages=create_dataframe(spark, PAGES, rows)
    )
    assert expected["record_type"].to_pylist().count("revisit") == 29
    assert_same_table(round_trip_warc(spark, tmp_path, rows).toArrow(), expected)


def test_tied_ids_are_all_responses_and_null_id_sorts_first(spark, tmp_path):
    rows = [(n, None, "y" * 1000) for n in (5, 5, None)] + [
        (None, None, "z" * 1001)
    ] * 2
    assert values(round_trip_warc(spark, tmp_path, rows).drop("payload_digest")) == [
        (None, 1000, "revisit", 5),
        *[(None, 1001, "response", None)] * 2,
        *[(5, 1000, "response", None)] * 2,
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip_warc(spark, tmp_path, []).isEmpty()


def test_normalise_losslessly_splits_stream_into_one_gzip_member_per_record(
    spark, tmp_path
):
    pages_df = create_dataframe(
        spark,
        PAGES,
        [(n, f"http://example.org/{n}", generate_text(n, 200)) for n in range(20)],
    )
    archives_df = warc.write_archives(
        pages_df.coalesce(1), f"{tmp_path}/in 100%", NOW, file_bytes=10_000
    )
    report = records(warc.normalise_archives(archives_df, f"{tmp_path}/out"))
    index_df = warc.read_index(spark, f"{tmp_path}/out")
    locations = values(index_df, "path", "offset", "length")

    assert (
        len(report) > 2
        and sum(row["records"] for row in report) == len(locations) == 20
    )
    for row in report:
        source, target = (
            Path(row[column].removeprefix("file:")) for column in ("source", "path")
        )
        data = target.read_bytes()
        members = [
            data[offset : offset + length]
            for path, offset, length in locations
            if path == row["path"]
        ]
        assert b"".join(members) == data
        decompressed_source = zlib.decompressobj(31).decompress(source.read_bytes())
        assert (
            b"".join(zlib.decompress(member, 31) for member in members)
            == decompressed_source
        )
    record_df = warc.read_records(index_df.filter("url = 'http://example.org/7'"))
    assert values(record_df, "payload") == [(generate_text(7, 200).encode(),)]


def test_recovers_records_preceding_corruption(spark, tmp_path):
    valid_records = resource(b"one") + resource(b"")
    random_payload = Random(1).randbytes(3_000_000)
    archives = {
        "members": gzip.compress(valid_records[:9])
        + gzip.compress(valid_records[9:] + resource(random_payload)),
        "cut": gzip.compress(valid_records + resource(random_payload))[:2_500_000],
        "junk": gzip.compress(valid_records + b"no record\r\n"),
        "plain": valid_records,
    }
    (tmp_path / "in").mkdir()
    for name, data in archives.items():
        (tmp_path / f"in/{name}.warc.gz").write_bytes(data)

    archives_df = warc.list_archives(spark, f"{tmp_path}/in")
    report_df = warc.normalise_archives(
        archives_df.union(archives_df), f"{tmp_path}/out"
    )

    outcomes = [
        (record_count, error is None)
        for _, record_count, error in values(report_df.drop("path"))
    ]
    assert outcomes == [(2, False), (2, False), (3, True), (0, False)]
    payloads = values(
        warc.read_records(warc.read_index(spark, f"{tmp_path}/out")), "payload"
    )
    assert payloads == sorted([(b"one",), (b"",)] * 3 + [(random_payload,)])
    with pytest.raises(FileExistsError):
        warc.normalise_archives(archives_df, f"{tmp_path}/in")
