"""The landing directory, where garages deliver one expense file per day."""

import re
from collections.abc import Collection, Iterable
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    isnotnull,
    lit,
    md5,
    struct,
    to_csv,
    unix_micros,
)

from cabledger.functions.lookup import values_to_df
from cabledger.operators.expenses import DAILY_FILE_PATTERN, filter_daily_files
from cabledger.parallel import run_concurrently
from cabledger.schemas import EXPENSE_FIELDS, EXPENSE_ROWS
from cabledger.scratch import create_scratch_folder
from cabledger.sources.csv_files import (
    CSV_OPTIONS,
    any_line_break,
    read_first_line,
    read_lines,
)
from cabledger.sources.folder import ALL_FILES_OPTIONS, Folder

_PLAIN_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,199}")
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def daily_file_name(day: date) -> str:
    """Return the expected expense file name for a day."""
    return f"expenses_{day.isoformat()}.csv"


class LandingFolder:
    """Reads the daily files and ignores all others. See `read_lines` for `multiline`."""

    def __init__(
        self, spark: SparkSession, path: str, multiline: bool | Collection[str] = False
    ):
        self._spark = spark
        self.folder = Folder(spark, path)
        self.multiline = multiline

    def days(self) -> list[date]:
        """Return the days for which a file has landed."""
        days = []
        for name in self.folder.glob("expenses_*.csv"):
            if match := re.fullmatch(DAILY_FILE_PATTERN, name):
                with suppress(ValueError):
                    days.append(date.fromisoformat(match[1]))
        return days

    def rows(self, days: Iterable[date]) -> DataFrame:
        """Read untyped rows for the given days. `row_seq` increases within a file, with gaps."""
        file_names = map(daily_file_name, sorted(set(days)))
        raw_df = read_lines(
            self._spark, self.folder, file_names, EXPENSE_FIELDS, self.multiline
        )
        return raw_df.select(*EXPENSE_ROWS)

    def headers(self, days: Iterable[date]) -> DataFrame:
        """Return `file_name` and `header_line` (null for an empty file) for the given days."""
        file_names = map(daily_file_name, sorted(set(days)))
        files = [
            {"file_name": name, "header_line": self._header(name)}
            for name in file_names
        ]
        data_type = "struct<file_name string, header_line string>"
        return values_to_df(self._spark, "file", files, data_type).select("file.*")

    def arrivals(self) -> DataFrame:
        """Return a stream that emits the `report_date` of each daily file as it lands."""
        reader = (
            self._spark.readStream.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .options(**ALL_FILES_OPTIONS)
        )
        files_df = reader.load(
            self.folder.path, pathGlobFilter="expenses_????-??-??.csv"
        )
        return filter_daily_files(files_df.select("_metadata.file_name")).select(
            "report_date"
        )

    def _header(self, file_name: str) -> str | None:
        line = read_first_line(self.folder, file_name)
        return None if line is None else line.decode(errors="replace")


def restore_files(
    files_df: DataFrame, raw_df: DataFrame
) -> tuple[LandingFolder, list[str]]:
    """Restore archived expense files to a scratch directory so that past days can be replayed.

    Returns the landing folder and its file names in arrival order. There is about one file per
    day; only their names are collected to the driver, and the executors write the rows.
    """
    spark = files_df.sparkSession
    staging, landing = (
        Folder(spark, create_scratch_folder(spark, name))
        for name in ("lines", "landing")
    )
    files_df = files_df.withColumn("file", md5("file_name"))
    line_breaks_df = raw_df.groupBy("file_name").agg(
        any_line_break(*EXPENSE_FIELDS).alias("found")
    )
    _, arrivals, multiline_files = run_concurrently(
        spark,
        lambda: _write_lines(
            files_df.filter(isnotnull("header_line")), raw_df, staging
        ),
        files_df.select(unix_micros("landed_at"), "file_name", "file").collect,
        line_breaks_df.filter("found").join(files_df, "file_name", "left_semi").collect,
    )

    part_files = {
        name.partition("/")[0]: name for name in staging.glob("file=*/part-*")
    }
    file_names = []
    for _, name, name_hash in sorted(arrivals):
        # File names come from the data, so replace unsafe ones to prevent path traversal.
        file_names.append(name if _PLAIN_NAME.fullmatch(name) else f"stray-{name_hash}")
        if part_file := part_files.get(f"file={name_hash}"):
            staging.move(part_file, landing / file_names[-1])
        else:
            landing.touch(file_names[-1])
    return (
        LandingFolder(spark, landing.path, {row.file_name for row in multiline_files}),
        file_names,
    )


def _write_lines(files_df: DataFrame, raw_df: DataFrame, staging: Folder) -> None:
    """Write each file's header and rows, in order, to a single part file under `file=...`."""
    line = to_csv(struct(*EXPENSE_FIELDS), CSV_OPTIONS)
    (
        raw_df.join(files_df, "file_name")
        .select("file", "row_seq", line.alias("line"))
        .union(files_df.select("file", lit(None), "header_line"))
        .repartition("file")
        .sortWithinPartitions("file", asc_nulls_first("row_seq"))
        .select("file", "line")
        .write.mode("append")
        .partitionBy("file")
        .option("maxRecordsPerFile", 0)
        .text(staging.path)
    )
