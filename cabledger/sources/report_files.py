"""Daily profit reports: CSV, HTML and a list of unprofitable vehicles, all lowest profit first."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    format_string,
    inline,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    to_csv,
    when,
    zeroifnull,
)

from cabledger.functions.lookup import values_to_df
from cabledger.functions.money import CURRENCY, amount_or_zero
from cabledger.functions.text import DATE_PATTERN, format_amount, escape_html
from cabledger.operators.reports import (
    PROFIT_SORT_ORDER,
    day_totals,
    format_report_rows,
)
from cabledger.schemas import MONEY, PROFIT_REPORT
from cabledger.sources.csv_files import CSV_OPTIONS, read_lines
from cabledger.sources.folder import Folder
from cabledger.sources.tables import empty_dataframe

FILE_NAMES = {
    "csv": "profitability_{}.csv",
    "html": "profitability_{}.html",
    "losses": "loss_makers_{}.csv",
}
_CSV_COLUMNS = {
    "csv": PROFIT_REPORT,
    "losses": {"vehicle_id": "string", "profit": MONEY},
}

_PAGE_HEADER = """<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<title>Vehicle profit on %1$s</title>
<style>
  html { font: 15px/1.4 sans-serif }
  dl { display: grid; grid-template-columns: max-content max-content; column-gap: 2em }
  dd, td { margin: 0; text-align: end; font-variant-numeric: tabular-nums }
  th, td { padding: 2px 12px; border-bottom: thin solid gainsboro }
  th { white-space: pre }
  .loss { color: firebrick }
</style>
</head>
<body>
<h1>Vehicle profit on %1$s, in %2$s</h1>
<dl>
<dt>Fleet earnings</dt><dd>%3$s</dd>
<dt>Fleet cost</dt><dd>%4$s</dd>
<dt>Fleet profit</dt><dd>%5$s</dd>
<dt>Vehicles with a loss</dt><dd>%6$s of %7$s</dd>
</dl>
<table>
<thead><tr><th>Vehicle<th>Trips<th>Earnings<th>Cost<th>Profit<th>Margin</tr></thead>
<tbody>"""
_PAGE_ROW = '<tr class="%s"><th scope="row">%s</th>' + "<td>%s</td>" * 5 + "</tr>"
_PAGE_FOOTER = "</tbody>\n</table>\n</body>\n</html>"


class ReportFolder:
    """Stores each report kind in `FILE_NAMES` as `kind=<kind>/report_date=<day>/<file>`.

    Each day has exactly one file per kind regardless of row count, so a single task sorts and
    writes that file. Writing a day overwrites its existing reports without affecting other days.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def path(self, kind: str, day: date | str) -> str:
        """Return the report path for the given kind and day."""
        return (
            self._folder
            / f"kind={kind}/report_date={day}/{FILE_NAMES[kind].format(day)}"
        )

    def write(
        self,
        profit_df: DataFrame,
        days: Iterable[date] = (),
        kinds: Sequence[str] = tuple(FILE_NAMES),
        currency: str = CURRENCY,
    ) -> None:
        """Write reports for every day in `profit_df`, and for `days` even if they have no rows."""
        expected_days_df = values_to_df(
            self._spark, "report_date", sorted(set(days)), "date"
        )
        totals_df = day_totals(profit_df).join(expected_days_df, "report_date", "full")
        header_footer = [
            (kind, 0, lit(",".join(columns))) for kind, columns in _CSV_COLUMNS.items()
        ]
        header_footer += [
            ("html", 0, _render_page_header(currency)),
            ("html", 2, lit(_PAGE_FOOTER)),
        ]
        records = {
            kind: to_csv(struct(*columns), CSV_OPTIONS)
            for kind, columns in _CSV_COLUMNS.items()
        }
        records["losses"] = when(col("is_unprofitable"), records["losses"])
        body = [
            *((kind, 1, col(kind)) for kind in records),
            ("html", 1, _render_page_row()),
        ]

        def explode_sections(sections: list[tuple[str, int, Column]]) -> Column:
            selected = (
                struct(*map(lit, line)) for line in sections if line[0] in kinds
            )
            typed = (
                line.cast("struct<kind string, section int, line string>")
                for line in selected
            )
            return inline(array(*typed))

        (
            format_report_rows(profit_df.withColumns(records), "profit", *records)
            .select("report_date", explode_sections(body), *PROFIT_SORT_ORDER)
            .filter(isnotnull("line"))
            .unionByName(
                totals_df.select("report_date", explode_sections(header_footer)),
                allowMissingColumns=True,
            )
            .repartition("kind", "report_date")
            .sortWithinPartitions("kind", "report_date", "section", *PROFIT_SORT_ORDER)
            .select("kind", "report_date", "line")
            .write.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
            .mode("overwrite")
            .partitionBy("kind", "report_date")
            .text(self._folder.path)
        )
        for part_file in self._folder.glob("kind=*/report_date=*/part-*"):
            kind, day = (
                segment.partition("=")[2] for segment in part_file.split("/")[:2]
            )
            self._folder.move(part_file, self.path(kind, day))

    def read_csv(self, kind: str = "csv", multiline: bool = False) -> DataFrame:
        """Read all "csv" or "losses" reports, numbering each day's rows in `line_no`."""
        file_names = self._folder.glob(f"kind={kind}/*/{FILE_NAMES[kind].format('*')}")
        lines_df = read_lines(
            self._spark, self._folder, file_names, _CSV_COLUMNS[kind], multiline
        )
        block_keys = ["file_name", "block_start"]
        running_count = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("block_start")
        )
        offsets_df = (
            lines_df.groupBy(*block_keys)
            .agg(count("*").alias("lines"), F.max("row_seq").alias("last"))
            .select(*block_keys, (running_count - col("last")).alias("shift"))
        )
        return (
            lines_df.join(offsets_df, block_keys)
            .fillna({"vehicle_id": ""})
            .select(
                _extract_report_date("file_name"),
                expr("row_seq + shift AS line_no"),
                *_CSV_COLUMNS[kind],
            )
        )

    def read_pages(self) -> DataFrame:
        """Return `page_rows`, `marked_rows` and the formatted totals for each HTML report."""
        paths = [
            self._folder / name for name in self._folder.glob("kind=html/*/*.html")
        ]
        lines_df = empty_dataframe(
            self._spark, {"value": "string", "file_name": "string"}
        )
        if paths:
            lines_df = self._spark.read.text(paths).select(
                "value", "_metadata.file_name"
            )

        def extract_total(name: str) -> Column:
            total_text = regexp_extract(
                "value", f"^<dt>Fleet {name}</dt><dd>(.*)</dd>", 1
            )
            return F.max(total_text).alias(f"{name}_text")

        return lines_df.groupBy(_extract_report_date("file_name")).agg(
            count_if(col("value").startswith("<tr class=")).alias("page_rows"),
            count_if(col("value").startswith('<tr class="loss"')).alias("marked_rows"),
            *map(extract_total, ("earnings", "cost", "profit")),
        )


def _render_page_header(currency: str) -> Column:
    return format_string(
        _PAGE_HEADER,
        col("report_date").cast("string"),
        escape_html(lit(currency)),
        *(
            format_amount(amount_or_zero(name))
            for name in ("fleet_earnings", "fleet_cost", "fleet_profit")
        ),
        zeroifnull("unprofitable"),
        zeroifnull("vehicles"),
    )


def _render_page_row() -> Column:
    cells = ("trips", "earnings_text", "cost_text", "profit_text", "margin_text")
    return format_string(_PAGE_ROW, "row_class", escape_html(col("vehicle_id")), *cells)


def _extract_report_date(file_name_col: str) -> Column:
    return (
        regexp_extract(file_name_col, DATE_PATTERN, 0).cast("date").alias("report_date")
    )
