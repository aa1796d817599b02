"""Data quality checks that an expense file must pass before its day is reconciled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    find_in_set,
    isnull,
    lit,
    map_from_arrays,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from cabledger.functions.text import is_negative, is_number
from cabledger.operators.expenses import AMOUNT_COLUMNS, filter_daily_files
from cabledger.operators.joins import join_aggregates
from cabledger.schemas import EXPENSE_FIELDS

HEADER = ",".join(EXPENSE_FIELDS)
MAX_REPORTED_PROBLEMS = 10
_PROBLEM_COLUMNS = ("row_seq", "field", "report_date", "vehicle_id", "problem")


def find_file_problems(files: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Each daily file with its row count and its `problem`: empty, unexpected columns, or null."""
    counts = raw_rows.groupBy("file_name").agg(count("*").alias("data_rows"))
    return _check_files(files, counts).select(
        "report_date", "file_name", "data_rows", "problem"
    )


def row_problems(raw_rows: DataFrame) -> DataFrame:
    """Return one row per invalid field: duplicate vehicles and negative or non-numeric amounts."""
    rows = _with_display_name(raw_rows)
    return _find_duplicate_vehicles(rows).union(_find_invalid_amounts(rows))


def validate_daily_files(
    files: DataFrame, raw_rows: DataFrame, fleet_size: int
) -> DataFrame:
    """Return each daily file's validation result, with a message telling the garage what to fix.

    Any problem fails the day. A row count that differs from the fleet size is only a warning,
    since vehicles join and leave the fleet.
    """
    row_count = count("*")
    vehicle_count = count_distinct("name")
    invalid_amount_count = size(F.filter(array(*AMOUNT_COLUMNS), _is_invalid_amount))
    counts = (
        _with_display_name(raw_rows)
        .groupBy("file_name")
        .agg(
            row_count.alias("data_rows"),
            vehicle_count.alias("vehicles"),
            (row_count - vehicle_count + F.sum(invalid_amount_count)).alias(
                "row_problems"
            ),
        )
    )
    passed = isnull("problem") & (col("row_problems") == 0)
    return (
        _check_files(files, counts)
        .join(_summarise_problems(row_problems(raw_rows)), "report_date", "left")
        .select(
            "report_date",
            passed.alias("passed"),
            "data_rows",
            "vehicles",
            "row_problems",
            coalesce("problem", "first_problems").alias("message"),
            (passed & (col("data_rows") != fleet_size)).alias("count_warning"),
        )
    )


def _check_files(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Join daily files to their counts (0 if there are no rows) and add a file-level `problem`."""
    is_empty = (col("data_rows") == 0) | isnull("header_line")
    problem = when(is_empty, "empty").when(
        col("header_line") != HEADER, "unexpected columns"
    )
    files_with_counts = (
        filter_daily_files(files).join(counts, "file_name", "left").fillna(0)
    )
    return files_with_counts.withColumn("problem", problem)


def _with_display_name(raw_rows: DataFrame) -> DataFrame:
    """Keep rows from daily files and add `name`, the vehicle ID as shown in error messages."""
    return filter_daily_files(raw_rows).withColumn(
        "name", coalesce("vehicle_id", lit(""))
    )


def _find_duplicate_vehicles(rows: DataFrame) -> DataFrame:
    keys = ["report_date", "name"]
    duplicate_keys = (
        rows.groupBy(*keys)
        .agg(F.min("row_seq").alias("first_seq"), count("*").alias("mentions"))
        .filter("mentions > 1")
    )
    problem = concat(lit("duplicate vehicle "), "name")
    return (
        join_aggregates(rows, duplicate_keys, keys)
        .filter("row_seq > first_seq")
        .withColumns({"field": lit("vehicle_id"), "problem": problem})
        .select(*_PROBLEM_COLUMNS)
    )


def _is_invalid_amount(amount: Column) -> Column:
    return ~is_number(amount) | is_negative(amount)


def _find_invalid_amounts(rows: DataFrame) -> DataFrame:
    amounts = map_from_arrays(lit(list(AMOUNT_COLUMNS)), array(*AMOUNT_COLUMNS))
    raw = coalesce("raw", lit(""))
    parse_error = concat("field", lit(" is not a number ('"), raw, lit("')"))
    message = when(is_number(raw), concat(lit("negative "), "field")).otherwise(
        parse_error
    )
    return (
        rows.select("*", explode(amounts).alias("field", "raw"))
        .filter(_is_invalid_amount(raw))
        .withColumn("problem", concat("name", lit(": "), message))
        .select(*_PROBLEM_COLUMNS)
    )


def _summarise_problems(problems: DataFrame) -> DataFrame:
    # Spark applies the rank limit before the shuffle, so a file with many errors causes no skew.
    window = Window.partitionBy("report_date").orderBy("row_seq", _field_position())
    sorted_problems = sort_array(collect_list(struct("rank", "problem")))
    return (
        problems.withColumn("rank", row_number().over(window))
        .filter(col("rank") <= MAX_REPORTED_PROBLEMS)
        .groupBy("report_date")
        .agg(array_join(sorted_problems.problem, "; ").alias("first_problems"))
    )


def _field_position() -> Column:
    return find_in_set("field", lit(HEADER))
