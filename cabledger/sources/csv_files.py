"""CSV options for expense files and reports, and a reader that tracks row order within files."""

import codecs
import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    explode,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
)

from cabledger.schemas import Schema, to_ddl
from cabledger.sources.folder import Folder
from cabledger.sources.tables import empty_dataframe

# RFC 4180: quotes are escaped by doubling, not with a backslash, and whitespace is significant.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Much larger than any expected header, so a line truncated at this size is invalid anyway.
_HEADER_BYTES = 4096
_WHITESPACE_BYTES = bytes(range(ord(" ") + 1))
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?[^,\r\n]*+'
_OPEN_QUOTE = re.compile(
    rf'(?:(?!"(?:[^"]|"")*+$){_FIELD_PATTERN},)*+"(?:[^"]|"")*+'.encode()
)
_ROW_LOCATION_SCHEMA = {
    "file_name": "string",
    "block_start": "bigint",
    "row_seq": "bigint",
}


def read_first_line(folder: Folder, file_name: str) -> bytes | None:
    """Return a file's first line, or None if the file is empty.

    A long line may be truncated, but enough is read to determine whether it is blank.
    """
    size = _HEADER_BYTES
    while lines := (head := folder.head(file_name, size)).splitlines():
        if (
            len(lines) > 1
            or len(head) < size
            or head.removeprefix(codecs.BOM_UTF8).strip(_WHITESPACE_BYTES)
        ):
            return lines[0]
        size *= 16
    return None


def read_lines(
    spark: SparkSession,
    folder: Folder,
    file_names: Iterable[str],
    schema: Schema,
    multiline: bool | Collection[str] = False,
) -> DataFrame:
    """Read CSV files, always skipping the first line and mapping fields by position.

    Spark splits large files into blocks and reads them in parallel. Each row includes its
    `file_name`, the byte offset `block_start`, and a `row_seq` that increases throughout the file
    and is consecutive within a block. `multiline` is either a flag for all files or the names of
    the files whose fields may contain line breaks. Multiline files are read as a single block.
    """
    paths_by_mode = defaultdict(list)
    for name in file_names:
        is_multiline = multiline if isinstance(multiline, bool) else name in multiline
        header = (read_first_line(folder, name) or b"").removeprefix(codecs.BOM_UTF8)
        # Spark skips a blank first line, and would then treat the first data row as the header.
        has_header = bool(header if is_multiline else header.strip(_WHITESPACE_BYTES))
        has_unclosed_quote = is_multiline and bool(_OPEN_QUOTE.fullmatch(header))
        paths_by_mode[is_multiline, has_header, has_unclosed_quote].append(
            folder / name
        )
    if not paths_by_mode:
        return empty_dataframe(spark, {**schema, **_ROW_LOCATION_SCHEMA})
    return reduce(
        DataFrame.union,
        (
            _read_csv(spark, paths, schema, *mode)
            for mode, paths in paths_by_mode.items()
        ),
    )


def any_line_break(*columns: str) -> Column:
    """Return an aggregate that is true if any value has a line break, requiring `multiline`."""
    return count_if(concat_ws("", *columns).rlike(r"[\r\n]")) > 0


def _read_csv(
    spark: SparkSession,
    paths: list[str],
    schema: Schema,
    multiline: bool,
    has_header: bool,
    has_unclosed_quote: bool,
) -> DataFrame:
    location_cols = (
        "_metadata.file_name",
        col("_metadata.file_block_start").alias("block_start"),
    )
    if has_unclosed_quote:
        # The CSV reader would parse the following lines as part of the header's unclosed field.
        body = regexp_replace("value", r"\A[^\r\n]*+", "")
        record = explode(
            regexp_extract_all(
                body, lit(rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), 0
            )
        )
        fields = from_csv("record", to_ddl(schema), CSV_OPTIONS).alias("fields")
        records_df = spark.read.text(paths, wholetext=True).select(
            record.alias("record"), *location_cols
        )
        parsed_df = (
            records_df.filter("record != ''")
            .select(fields, "*")
            .select("fields.*", "*")
        )
    else:
        reader = spark.read.options(
            **{**CSV_OPTIONS, "header": has_header}, multiLine=multiline
        )
        parsed_df = (
            reader.schema(to_ddl(schema)).csv(paths).select(*schema, *location_cols)
        )
    # A task reads fewer rows than a block has bytes, so `row_seq` ranges of blocks never overlap.
    task_row_index = monotonically_increasing_id() % 2**33
    numbered_df = parsed_df.withColumn(
        "row_seq", col("block_start") + task_row_index + 1
    )
    return numbered_df.select(*schema, *_ROW_LOCATION_SCHEMA)
