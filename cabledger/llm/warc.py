"""Write WARC archives, make them seekable, and read their records through an offset index.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
`normalise_archives` decompresses it once and writes each record as a separate gzip member, with a
sidecar index of offsets. The result is still a valid `.warc.gz`, and tasks can fetch its records by
offset in parallel.

Tasks stream the files on shared storage. Each step persists a manifest of completed files for the
next step to read, so task retries do not produce duplicates.
"""

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import datetime, timezone
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha1,
    struct,
    substring_index,
)

from cabledger.llm.batches import or_empty
from cabledger.llm.tables import broadcast_if_small, stored
from cabledger.llm.warc_records import (
    CHUNK_BYTES,
    RECORD_END,
    CorruptArchiveError,
    Record,
    format_record,
    new_file,
    open_file,
    parse_records,
)
from cabledger.operators.joins import join_aggregates
from cabledger.sources.folder import Folder

INDEX_SUFFIX = ".index.jsonl"

# Maps each index column to the WARC header field it is copied from.
INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "stated_digest": "warc-payload-digest",
}

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a record per (`page_id`, `url`, `html`) row and return each output file's `path`.

    `output_dir` must be empty. Each file is a single gzip stream at the fastest level, holding up
    to about `file_bytes` uncompressed. Payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the largest id becomes the response, and the rest become revisits with no payload.
    The ids are stored in the `Page-ID` and `Refers-To-Page` headers.

    Null html becomes an empty payload, a null url becomes "about:blank", and whitespace in urls is
    escaped. Rows that tie for the largest id are all responses; null ids rank lowest. Other columns
    are ignored, and empty input produces no files.
    """
    target_dir = _require_empty_folder(pages.sparkSession, output_dir)
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = or_empty("html").cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    originals = (
        hashed.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    originals = broadcast_if_small(
        stored(originals.drop("copies"), "repeated-payloads")
    )
    refers_to = expr("IF(page_id <=> original, NULL, original)")
    annotated = hashed.join(originals, "digest", "left").withColumn(
        "original", refers_to
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = f"{target_dir}/pages-{TaskContext.get().partitionId():05d}"
        indexed_pages = enumerate(
            page for batch in batches for page in batch.to_pylist()
        )
        records = (
            _format_page_record(page, f"{prefix}#{n}", warc_date)
            for n, page in indexed_pages
        )
        for file_number, first_record in zip(count(), records):
            path = f"{prefix}-{file_number:03d}.warc.gz"
            with new_file(path) as file, gzip.GzipFile(
                "", "wb", 1, file, mtime=0
            ) as stream:
                bytes_written = stream.write(first_record)
                while bytes_written < file_bytes and (record := next(records, None)):
                    bytes_written += stream.write(record)
            yield pa.record_batch({"path": [path]})

    return stored(
        annotated.mapInArrow(write_partition, "path string"), "written-archives"
    )


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the `path` of every non-empty `.warc.gz` file in a directory."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    return reader.load(archive_dir).select("path")


def normalise_archives(
    archives: DataFrame, output_dir: str, level: int = 6
) -> DataFrame:
    """Rewrite the archive at each `path` into an empty directory, with one gzip member per record.

    Returns one row per archive: `source`, the new `path`, a `records` count and a nullable
    `problem`. Record bytes and order are preserved. Records are streamed in chunks, so they can be
    any size, and the source can have any number of gzip members. For a corrupt archive, all records
    before the corruption are kept. Null paths are skipped, duplicate paths are read once, and
    source files are never modified.
    """
    target_dir = _require_empty_folder(archives.sparkSession, output_dir)
    sources = stored(archives.select("path").dropna().distinct(), "archives")
    arrow_schema = pa.schema(
        {
            "source": pa.string(),
            "path": pa.string(),
            "records": pa.int64(),
            "problem": pa.string(),
        }
    )

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in (path for batch in batches for path in batch["path"].to_pylist()):
            # Prefix a hash of the full path, since sources in different directories may share a name.
            name = f"{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}-{source.rpartition('/')[2]}"
            row = (
                source,
                f"{target_dir}/{name}",
                *_rewrite_archive(source, f"{target_dir}/{name}", level),
            )
            yield pa.record_batch([[value] for value in row], schema=arrow_schema)

    repartitioned = sources.repartition(max(1, sources.count()))
    spark_schema = "source string, path string, records bigint, problem string"
    return stored(
        repartitioned.mapInArrow(normalise_partition, spark_schema),
        "normalised-archives",
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return `path`, `offset`, `length` and the `INDEXED_FIELDS` for each normalised record."""
    root = Folder(spark, archive_dir).path
    string_fields = ", ".join(f"{name} string" for name in ("file", *INDEXED_FIELDS))
    reader = spark.read.schema(f"offset bigint, length bigint, {string_fields}")
    entries = reader.json(root, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}")
    return entries.select(concat(lit(f"{root}/"), "file").alias("path"), "*").drop(
        "file"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the `fields` (keyed by lowercase name) and `payload` for any subset of index rows.

    The payload is the content block without any HTTP headers. It is empty for revisit records.
    """
    arrow_schema = pa.schema(
        {"fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
    )

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for path, file_entries in groupby(entries, itemgetter("path")):
            with open_file(path) as file:
                for _, chunk in groupby(
                    file_entries, lambda entry: entry["offset"] // CHUNK_BYTES
                ):
                    members = (
                        file.read_at(entry["length"], entry["offset"])
                        for entry in chunk
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(_parse_member, members)), arrow_schema
                    )

    locations = index.select("path", "offset", "length")
    return locations.mapInArrow(
        fetch_records, "fields map<string, string>, payload binary"
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Summarise records from `write_archives`, computing sizes and digests from the actual payloads.

    Returns `page_id`, `payload_bytes`, `payload_digest` (SHA-1), `record_type` and `refers_to`.
    A revisit takes the size and digest of the response it references, or nulls if that is missing.
    """

    def get_field(name: str) -> Column:
        return col("fields")[name]

    payload_size = F.length("payload").cast("bigint")
    record_stats = records.select(
        get_field("page-id").cast("bigint").alias("page_id"),
        get_field("warc-type").alias("record_type"),
        get_field("refers-to-page").cast("bigint").alias("refers_to"),
        substring_index(get_field("warc-payload-digest"), ":", -1).alias(
            "stated_digest"
        ),
        struct(payload_size.alias("bytes"), sha1("payload").alias("digest")).alias(
            "own"
        ),
    )
    record_stats = stored(record_stats, "measured-records")
    responses = record_stats.filter("record_type = 'response'").selectExpr(
        "page_id AS refers_to", "own.digest AS stated_digest", "own AS named"
    )
    join_keys = ["refers_to", "stated_digest"]
    payload_expr = "IF(record_type = 'revisit', named, own)"
    return join_aggregates(
        record_stats, responses.distinct(), join_keys, "left"
    ).selectExpr(
        "page_id",
        f"{payload_expr}.bytes AS payload_bytes",
        f"{payload_expr}.digest AS payload_digest",
        "record_type",
        "refers_to",
    )


def _require_empty_folder(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    if folder.glob("*"):
        raise FileExistsError(f"{folder.path} is not empty")
    folder.touch("_STARTED")
    return folder.path


def _format_page_record(page: dict, record_key: str, warc_date: str) -> bytes:
    is_revisit = page["original"] is not None
    url = _UNSAFE_IN_FIELD.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page": page["original"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    return format_record(
        fields, http_header if is_revisit else http_header + page["payload"]
    )


def _rewrite_archive(source: str, target: str, level: int) -> tuple[int, str | None]:
    """Rewrite and index one archive; return the record count and any corruption error message."""
    record_count, offset = 0, 0
    with ExitStack() as stack:
        # Open the index first so it is committed last and never points to a missing archive.
        index = stack.enter_context(new_file(target + INDEX_SUFFIX))
        archive = stack.enter_context(new_file(target))
        stream = gzip.GzipFile(
            fileobj=stack.enter_context(open_file(source)), mode="rb"
        )
        try:
            for record in parse_records(stream):
                length = _write_member(record, archive, level)
                entry = {
                    "file": target.rpartition("/")[2],
                    "offset": offset,
                    "length": length,
                }
                entry |= {
                    name: record.fields.get(field)
                    for name, field in INDEXED_FIELDS.items()
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                record_count, offset = record_count + 1, offset + length
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            return record_count, str(error)
    return record_count, None


def _write_member(record: Record, archive: pa.NativeFile, level: int) -> int:
    """Write a gzip member and return its length. It is closed even if a large block is truncated."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    length = archive.write(compressor.compress(record.head + next(record.block, b"")))
    try:
        length += sum(
            archive.write(compressor.compress(chunk)) for chunk in record.block
        )
    finally:
        length += archive.write(compressor.compress(RECORD_END) + compressor.flush())
    return length


def _parse_member(member: bytes) -> dict:
    record = next(parse_records(io.BytesIO(zlib.decompress(member, _GZIP_WBITS))))
    block = b"".join(record.block)
    if record.fields.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    return {"fields": record.fields, "payload": block}
