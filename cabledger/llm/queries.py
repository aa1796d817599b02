"""Predefined queries on a corpus folder with the tables `documents`, `pages` and `benchmark`.

Where all or part of a result can be expressed in SQL, `sql/` has the DuckDB equivalent.
"""

from datetime import datetime, timezone
from importlib.resources import files
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from cabledger.llm import warc
from cabledger.llm.decontamination import find_contamination
from cabledger.llm.language import identify_language, fit_language_model
from cabledger.llm.main_text import extract_main_text, label_pages, fit_extractor
from cabledger.llm.mixing import MixConfig, mix_sources
from cabledger.llm.near_duplicates import group_near_duplicates
from cabledger.llm.perplexity import fit_class_model, score_texts
from cabledger.llm.personal_data import find_personal_data
from cabledger.llm.sharding import assign_shards, byte_size
from cabledger.scratch import create_scratch_folder

SHARDS = 16
MIX_CONFIG = MixConfig(volume=1.5, max_passes=2, shards=SHARDS)
COMMON_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_duckdb_sql(name: str) -> str:
    """Read the SQL statement in `sql/<name>.sql`."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def rotating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 3, 1, 2."""
    return list(islice(cycle((3, 1, 2)), len(sources)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of them from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COMMON_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*COMMON_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    return mix_sources(
        read_table(spark, folder, "documents"), rotating_weights, MIX_CONFIG
    ).usage()


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with the class model, holding out a tenth of them from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=10)
    model = fit_class_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with its text size and checksum after the shuffle."""
    return assign_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        byte_size().alias("size"),
        coalesce(crc32(col("text").cast("binary")), lit(0)).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and describe each record read back."""
    stream_folder = create_scratch_folder(spark, "warc-streams")
    seekable_folder = create_scratch_folder(spark, "warc-seekable")
    pages = read_table(spark, folder, "pages")
    now = datetime.now(timezone.utc)
    warc.normalise_archives(
        warc.write_archives(pages, stream_folder, now), seekable_folder
    )
    return warc.describe_pages(
        warc.read_records(warc.read_index(spark, seekable_folder))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents containing a benchmark item, with the item and the words that differ."""
    docs = read_table(spark, folder, "documents")
    items = read_table(spark, folder, "benchmark")
    return find_contamination(docs, items)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, fit_extractor(label_pages(pages)))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return `held_out`: whether the id's CRC-32 modulo `of` equals `fold`. False for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold).alias("held_out")
