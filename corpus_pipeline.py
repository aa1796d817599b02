"""From raw documents to training shards, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT

Each stage takes a SparkSession, the previous stage's full output and the corpus directory.
All stages but the last return their input columns, including any extra ones, and empty input yields
empty output. Texts are processed in full, regardless of length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cabledger.llm.decontamination import drop_contaminated
from cabledger.llm.language import filter_known_languages, fit_language_model
from cabledger.llm.mixing import mix_sources
from cabledger.llm.near_duplicates import drop_near_duplicates
from cabledger.llm.queries import MIX_CONFIG, SHARDS, read_table, rotating_weights
from cabledger.llm.sharding import assign_shards, write_shards
from cabledger.llm.tables import stored
from cabledger.session import start_session


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language labelled in `docs`.

    The filter ignores a row's own label, which may be null. Duplicate rows get the same result.
    """
    return filter_known_languages(docs, fit_language_model(docs))


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID in each group.

    Null IDs sort last. Null texts and texts with no words are not duplicates of each other.
    """
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, including each zero, one or two times.

    If only some blocks of a document are sampled, `text` and `n_chars` reflect the sampled words.
    A null source is treated as a separate source, and texts with no words are never sampled.
    """
    mixed = mix_sources(docs, rotating_weights, MIX_CONFIG).documents()
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign or overwrite `shard` and `slot` for every row, including duplicates and rows with nulls."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", known_languages),
    ("near_dedup", one_per_group),
    ("decontamination", without_benchmark),
    ("source_mixing", mixed_to_weights),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as a table in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(start_session("corpus pipeline"), options.corpus), options.output)
