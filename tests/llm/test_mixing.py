from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cabledger.llm import mixing
from cabledger.llm.mixing import (
    MixConfig,
    sample_slot_counts,
    mix_sources,
    permute,
    allocate_by_weight,
)
from cabledger.llm.queries import rotating_weights, source_mix
from cabledger.scratch import materialize
from cabledger.session import settings_applied
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import data_folder, records, values

RECIPE = MixConfig(volume=1.5, block_words=16, shards=4)


def numbered_words(spark):
    """Create 60 documents with globally unique words. Half of the documents share one source."""
    sources = ["web", "books", "web", None, "web", "Zines"]
    rows = (
        (n, "\n ".join(f"{n}:{k}" for k in range(3 + n * 7 % 40)), None, sources[n % 6])
        for n in range(60)
    )
    return documents(spark, rows)


@pytest.fixture(scope="module")
def mixture(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "RUN_DOCUMENTS", 4)
        yield mix_sources(numbered_words(spark), rotating_weights, RECIPE)


def test_allocation_redistributes_excess_within_limits():
    assert allocate_by_weight(60, [3, 1, 2], [100, 100, 100]) == [30, 10, 20]
    assert allocate_by_weight(60, [3, 1, 2, 0], [6, 100, 25, 9]) == [6, 29, 25, 0]
    assert allocate_by_weight(60, [1, 1], [5, 0]) == [5, 0]


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_each_key_produces_valid_permutation(size):
    first, second = (
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or first != second


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    counts = sample_slot_counts(np.array([30_000, 0, 10_000, 3]), 100, seed=1)
    assert counts.sum(axis=0).tolist() == [30_000, 0, 10_000, 3]
    assert set(counts.sum(axis=1)) == {400, 401}
    assert counts[:, 0].std() == pytest.approx((400 * 0.75 * 0.25) ** 0.5, rel=0.3)


def test_each_source_in_sample_corpus_meets_its_target(spark):
    rows = records(source_mix(spark, data_folder("sf0.001")))
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert sum(row["taken"] for row in source_rows) == round(target)
        assert (
            target
            <= 2 * source_rows[0]["source_size"]
            == 2 * sum(row["size"] for row in source_rows)
        )
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in rows)


def test_word_counts_match_across_blocks_documents_and_usage(mixture):
    blocks = records(mixture.blocks())
    block_word_counts = Counter(
        word for block in blocks for word in " ".join(block["texts"]).split()
    )
    sampled_rows = values(mixture.documents(), "text")
    doc_word_counts = Counter(word for (text,) in sampled_rows for word in text.split())
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in block_word_counts.elements()
    )
    assert block_word_counts == doc_word_counts and max(block_word_counts.values()) == 2
    assert words_per_doc == Counter(dict(values(mixture.usage(), "doc_id", "taken")))

    partial_block_counts = Counter(
        b["source"] for b in blocks if len(" ".join(b["texts"]).split()) != 16
    )
    assert max(partial_block_counts.values()) <= RECIPE.max_passes
    for shard in range(RECIPE.shards):
        shard_blocks = [block for block in blocks if block["shard"] == shard]
        assert sorted(block["slot"] for block in shard_blocks) == list(
            range(len(shard_blocks))
        )
        assert len({block["source"] for block in shard_blocks}) > 2


def test_mix_depends_on_seed_but_not_partitioning(spark, mixture):
    repartitioned_df = numbered_words(spark).repartition(5)
    same_seed_mix = mix_sources(repartitioned_df, rotating_weights, RECIPE)
    reseeded_mix = mix_sources(
        repartitioned_df, rotating_weights, replace(RECIPE, seed=1)
    )
    assert (
        values(same_seed_mix.usage())
        == values(mixture.usage())
        != values(reseeded_mix.usage())
    )


def test_two_full_passes_emit_each_non_blank_edge_case_row_twice_unchanged(spark):
    docs_df = corpus.with_clashing_columns(documents(spark, corpus.edge_case_rows()))
    mixture = mix_sources(docs_df, {"web": 1, "books": 1, None: 1}, MixConfig(volume=2))
    non_blank_df = docs_df.filter(r"text RLIKE '\\S'")
    columns = list(corpus.DOCUMENTS)
    assert values(mixture.documents(), *columns) == values(
        non_blank_df.union(non_blank_df), *columns
    )
    assert mixture.usage().count() == len(corpus.edge_case_rows())
    corpus.assert_clashing_columns_kept(mixture.documents())


def test_duplicate_rows_are_distributed_across_runs_and_tasks(spark):
    duplicates_df = spark.range(30_000).selectExpr("7L", "'one two three'", "'web'")
    unique_df = spark.range(10_000).selectExpr("id", "'word ' || id", "'web'")
    docs_df = duplicates_df.union(unique_df).toDF("doc_id", "text", "source")
    large_input_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "4k",
    }
    with settings_applied(spark, large_input_conf):
        mixture = mix_sources(docs_df, {"web": 1}, MixConfig(volume=2))
        mixed_df = materialize(
            mixture.documents().withColumn("task", spark_partition_id())
        )

    assert values(mixed_df, *docs_df.columns) == values(docs_df.union(docs_df))
    assert max(Counter(values(mixed_df, "task")).values()) < 80_000 / 5
    min_offset, max_offset = (
        mixture.layout.filter("size = 3").agg(F.min("offset"), F.max("offset")).first()
    )
    assert max_offset - min_offset > 3 * 30_000 + 10_000


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, []), rotating_weights).usage().isEmpty()
