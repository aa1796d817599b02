from collections import Counter, defaultdict
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from cabledger.llm import sharding
from cabledger.llm.queries import byte_balanced_shards
from cabledger.llm.sharding import assign_shards, byte_size, write_shards
from cabledger.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, texts
from tests.support import data_folder, get_physical_plan, values


def shard_bytes(df) -> list[int]:
    """Return the byte size of each non-empty shard, asserting that its slots are contiguous."""
    slots, sizes = defaultdict(list), defaultdict(int)
    for shard, slot, size in values(df, "shard", "slot", "size"):
        slots[shard].append(slot)
        sizes[shard] += size
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    return list(sizes.values())


@pytest.fixture(scope="module")
def docs(spark):
    """Return a skewed corpus in which a third of the rows have identical text."""
    text_expr = (
        "IF(id % 3 = 0, repeat('copy ', 10), repeat('x', int(id * 7 % 90)) || id)"
    )
    return spark.range(60_000).selectExpr("id AS doc_id", f"{text_expr} AS text")


def test_shards_and_partitions_are_balanced_despite_many_duplicates(docs):
    sharded_df = assign_shards(docs, 7, tolerance=0.0005, part_bytes=100_000)
    sizes = shard_bytes(sharded_df.withColumn("size", byte_size()))
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.001)
    partition_counts_df = sharded_df.groupBy(spark_partition_id()).count()
    assert max(values(partition_counts_df, "count")) < (60_000 / 20,)
    assert get_physical_plan(sharded_df).count(") Exchange") == 1


def test_finds_thousands_of_splitters_in_few_passes(docs):
    with mock.patch.object(
        sharding, "_count_below", wraps=sharding._count_below
    ) as count_below_spy:
        assign_shards(docs, 16, part_bytes=1000)
    assert count_below_spy.call_count <= 6


@pytest.mark.parametrize("url", ["'same'", "string(id)"])
def test_duplicate_texts_with_null_ids_are_spread_across_shards_and_partitions(
    spark, url
):
    duplicates_df = spark.range(20_000).selectExpr(
        "bigint(NULL)", "repeat('copy ', 10)", url
    )
    unique_df = spark.range(40_000).selectExpr(
        "id", "repeat('x', 40) || id", "string(id)"
    )
    docs_df = duplicates_df.union(unique_df).toDF("doc_id", "text", "url")
    sharded_df = assign_shards(docs_df, 7, tolerance=0.0005, part_bytes=100_000)
    result_df = materialize(
        sharded_df.withColumns({"size": byte_size(), "task": spark_partition_id()})
    )

    sizes = shard_bytes(result_df)
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.001)
    assert values(result_df, *docs_df.columns) == values(docs_df)
    assert max(Counter(values(result_df, "task")).values()) < 60_000 / 15


def test_identical_rows_are_distributed_evenly(spark):
    docs_df = corpus.with_clashing_columns(documents(spark, [(None, None)] * 10))
    sharded_df = assign_shards(docs_df, 5)
    assert values(sharded_df, "shard", "slot") == [divmod(n, 2) for n in range(10)]
    corpus.assert_clashing_columns_kept(sharded_df)


def test_partitioning_does_not_change_the_result(docs):
    baseline_df, repartitioned_df = (
        assign_shards(df, 3).drop("text") for df in (docs, docs.repartition(3))
    )
    assert values(baseline_df) == values(repartitioned_df)


def test_shards_of_large_rows_split_at_nearest_row_boundary(spark):
    sharded_df = byte_balanced_shards(spark, data_folder("sf0.01"))
    sizes, (max_row_size,) = shard_bytes(sharded_df), max(values(sharded_df, "size"))
    assert sizes == pytest.approx([sum(sizes) / 16] * 16, abs=max_row_size)


def test_assigns_slots_to_edge_case_rows_and_overwrites_existing_shard_column(spark):
    docs_df = corpus.with_clashing_columns(documents(spark, corpus.edge_case_rows()))
    sharded_df = assign_shards(docs_df.withColumn("shard", lit("old")))
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert values(sharded_df, *corpus.DOCUMENTS) == values(docs_df, *corpus.DOCUMENTS)
    assert len(shard_bytes(sharded_df.withColumn("size", byte_size()))) <= 3
    corpus.assert_clashing_columns_kept(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(texts(spark, [])).isEmpty()


def test_written_shards_are_in_slot_order(spark, tmp_path):
    docs_df = texts(spark, (generate_text(n, 9) for n in range(50)))
    write_shards(assign_shards(docs_df, 2), f"{tmp_path}/out")
    for shard in (0, 1):
        (shard_file,) = tmp_path.glob(f"out/shard={shard}/*.parquet")
        slots = pq.read_table(shard_file)["slot"].to_pylist()
        assert slots == list(range(len(slots))) and 20 <= len(slots) <= 30
