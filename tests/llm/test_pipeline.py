from collections import Counter

import corpus_pipeline
from cabledger.llm.tables import stored
from tests.llm import corpus
from tests.llm.corpus import BENCHMARK, DOCUMENTS, documents, generate_text
from tests.support import create_dataframe, records, values

BENCHMARK_ITEM = generate_text(99, 25)


def write_corpus(spark, corpus_dir, docs_df) -> str:
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_dataframe(spark, BENCHMARK, [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [
        *corpus.edge_case_rows(),
        (10, generate_text(10, 200), "west", "web"),
        (11, generate_text(10, 198), "west", "books"),
        (12, f"{generate_text(12, 100)} {BENCHMARK_ITEM.upper()}", "west", "web"),
    ]
    docs_df = corpus.with_clashing_columns(documents(spark, rows))
    corpus_dir = write_corpus(spark, tmp_path, docs_df)
    input_dtypes = docs_df.dtypes
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, corpus_dir), name)
        rows_by_stage[name] = records(docs_df.select("doc_id", "text", "n_chars"))
    id_counts = {
        name: Counter(row["doc_id"] for row in output)
        for name, output in rows_by_stage.items()
    }
    word_counts = {
        name: sum(len(row["text"].split()) for row in output)
        for name, output in rows_by_stage.items()
    }

    assert id_counts["language_id"] == Counter([None, 5, 6, 6, 7, 7, 10, 11, 12])
    assert id_counts["near_dedup"] == Counter([None, 5, 6, 7, 7, 10, 12])
    assert id_counts["decontamination"] == Counter([None, 5, 6, 7, 7, 10])
    assert abs(word_counts["source_mixing"] - 1.5 * word_counts["decontamination"]) <= 1
    assert (
        id_counts["sharding"]
        == id_counts["source_mixing"]
        == Counter([None, 5, 6, 7, 7, 10] * 2)
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows_by_stage["sharding"])
    assert len(set(values(docs_df, "shard", "slot"))) == len(rows_by_stage["sharding"])
    corpus.assert_clashing_columns_kept(docs_df)


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    sharded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents(spark, []))
    )
    assert sharded_df.columns == [*DOCUMENTS, "shard", "slot"] and sharded_df.isEmpty()
