"""Decontamination tests. The benchmark items and their corrupted copies are synthetic."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabledger.llm import tables
from cabledger.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    substring_edit_distance,
)
from tests.llm import corpus
from tests.llm.corpus import BENCHMARK, documents, generate_text, texts
from tests.support import create_dataframe, values


def reference_edit_distance(pattern, text) -> int:
    """Compute the minimum edit distance to any substring using the full DP table."""
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(database=None, deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("block_bytes", [250, 1 << 20])
def test_finds_exactly_the_matches_within_edit_threshold(spark, block_bytes):
    rng = Random(1)
    items = [rng.choices("abcde", k=rng.randint(4, 30)) for _ in range(12)]
    docs = []
    for _ in range(150):
        corrupted = list(rng.choice(items))
        for _ in range(rng.randrange(9)):
            pos = rng.randint(0, len(corrupted))
            num_deleted = rng.randint(0, 1)
            corrupted[pos : pos + num_deleted] = rng.choices("abx", k=rng.randint(0, 1))
        prefix, suffix = (rng.choices("abcde", k=rng.randrange(12)) for _ in range(2))
        docs.append(prefix + corrupted + suffix)
    expected = [
        (doc_id, item_id, distance, len(item))
        for doc_id, words in enumerate(docs)
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, words)) <= len(item) // 5
    ]

    benchmark_df = create_dataframe(spark, BENCHMARK, enumerate(map(" ".join, items)))
    config = MatchConfig(block_bytes=block_bytes)
    matches_df = find_contamination(
        texts(spark, map(" ".join, docs)), benchmark_df, config
    )
    assert values(matches_df) == expected and {row[2] for row in expected} >= {
        0,
        1,
        2,
        3,
        4,
    }


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    items = [(1, "Où est la gare du Nord?"), (2, "今天的天气非常好我们去公园")]
    docs = [
        "Q: «OÙ  est la—gare, du\nnord»",
        "他说今天的天气很好我们去公园吧",
        "où est la garenne",
    ]
    matches_df = find_contamination(
        texts(spark, docs), create_dataframe(spark, BENCHMARK, items)
    )
    assert values(matches_df) == [(0, 1, 0, 6), (1, 2, 2, 13)]


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_handles_edge_case_rows_in_documents_and_benchmark(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_limit)
    docs_df = corpus.with_clashing_columns(documents(spark, corpus.edge_case_rows()))
    suffix = " ".join(generate_text(2, 150_000, "north").split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "12 345"),
        (4, suffix),
        (4, suffix),
        (None, suffix),
    ]
    benchmark_df = create_dataframe(
        spark,
        BENCHMARK,
        [*items, (5, generate_text(1, 40)), (6, generate_text(3, 30, "south"))],
    )

    matches_df = find_contamination(docs_df, benchmark_df)
    assert values(matches_df, "doc_id", "item_id") == [
        (5, None),
        (5, 4),
        (6, 5),
        (6, 5),
        (7, 6),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert values(clean_df, "doc_id") == [(n,) for n in (None, None, 1, 2, 3, 4, 7)]
    corpus.assert_clashing_columns_kept(clean_df)


def test_empty_documents_or_benchmark_yield_no_matches(spark):
    benchmark_df = create_dataframe(spark, BENCHMARK, [(1, generate_text(1, 9))])
    empty_df = create_dataframe(spark, BENCHMARK, [])
    assert find_contamination(texts(spark, []), benchmark_df).isEmpty()
    assert drop_contaminated(texts(spark, [generate_text(1, 9)]), empty_df).count() == 1
