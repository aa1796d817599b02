from random import Random

import numpy as np
import pytest

from cabledger.llm import near_duplicates
from cabledger.llm.hashing import splitmix64
from cabledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from cabledger.llm.queries import near_duplicate_groups, read_table
from cabledger.llm.superminhash import compute_signatures
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, run_reference_sql, texts
from tests.support import assert_same_table, data_folder, values


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def test_early_stopping_matches_full_signature_computation():
    def reference_signature(elements: np.ndarray, size: int) -> list[int]:
        candidates = [[] for _ in range(size)]
        for state in elements[:, None]:
            slots = list(range(size))
            for rank in range(size):
                state = splitmix64(state)
                swap_index = rank + int(state[0]) % (size - rank)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                state = splitmix64(state)
                candidates[slots[rank]].append(rank << 48 | int(state[0]) >> 16)
        return list(map(min, candidates))

    sets = [np.arange(100 * n, 101 * n, dtype=np.uint64) for n in (1, 2, 9, 200)]
    assert compute_signatures(sets, 16).tolist() == [
        reference_signature(elements, 16) for elements in sets
    ]


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    unions = np.random.default_rng(1).integers(2**63, size=(2000, 40)).astype(np.uint64)
    left = compute_signatures(list(unions[:, :30]), 128)
    right = compute_signatures(list(unions[:, 10:]), 128)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_sample_corpus_groups_match_all_pairs_reference(spark):
    folder = data_folder("sf0.001")
    docs_df = read_table(spark, folder, "documents")
    expected = run_reference_sql("near_duplicate_groups", documents=docs_df)
    assert_same_table(near_duplicate_groups(spark, folder).toArrow(), expected)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(start: int, num_shingles: int, prefix: str = "w") -> str:
        return " ".join(f"{prefix}{n}" for n in range(start, start + num_shingles + 4))

    chain = [make_text(0, 70), make_text(10, 70), make_text(20, 70)]
    below_threshold = [make_text(0, 70, "x"), make_text(10, 71, "x")]
    short_texts = ["Two\tWORDS", " two words\n", "two words more", "É", "é"]
    groups_df = group_near_duplicates(
        texts(spark, [*chain, *below_threshold, *short_texts])
    )
    assert [row[1:3] for row in values(groups_df)] == [
        *[(70, 0)] * 3,
        *[(70, 3), (71, 4)],
        *[(1, 5), (1, 5), (1, 7), (1, 8), (1, 9)],
    ]


@pytest.fixture
def tile_sizes(monkeypatch) -> list[list[int]]:
    """Record the node count of each tile on every verification pass."""
    original_verify = near_duplicates._verified_links
    sizes = []

    def verify_spy(tiles_df, *args):
        sizes.append(
            [
                size
                for (size,) in values(tiles_df.groupBy("hub", "tile").count(), "count")
            ]
        )
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", verify_spy)
    return sizes


def test_non_duplicates_sharing_a_passage_skip_pairwise_comparison(spark, tile_sizes):
    docs_df = texts(
        spark,
        (f"{generate_text(1, 84)} {generate_text(100 + n, 20)}" for n in range(300)),
    )
    assert (
        group_near_duplicates(docs_df, SimilarityConfig(tile_places=10))
        .filter("NOT kept")
        .isEmpty()
    )
    assert tile_sizes[1] == []


def test_splitting_large_buckets_into_tiles_preserves_all_links(spark, tile_sizes):
    base_text = generate_text(1, 150)
    passage = generate_text(2, 100)
    edited_copies = [apply_random_edits(base_text, 1 + n % 5, n) for n in range(90)]
    passage_texts = [f"{passage} {generate_text(100 + n, 8 + n)}" for n in range(60)]
    docs_df = texts(spark, [*edited_copies, *passage_texts, *[edited_copies[7]] * 80])
    groups = group_near_duplicates(docs_df, SimilarityConfig(tile_places=4)).toArrow()
    assert_same_table(
        groups, run_reference_sql("near_duplicate_groups", documents=docs_df)
    )
    assert len(tile_sizes) == 2 and max(map(max, tile_sizes)) < 25


def test_assigns_group_to_every_edge_case_row(spark):
    rows = [*corpus.edge_case_rows(), (None, generate_text(1, 40) + " more")]
    groups_df = group_near_duplicates(
        corpus.with_clashing_columns(documents(spark, rows))
    )
    assert values(groups_df, "doc_id", "component_id", "kept") == [
        *[(None, None, True)] * 2,
        (None, 6, False),
        *((n, n, True) for n in (1, 2, 3, 4, 5, 6, 6, 7, 7)),
    ]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        *corpus.edge_case_rows(),
        (9, generate_text(1, 40).upper()),
        (6, generate_text(1, 40) + " more"),
    ]
    deduped_df = drop_near_duplicates(
        corpus.with_clashing_columns(documents(spark, rows))
    )
    assert values(deduped_df, "doc_id") == [
        (n,) for n in (None, None, 1, 2, 3, 4, 5, 6, 7, 7)
    ]
    corpus.assert_clashing_columns_kept(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(texts(spark, [])).isEmpty()
