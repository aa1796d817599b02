import math
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cabledger.llm import batches, word_classes
from cabledger.llm.perplexity import (
    END_TOKEN,
    ClassModelConfig,
    fit_class_model,
    score_texts,
)
from cabledger.llm.queries import class_model_scores, read_table
from cabledger.llm.word_classes import (
    find_best_moves,
    count_class_pairs,
    cluster_by_exchange,
    evaluate_moves,
)
from cabledger.llm.word_pairs import Neighbours, PairBlocks
from tests.llm import corpus
from tests.llm.corpus import documents, run_reference_sql, texts
from tests.support import assert_same_table, data_folder, records, values

PARTS_OF_SPEECH = [
    "the a some".split(),
    "cat dog fox owl".split(),
    "runs sits hides".split(),
]
SENTENCES = [
    " ".join(map(Random(n).choice, PARTS_OF_SPEECH * (1 + n % 3))) for n in range(200)
]
SMALL_SHAPE = ClassModelConfig(
    classes=4, clustered_words=10, ending_pools=4, shared_tokens=0
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_class_model(texts(spark, SENTENCES), SMALL_SHAPE)


def test_clustering_converges_to_local_optimum():
    token_ids = np.random.default_rng(1).zipf(1.3, 3000) % 15
    bigram_counts = np.zeros((15, 15))
    np.add.at(bigram_counts, (np.roll(token_ids, 1), token_ids), 1)

    def log_likelihood(classes: np.ndarray) -> float:
        class_pairs = count_class_pairs(bigram_counts, classes, 4)
        expected = np.outer(class_pairs.sum(axis=1), class_pairs.sum(axis=0))
        return sum(
            n * math.log(n / e) for n, e in zip(class_pairs.flat, expected.flat) if n
        )

    assignments = cluster_by_exchange(bigram_counts, 4, 50)
    assert assignments[0] == 0 and assignments[1:].min() > 0
    for unit in range(1, 15):
        candidates = (
            np.where(np.arange(15) == unit, target, assignments) for target in (1, 2, 3)
        )
        assert (
            max(map(log_likelihood, candidates)) <= log_likelihood(assignments) + 1e-6
        )


def test_word_classes_match_parts_of_speech(model):
    classes = dict(values(model.word_classes(), "token", "class"))
    clusters = {
        frozenset(word for word in classes if classes[word] == n)
        for n in classes.values()
    }
    assert clusters == set(map(frozenset, [[END_TOKEN], *PARTS_OF_SPEECH]))


def test_less_frequent_words_are_classified_by_context_not_suffix(spark):
    nouns = ["duckling", "starling"]
    verbs = ["howling", "prowling"]
    extra_sentences = [f"the {noun} runs" for noun in nouns] + [
        f"a cat {verb}" for verb in verbs
    ]
    model = fit_class_model(texts(spark, SENTENCES + extra_sentences * 6), SMALL_SHAPE)
    classes = dict(values(model.word_classes(), "token", "class"))
    assert [classes[word] for word in nouns + verbs] == [classes["cat"]] * 2 + [
        classes["runs"]
    ] * 2
    assert classes["cat"] != classes["runs"]


def test_joined_and_shared_token_lookups_produce_same_scores(spark):
    train_df = texts(
        spark, [corpus.generate_text(n, 150) for n in range(20)] + SENTENCES
    )
    test_df = texts(
        spark,
        [corpus.generate_text(99, 80), "unseen unheard owl owl", "", *SENTENCES[:3]],
    )
    configs = (
        replace(SMALL_SHAPE, max_sweeps=3, shared_tokens=n) for n in (5, 100_000)
    )
    joined_scores, shared_scores = (
        dict(
            values(
                score_texts(test_df, fit_class_model(train_df, config)),
                "doc_id",
                "score",
            )
        )
        for config in configs
    )
    assert joined_scores == pytest.approx(shared_scores, rel=1e-12)


def test_proposed_moves_match_brute_force_best_moves():
    rng = np.random.default_rng(2)
    units = np.arange(40)
    token_ids = rng.zipf(1.3, 1500) % 40
    classes = np.append(0, rng.integers(1, 5, 39))
    bigram_counts = np.zeros((40, 40))
    np.add.at(bigram_counts, (np.roll(token_ids, 1), token_ids), 1)

    def log_likelihood(unit: int, target: int) -> float:
        class_pairs = count_class_pairs(
            bigram_counts, np.where(units == unit, target, classes), 5
        )
        expected = np.outer(class_pairs.sum(axis=1), class_pairs.sum(axis=0))
        return sum(
            n * math.log(n / e) for n, e in zip(class_pairs.flat, expected.flat) if n
        )

    context_counts = np.stack([bigram_counts, bigram_counts.T], axis=1)
    block = Neighbours(
        units, *np.nonzero(context_counts), context_counts[context_counts > 0]
    )
    proposed = dict(
        zip(
            *find_best_moves(
                block, classes, count_class_pairs(bigram_counts, classes, 5)
            )
        )
    )
    best = {
        unit: max(range(1, 5), key=lambda target: log_likelihood(unit, target))
        for unit in units[1:]
    }
    assert proposed == {
        unit: target for unit, target in best.items() if target != classes[unit]
    }


def test_proposed_moves_are_independent_of_tile_size(monkeypatch):
    rng = np.random.default_rng(3)
    token_ids = rng.zipf(1.3, 1500) % 40
    classes = np.append(0, rng.integers(1, 5, 39))
    bigram_counts = np.zeros((40, 40))
    np.add.at(bigram_counts, (np.roll(token_ids, 1), token_ids), 1)
    context_counts = np.stack([bigram_counts, bigram_counts.T], axis=1)
    block = Neighbours(
        np.arange(40), *np.nonzero(context_counts), context_counts[context_counts > 0]
    )

    untiled_moves = find_best_moves(
        block, classes, count_class_pairs(bigram_counts, classes, 5)
    )
    monkeypatch.setattr(word_classes, "_TILE_UNITS", 7)
    tiled_moves = find_best_moves(
        block, classes, count_class_pairs(bigram_counts, classes, 5)
    )
    assert len(untiled_moves[0]) and np.array_equal(tiled_moves, untiled_moves)


def test_computes_exact_counts_for_multiple_move_trials_in_one_pass(spark):
    rng = np.random.default_rng(4)
    token_ids = rng.zipf(1.3, 1500) % 40
    classes = rng.integers(1, 64, 40).astype(np.uint8)
    bigram_counts = np.zeros((40, 40))
    layout = PairBlocks(units=40, blocks=3)
    np.add.at(bigram_counts, (np.roll(token_ids, 1), token_ids), 1)
    bigrams_df = spark.createDataFrame(
        pa.table({"first": np.roll(token_ids, 1), "second": token_ids})
    )
    counts_df = layout.summed(
        layout.pieces(bigrams_df, lambda batch: [map(np.array, batch.columns)])
    )
    units = rng.permutation(30)
    targets = rng.integers(1, 64, 30)

    with mock.patch.object(
        counts_df, "mapInArrow", wraps=counts_df.mapInArrow
    ) as map_spy:
        class_pairs = count_class_pairs(bigram_counts, classes, 64)
        trials = dict(
            evaluate_moves(counts_df, layout, classes, class_pairs, units, targets)
        )

    assert list(trials) == [30, 15, 7, 3, 1] and map_spy.call_count == 2
    for num_moves, trial_counts in trials.items():
        updated_classes = classes.copy()
        updated_classes[units[:num_moves]] = targets[:num_moves]
        assert np.array_equal(
            trial_counts, count_class_pairs(bigram_counts, updated_classes, 64)
        )


def test_frequent_token_lookups_are_batched_across_chunks(spark, monkeypatch):
    tables = fit_class_model(
        texts(spark, SENTENCES), replace(SMALL_SHAPE, shared_tokens=5)
    ).tables
    test_texts = pa.array([*SENTENCES, "", "unseen owl"])
    single_chunk_result = tables.sum_up(test_texts)
    monkeypatch.setattr(batches, "CHUNK_BYTES", 100)
    with mock.patch.object(pc, "index_in", wraps=pc.index_in) as lookup_spy:
        assert tables.sum_up(test_texts).equals(single_chunk_result)
    assert 1 < lookup_spy.call_count < len(list(batches.chunks(test_texts))) / 4


def test_score_combines_transition_and_emission_probabilities(spark, model):
    classes = dict(values(model.word_classes(), "token", "class"))
    bigrams = [
        pair
        for text in SENTENCES
        for pair in pairwise([END_TOKEN, *text.split(), END_TOKEN])
    ]
    word_counts = Counter(word for _, word in bigrams)
    class_pairs = Counter((classes[a], classes[b]) for a, b in bigrams)
    class_counts = Counter(classes[word] for _, word in bigrams)
    class_sizes = Counter(classes.values())

    def bigram_probability(prev_word: str, word: str) -> float:
        num_successors = sum(
            prev_class == classes[prev_word] for prev_class, _ in class_pairs
        )
        class_prior = (class_counts[classes[word]] + 1) / (
            len(bigrams) + len(class_counts)
        )
        transition = (
            class_pairs[classes[prev_word], classes[word]]
            + num_successors * class_prior
        )
        num_outcomes = class_sizes[classes[word]] + (word != END_TOKEN)
        emission = (word_counts[word] + 0.1) / (
            class_counts[classes[word]] + 0.1 * num_outcomes
        )
        return (
            transition / (class_counts[classes[prev_word]] + num_successors) * emission
        )

    test_texts = ["The owl HIDES", "hides owl the", ""]
    sequences = (
        pairwise([END_TOKEN, *sample.lower().split(), END_TOKEN])
        for sample in test_texts
    )
    expected = [
        sum(math.log10(bigram_probability(*pair)) for pair in seq) for seq in sequences
    ]
    _, scores = zip(
        *values(score_texts(texts(spark, test_texts), model), "doc_id", "score")
    )
    assert scores == pytest.approx(expected) and scores[0] > scores[1] + 5


def test_counts_match_reference_and_class_model_beats_baseline_on_held_out_documents(
    spark,
):
    folder = data_folder("sf0.01")
    scored = class_model_scores(spark, folder).toArrow()
    docs_df = read_table(spark, folder, "documents")
    expected = run_reference_sql("token_frequency_scores", documents=docs_df)
    assert_same_table(scored.select(expected.column_names), expected)
    held_out = [row for row in records(scored) if row["held_out"]]
    assert (
        sum(row["score"] > row["base_score"] for row in held_out)
        > 0.9 * len(held_out)
        > 50
    )


def test_rare_token_join_produces_exact_counts_for_edge_case_rows(spark):
    docs_df = corpus.with_clashing_columns(documents(spark, corpus.edge_case_rows()))
    tokenized_docs = [
        (row[0], [*(row[1] or "").split(), END_TOKEN])
        for row in corpus.edge_case_rows()
    ]
    token_counts = Counter(
        token for doc_id, tokens in tokenized_docs if doc_id != 7 for token in tokens
    )
    smoothed_total = token_counts.total() + 0.1 * (len(token_counts) + 1)

    model = fit_class_model(docs_df.filter("doc_id IS DISTINCT FROM 7"), SMALL_SHAPE)
    rows = records(score_texts(docs_df, model))

    assert Counter(
        (row["doc_id"], row["n_tokens"], row["n_known"]) for row in rows
    ) == Counter(
        (doc_id, len(tokens), sum(token in token_counts for token in tokens))
        for doc_id, tokens in tokenized_docs
    )
    expected = [
        sum(
            math.log10((token_counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        for _, tokens in tokenized_docs
    ]
    assert sorted(row["base_score"] for row in rows) == pytest.approx(sorted(expected))
    assert all(-math.inf < row["score"] < 0 for row in rows)


def test_model_fitted_on_empty_input_still_scores_texts(spark):
    model = fit_class_model(texts(spark, []), SMALL_SHAPE)
    assert values(
        score_texts(texts(spark, ["new words"]), model), "n_known", "perplexity"
    ) == [(0, pytest.approx(SMALL_SHAPE.classes))]
    assert score_texts(texts(spark, []), model).isEmpty()
