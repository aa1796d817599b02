import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cabledger.llm import language
from cabledger.llm.language import (
    identify_language,
    filter_known_languages,
    fit_language_model,
)
from cabledger.llm.queries import document_languages, read_table
from tests.llm import corpus
from tests.llm.corpus import SYLLABLES, documents, generate_text, texts
from tests.support import data_folder, records, values

TRAINING = [
    (n, generate_text(n, 200, lang), lang) for n, lang in enumerate([*SYLLABLES] * 3)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING))


def reference_coded_bits(train_texts: list[str], text: str, order: int) -> float:
    """Compute the textbook PPM code length byte by byte, with an explicit exclusion set."""

    def extract_ngrams(text: str) -> list[tuple[bytes, int]]:
        data = bytes(order) + re.sub(r"[\W\d_]+", " ", f" {text.lower()} ").encode()
        return [(data[n - order : n], data[n]) for n in range(order, len(data))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        ngram for sample in train_texts for ngram in extract_ngrams(sample)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in extract_ngrams(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("window", [5, 1000])
def test_code_lengths_match_reference_coder(model, monkeypatch, window):
    monkeypatch.setattr(language, "CHUNK_BYTES", window)
    test_texts = [
        generate_text(50, 30),
        "",
        "a",
        "Kä, LO! 42 zzz—ÉTÉ",
        generate_text(51, 30, "south"),
    ]
    bits, _ = model.code_lengths(pa.array(test_texts))
    for lang_index, lang in enumerate(model.trees):
        train_texts = [text for _, text, label in TRAINING if label == lang]
        expected = [
            reference_coded_bits(train_texts, sample, model.order)
            for sample in test_texts
        ]
        assert bits[:, lang_index] == pytest.approx(expected)


def test_identifies_language_of_held_out_documents(spark):
    folder = data_folder("sf0.01")
    labels_df = read_table(spark, folder, "documents").select("doc_id", "lang")
    rows = records(
        document_languages(spark, folder).filter("held_out").join(labels_df, "doc_id")
    )
    assert (
        sum(row["lang"] == row["lang_pred"] for row in rows) >= 0.97 * len(rows) > 200
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_prediction_uses_full_text(spark, model):
    mixed_text = (
        f"{generate_text(1, 3000, 'north')} {generate_text(2, 30_000, 'south')}"
    )
    assert values(
        identify_language(texts(spark, [mixed_text]), model), "lang_pred"
    ) == [("south",)]


def test_returns_prediction_for_every_edge_case_row(spark):
    docs_df = corpus.with_clashing_columns(documents(spark, corpus.edge_case_rows()))
    predictions_df = identify_language(docs_df, fit_language_model(docs_df))
    assert values(predictions_df, "doc_id", "lang_pred") == [
        (None, "und"),
        (None, "west"),
        *((n, "und") for n in (1, 2, 3, 4)),
        (5, "north"),
        *[(6, "west")] * 2,
        *[(7, "south")] * 2,
    ]
    assert set(values(predictions_df.filter("lang_pred = 'und'"), "score")) == {(0,)}
    corpus.assert_clashing_columns_kept(predictions_df, "score")


def test_breaks_ties_alphabetically(spark):
    docs_df = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    assert set(
        values(
            identify_language(docs_df, fit_language_model(docs_df)),
            "lang_pred",
            "score",
        )
    ) == {("a", 0.5)}


def test_model_limited_by_max_grams_still_distinguishes_languages(spark):
    docs_df = documents(spark, TRAINING)
    predictions_df = identify_language(
        docs_df, fit_language_model(docs_df, max_grams=300)
    )
    assert predictions_df.filter("lang != lang_pred").isEmpty()


def test_model_exceeding_max_grams_preserves_exact_code_lengths(spark):
    train_rows = [(0, generate_text(0, 40), "large"), (1, "zu zu", "small")]
    model = fit_language_model(documents(spark, train_rows), max_grams=200)
    test_texts = [
        generate_text(0, 40),
        generate_text(7, 30),
        generate_text(7, 30),
        "zu",
    ]
    docs_df = texts(spark, [*test_texts, None])
    bits_per_byte = dict(
        values(identify_language(docs_df, model), "doc_id", "bits_per_byte")
    )
    for doc_id, sample in enumerate(test_texts):
        bits = min(
            reference_coded_bits([text], sample, model.order)
            for _, text, _ in train_rows
        )
        num_bytes = len(re.sub(r"[\W\d_]+", " ", f" {sample} ").encode())
        assert bits_per_byte[doc_id] == pytest.approx(bits / num_bytes)
    filtered_df = filter_known_languages(docs_df, model)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        (n,) for n in range(4)
    ]
    assert model.parts > 1


def test_filters_out_unknown_languages_and_non_alphabetic_texts(spark, model):
    docs_df = texts(
        spark, [generate_text(9, 20), "совсем другой язык и другие буквы", "1234", None]
    )
    assert values(filter_known_languages(docs_df, model), "doc_id") == [(0,)]


def test_empty_model_predicts_undetermined_and_drops_only_non_alphabetic_texts(spark):
    docs_df = texts(spark, ["words", "12"])
    empty_df = texts(spark, [])
    model = fit_language_model(empty_df)
    assert values(identify_language(docs_df, model), "lang_pred") == [("und",)] * 2
    assert values(filter_known_languages(docs_df, model), "doc_id") == [(0,)]
    assert identify_language(empty_df, model).isEmpty()
