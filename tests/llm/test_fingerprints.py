import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cabledger.llm.fingerprints import (
    compare_texts,
    fingerprint,
    fingerprint_similarity,
    extract_phrase_ids,
)
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, texts
from tests.support import create_dataframe, records, values

PAIRS = {"text": "string", "other": "string"}


def reference_phrases(text: str) -> set:
    phrases, phrase = set(), b""
    for byte in text.encode():
        phrase += bytes([byte])
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = b""
    return phrases | ({("left over", phrase)} if phrase else set())


def exact_jaccard(left: str, right: str) -> float:
    left = reference_phrases(left)
    right = reference_phrases(right)
    return len(left & right) / len(left | right)


@settings(database=None, deadline=None)
@given(st.text("ab\x00é", max_size=400))
@example("ab" * 50_000)
def test_phrase_id_count_matches_reference(text):
    assert len(extract_phrase_ids(text.encode())) == len(reference_phrases(text))


def test_similarity_is_exact_for_short_texts_and_approximate_for_long_texts(spark):
    long_text = generate_text(1, 3000)
    pairs = [
        ("abracadabra", "abracadabrx"),
        ("a", "aa"),
        *(
            (long_text, long_text[:pos] + generate_text(2, 3000)[pos:])
            for pos in (0, 6000, 12_000, 17_000)
        ),
        (long_text, generate_text(3, 3000, "north")),
    ]
    compared_df = compare_texts(
        create_dataframe(spark, PAIRS, pairs), {"other": "other"}
    )
    similarity_col = fingerprint_similarity(fingerprint("text"), fingerprint("other"))
    for row in records(compared_df.withColumn("separately", similarity_col)):
        tolerance = 0.12 if len(row["text"]) > 100 else 1e-12
        expected = pytest.approx(
            exact_jaccard(row["text"], row["other"]), abs=tolerance
        )
        assert row["separately"] == row["near_other"] == expected


def test_null_text_is_treated_as_empty(spark):
    pairs_df = create_dataframe(spark, PAIRS, [(None, ""), (None, "text")])
    compared_df = compare_texts(pairs_df, {"other": "other"})
    assert values(compared_df, "fingerprint", "near_other") == [("", 0), ("", 1)]


def test_edge_case_rows_match_themselves_and_empty_input_returns_no_rows(spark):
    docs_df = corpus.with_clashing_columns(documents(spark, corpus.edge_case_rows()))
    compared_df = compare_texts(docs_df, {"self": "text"})
    rows = values(compared_df, "fingerprint", "self_fingerprint", "near_self")
    assert len(rows) == len(corpus.edge_case_rows())
    assert all(
        left == right and len(left) <= 1024 and score == 1
        for left, right, score in rows
    )
    corpus.assert_clashing_columns_kept(compared_df)
    assert compare_texts(texts(spark, []), {}).isEmpty()
