"""All addresses, numbers and keys in this module are synthetic or published test values."""

import hashlib
import re
from random import Random

from cabledger.llm.personal_data import find_personal_data, mask_personal_data
from cabledger.llm.queries import personal_data_spans
from tests.llm import corpus
from tests.llm.corpus import documents, texts
from tests.support import records, values


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda span, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda span, digits: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda span, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span, digits: 8 <= len(digits) <= 15),
}


def collect_pii_spans(spark, input_texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = sorted(
        records(find_personal_data(texts(spark, input_texts))),
        key=lambda row: row["doc_id"],
    )
    return [
        [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["spans"]]
        for r in rows
    ]


def test_common_pii_types_match_reference_rules_on_random_text(spark, tmp_path):
    fragments = "a _ . . @ @ + - ( ) 0 1 25 256 007 1.2. b.c 4111111111111111 +4930 🚕 version".split()
    rng = Random(1)
    input_texts = ["".join(rng.choices([*fragments, " "], k=30)) for _ in range(3000)]
    texts(spark, input_texts).write.parquet(f"{tmp_path}/documents.parquet")

    rows = records(personal_data_spans(spark, str(tmp_path)))
    for row in rows:
        expected = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, input_texts[row["doc_id"]])
            if is_valid(match[0], re.sub(r"\D", "", match[0]))
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row["spans"].startswith(",".join(expected))
        assert sum(row[f"n_{kind}"] for kind in REFERENCE_RULES) == len(expected)
    assert all(sum(row[f"n_{kind}"] for row in rows) > 10 for kind in REFERENCE_RULES)


def test_checksums_accept_or_reject_candidate_spans(spark):
    cases = {
        "é 4111 1111 1111 1111.": [("card", "4111 1111 1111 1111")],
        "4111 1111 1111 1112": [],
        "GB82 WEST 1234 5698 7654 32 EUR": [("iban", "GB82 WEST 1234 5698 7654 32")],
        "DE89370400440532013000": [("iban", "DE89370400440532013000")],
        "DE88370400440532013000": [],
        "192.0.2.256": [],
        "2001:db8::8a2e:370 at 12:30:45": [("ipv6", "2001:db8::8a2e:370")],
    }
    assert collect_pii_spans(spark, list(cases)) == list(cases.values())


def test_ambiguous_numbers_require_context_keyword(spark):
    cases = [
        ("ssn", "SSN ", "078-05-1120"),
        ("routing_number", "routing no. ", "123456780"),
        ("local_phone", "call ", "(202) 555-0143"),
        ("short_card", "my Amex ", "378282246310005"),
        ("secret", "api_key = ", "a1b2c3d4e5f6a7b8c9d0e1f2"),
    ]
    spans_with_context = collect_pii_spans(
        spark, [prefix + span for _, prefix, span in cases]
    )
    assert spans_with_context == [[(kind, span)] for kind, _, span in cases]
    assert collect_pii_spans(spark, [f"x = {span}" for _, _, span in cases]) == [
        []
    ] * len(cases)


def test_context_keywords_adjust_score(spark):
    docs_df = texts(
        spark, [f"{word} 192.0.2.1" for word in ("version", "see", "server")]
    )
    scores_df = find_personal_data(docs_df).selectExpr("doc_id", "spans[0].score")
    assert values(scores_df) == [(0, 0.5), (1, 0.7), (2, 1.0)]


def test_long_repetitive_text_is_fully_scanned_in_linear_time(spark):
    repetitive_text = " x ".join(
        ["a" * 500_000, "1" * 500_000, "1 " * 200_000, "0" * 9000 + "1.2.3.4"]
    )
    ((email_span, ip_span),) = collect_pii_spans(
        spark, [f"{repetitive_text} last@example.org"]
    )
    assert email_span == ("email", "last@example.org") and ip_span[0] == "ip"


def test_masking_merges_overlapping_spans_and_preserves_nulls(spark):
    docs_df = texts(
        spark, ["to 192.0.2.1@example.org or +1 202 555 0143!", None, "plain"]
    )
    assert values(mask_personal_data(docs_df), "doc_id", "text") == [
        (0, "to [EMAIL] or [PHONE]!"),
        (1, None),
        (2, "plain"),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = find_personal_data(
        corpus.with_clashing_columns(documents(spark, corpus.edge_case_rows()))
    )
    assert values(result_df, "spans") == [([],)] * len(corpus.edge_case_rows())
    corpus.assert_clashing_columns_kept(result_df)
    assert find_personal_data(texts(spark, [])).isEmpty()
