"""Detection and masking of personal data (PII).

Regular expressions find candidate spans, checksums and range checks validate them, and context
words raise or lower their score. Each kind is matched independently, leftmost first and without
overlaps; substrings of an invalid candidate are not retried. All patterns run in linear time.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cabledger.llm import checksums
from cabledger.llm.batches import map_text_chunks

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2

# Context words suggesting that a number or address is not personal data.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "checksum commit dummy invoice isbn order sample serial version".split()
)

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)
_LETTERS = regex.compile(r"\p{L}+")

Span = tuple[str, int, int, float]


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    `pattern` finds candidate spans and `confirms` validates their text. A valid span starts at
    `score` and is boosted if a `context` word is nearby. `trigger` is a cheap RE2 prefilter that
    must match every text containing a candidate; other texts are skipped.
    """

    kind: str
    trigger: str
    pattern: str
    score: float
    context: str
    confirms: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the validated spans of the text with their scores, from left to right."""
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                start, end = match.span()
                prefix = text[max(0, start - CONTEXT_CHARS) : start]
                nearby_words = set(
                    _LETTERS.findall(
                        f"{prefix} {text[end : end + CONTEXT_CHARS]}".lower()
                    )
                )
                boost = (
                    0
                    if nearby_words.isdisjoint(self.context.split())
                    else CONTEXT_BOOST
                )
                penalty = (
                    0
                    if nearby_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
                    else CONTEXT_PENALTY
                )
                yield self.kind, start, end, round(
                    min(1.0, self.score + boost) - penalty, 2
                )


# Base scores of 0.7 or more are reported in any context; those below 0.5 need a context boost.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        context="contact correo courriel email mail mailto write",
    ),
    Recognizer(
        kind="ip",
        trigger=r"[0-9]\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=0.7,
        context="address client host ip login server",
        confirms=checksums.is_ipv4,
    ),
    Recognizer(
        kind="card",
        trigger=r"([0-9][ -]?){16}",
        pattern=r"[0-9](?:[ -]?[0-9]++)++",
        score=0.8,
        context="card carte credit debit karte mastercard payment tarjeta visa",
        confirms=partial(checksums.passes_luhn, shortest=16, longest=19),
    ),
    Recognizer(
        kind="phone",
        trigger=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        context="call fax mobile phone tel telefon telephone teléfono téléphone",
        confirms=checksums.is_phone_number,
    ),
    Recognizer(
        kind="iban",
        trigger=r"[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?![A-Z]{3})[A-Z0-9]{1,3})?)\b",
        score=0.8,
        context="account bank compte cuenta iban konto transfer",
        confirms=checksums.passes_mod_97,
    ),
    Recognizer(
        kind="ipv6",
        trigger=r":[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        score=0.7,
        context="address client host ip ipv login server",
        confirms=checksums.is_ipv6,
    ),
    Recognizer(
        kind="local_phone",
        trigger=r"[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w+(-]|[0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        score=0.4,
        context="call fax mobile phone tel telefon telephone teléfono téléphone",
    ),
    Recognizer(
        kind="routing_number",
        trigger=r"[0-9]{9}",
        pattern=r"\b[0-9]{9}\b",
        score=0.3,
        context="aba bank routing wire",
        confirms=checksums.is_routing_number,
    ),
    Recognizer(
        kind="secret",
        trigger=r"""[=:] ?["']?[A-Za-z0-9_+/-]{20}""",
        pattern=r"""(?<=[=:] ?["']?)(?!//)[A-Za-z0-9_+/-]{20,}+""",
        score=0.4,
        context="apikey authorization bearer key passwd password secret token",
        confirms=checksums.looks_random,
    ),
    Recognizer(
        kind="short_card",
        trigger=r"([0-9][ -]?){13}",
        pattern=r"[0-9](?:[ -]?[0-9]++)++",
        score=0.4,
        context="amex card carte credit debit diners karte payment tarjeta visa",
        confirms=partial(checksums.passes_luhn, shortest=13, longest=15),
    ),
    Recognizer(
        kind="ssn",
        trigger=r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
        score=0.4,
        context="security social ssn taxpayer",
        confirms=checksums.is_social_security_number,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end` and `score` of each PII match in the full `text`.

    Spans are ordered by recognizer, then by start. Offsets are zero-based, end-exclusive code point
    positions; spans of different kinds may overlap. A null or empty text has no spans. All rows are
    kept, including duplicates, and an existing `spans` column is replaced. No shuffle is needed.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            _spans_by_text(texts, recognizers, min_score), _SPANS_ARROW_TYPE
        )

    return docs.withColumn("spans", map_text_chunks(find_spans, _SPANS_TYPE, "text"))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as "[EMAIL]", preserving nulls.

    Overlapping spans are merged and use the first span's placeholder. Other columns are unchanged.
    """

    def mask_texts(texts: pa.Array) -> pa.Array:
        spans_per_text = _spans_by_text(texts, recognizers, min_score)
        return pa.array(map(_mask_spans, texts.to_pylist(), spans_per_text), texts.type)

    masked = when(
        col("text").isNotNull(), map_text_chunks(mask_texts, "string", "text")
    )
    return docs.withColumn("text", masked)


def _spans_by_text(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_per_text = [[] for _ in range(len(texts))]
    any_trigger = "|".join(f"(?:{recognizer.trigger})" for recognizer in recognizers)
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, any_trigger))
    candidates = texts.take(indices)
    for recognizer in recognizers:
        for index in indices.filter(
            pc.match_substring_regex(candidates, recognizer.trigger)
        ).to_pylist():
            spans = recognizer.spans(texts[index].as_py())
            spans_per_text[index].extend(
                span for span in spans if span[-1] >= min_score
            )
    return spans_per_text


def _mask_spans(text: str, spans: list[Span]) -> str:
    segments, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
