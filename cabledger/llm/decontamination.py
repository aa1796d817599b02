"""Benchmark decontamination using approximate string matching.

An item that allows k edits is split into k + 1 segments. Any match must contain at least one
segment unchanged, so an Aho-Corasick search for the segments has no false negatives. Candidate
ranges around the hits are then verified with the bit-parallel edit distance of Myers, "A Fast
Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming" (1999).

An edit inserts, deletes or substitutes a word. Case, punctuation and whitespace are ignored. In
scripts written without spaces, each character is treated as a word.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, octet_length, pmod, xxhash64

from cabledger.llm.batches import or_empty, map_text_chunks
from cabledger.llm.hashing import content_key, document_key
from cabledger.llm.tables import filter_by_key, stored
from cabledger.llm.words import normalise_texts
from cabledger.operators.joins import join_aggregates

_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_MATCHES_TYPE = "array<struct<item_key: binary, distance: int, item_words: int>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {"item_key": pa.binary(), "distance": pa.int32(), "item_words": pa.int32()}
    )
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Attributes:
        error_percent: Maximum edit distance as a percentage of an item's word count, rounded down.
        min_words: Minimum item length. Shorter items are skipped because they occur in clean text
            by chance.
        block_bytes: Approximate size of each block of items sent to the tasks. A larger benchmark
            requires one document scan per block.
    """

    error_percent: int = 20
    min_words: int = 4
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if not 0 <= self.error_percent < 100 or self.min_words < 1:
            raise ValueError(
                "error_percent must be from 0 to 99, and min_words at least 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching document and benchmark item.

    The output columns are `doc_id`, `item_id`, the minimum edit `distance` and `item_words`.

    Matching uses the full `text` of both inputs. Null and empty texts never match, and the result
    is empty if either input is. Duplicate documents are reported once per occurrence, and duplicate
    items once per distinct ID. Null IDs are preserved. Other columns are ignored.
    """
    items = _with_item_key(benchmark)
    item_ids = items.select("item_key", "item_id").distinct()
    matches = join_aggregates(
        _find_matches(docs, items, config), item_ids, ["item_key"]
    )
    return matches.select("doc_id", "item_id", "distance", "item_words")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents matched by `find_contamination`, leaving other rows unchanged."""
    contaminated_keys = _find_matches(docs, _with_item_key(benchmark), config).select(
        "key"
    )
    return filter_by_key(docs, document_key(), contaminated_keys, listed=False)


def substring_edit_distance(pattern: Sequence[str], text: Sequence[str]) -> int:
    """Return the minimum edit distance between a non-empty `pattern` and any substring of `text`.

    Each column of the distance matrix is stored as two bit vectors that mark its positive and
    negative vertical deltas, so each word of the text takes only a few integer operations.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vertical_pos, vertical_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        eq_mask = match_masks.get(word, 0)
        diag_zero = (
            (((eq_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | eq_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diag_zero | vertical_pos)
        horizontal_neg = vertical_pos & diag_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        min_distance = min(min_distance, distance)
        vertical_pos = (
            horizontal_neg << 1 | ~(diag_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diag_zero & all_rows_mask
    return min_distance


class _BenchmarkMatcher:
    """Match texts against a block of benchmark items. Each task builds the automaton lazily."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._items = items
        self._matching = config
        self._pieces = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._pieces is None:
            self._index_pieces()
        matches = (list(self._search(text)) for text in _normalise_for_matching(texts))
        return pa.array(matches, _MATCHES_ARROW_TYPE)

    def _index_pieces(self) -> None:
        self._words = [
            text.split()
            for text in _normalise_for_matching(self._items["text"].combine_chunks())
        ]
        segment_index = defaultdict(list)
        for item_idx, words in enumerate(self._words):
            if len(words) >= self._matching.min_words:
                n_segments = self._budget(item_idx) + 1
                for start, end in pairwise(
                    len(words) * i // n_segments for i in range(n_segments + 1)
                ):
                    segment_index[f" {' '.join(words[start:end])} "].append(
                        (item_idx, end)
                    )
        self._pieces = ahocorasick.Automaton()
        for segment, postings in segment_index.items():
            self._pieces.add_word(segment, postings)
        self._pieces.make_automaton()

    def _budget(self, item_idx: int) -> int:
        return len(self._words[item_idx]) * self._matching.error_percent // 100

    def _search(self, text: str) -> Iterator[tuple[bytes, int, int]]:
        starts_by_item = defaultdict(set)
        word_offset = 0
        char_offset = 0
        for last_space, postings in (
            self._pieces.iter(text) if len(self._pieces) else ()
        ):
            word_offset += text.count(" ", char_offset, last_space)
            char_offset = last_space
            for item_idx, segment_end in postings:
                starts_by_item[item_idx].add(word_offset - segment_end)
        words = text.split() if starts_by_item else []
        for item_idx, candidate_starts in starts_by_item.items():
            pattern, max_edits = self._words[item_idx], self._budget(item_idx)
            ranges = _candidate_ranges(
                sorted(candidate_starts), len(pattern), max_edits
            )
            distance = min(
                substring_edit_distance(pattern, words[start:end])
                for start, end in ranges
            )
            if distance <= max_edits:
                yield self._items["item_key"][item_idx].as_py(), distance, len(pattern)


def _candidate_ranges(
    starts: list[int], pattern_length: int, max_edits: int
) -> list[list[int]]:
    """Return candidate word ranges around `starts`, merging overlaps to avoid rescanning words."""
    merged = []
    for start in starts:
        if not merged or start - max_edits > merged[-1][1]:
            merged.append([max(0, start - max_edits), 0])
        merged[-1][1] = start + pattern_length + max_edits
    return merged


def _normalise_for_matching(texts: pa.Array) -> list[str]:
    spaced = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    return normalise_texts(spaced, keep_digits=True).to_pylist()


def _with_item_key(benchmark: DataFrame) -> DataFrame:
    text = or_empty("text")
    return benchmark.select(
        "item_id", content_key(text).alias("item_key"), text.alias("text")
    )


def _find_matches(docs: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    """Materialise and union the matches for each item block, with document `doc_id` and `key`."""
    distinct_items = items.select("item_key", "text").distinct()
    total_bytes = distinct_items.agg(
        F.sum(octet_length("text") + octet_length("item_key"))
    ).first()[0]
    n_blocks = (total_bytes or 0) // config.block_bytes + 1

    def match_block(block_id: int) -> DataFrame:
        block = distinct_items.filter(
            pmod(xxhash64("item_key"), lit(n_blocks)) == block_id
        ).toArrow()
        matches_col = map_text_chunks(
            _BenchmarkMatcher(block, config), _MATCHES_TYPE, "text"
        )
        matches = docs.select("doc_id", "text", inline(matches_col))
        return stored(
            matches.withColumn("key", document_key()).drop("text"), "benchmark-matches"
        )

    return reduce(DataFrame.union, map(match_block, range(n_blocks)))
