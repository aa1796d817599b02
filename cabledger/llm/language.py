"""Language identification using prediction by partial matching (PPM).

For each language, Spark counts the bytes that follow each context of up to `order` bytes. These
counts form one static context tree per language, and each text is assigned the language whose tree
encodes it in the fewest bits. Escapes follow method C with full exclusion (Moffat, "Implementing
the PPM Data Compression Scheme", 1990). Case, digits and punctuation carry little information
about language, so they are normalised away first.

An n-gram is a context and its next byte, packed into one integer with the last byte in the least
significant position.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    zip_with,
)

from cabledger.llm.batches import (
    CHUNK_BYTES,
    chunks,
    or_empty,
    map_text_chunks,
    to_struct_array,
    utf8_bytes,
)
from cabledger.llm.hashing import content_key
from cabledger.llm.tables import stored
from cabledger.llm.words import normalise_texts

UNDETERMINED = "und"
MAX_ORDER = 6

_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class ContextTree:
    """Static PPM statistics for one language, stored as sorted arrays per tree depth.

    Because the counts are fixed, the bytes that an escape excludes from the lower-order context are
    known in advance. Exclusion is built into each context's escape cost, so code lengths are exact.
    """

    def __init__(self, counts: pd.DataFrame, order: int):
        """Build the tree from a table with `depth`, `gram` and `count` columns.

        `counts` must also include every suffix of each n-gram.
        """
        self._levels = []
        lower_ngrams = np.arange(256)
        lower_probs = np.full(256, 1 / 256)
        for depth in range(order + 1):
            level = counts[counts["depth"] == depth].sort_values("gram")
            if level.empty:
                break
            ngrams = level["gram"].to_numpy()
            ngram_counts = level["count"].to_numpy()
            contexts, context_indices, n_symbols = np.unique(
                ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, ngram_counts) + n_symbols
            probs = ngram_counts / totals[context_indices]
            suffix_indices = np.searchsorted(
                lower_ngrams, ngrams & _ngram_mask(max(depth - 1, 0))
            )
            excluded_mass = np.bincount(context_indices, lower_probs[suffix_indices])
            escape_weights = n_symbols / totals / (1 - excluded_mass)
            self._levels.append(
                (depth, ngrams, -np.log2(probs), contexts, -np.log2(escape_weights))
            )
            lower_ngrams, lower_probs = ngrams, probs

    def bits(self, query_ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        lengths = np.zeros(len(query_ngrams))
        pending = np.arange(len(query_ngrams))
        for depth, ngrams, ngram_bits, contexts, escape_bits in reversed(self._levels):
            keys = query_ngrams[pending] & _ngram_mask(depth)
            indices, ngram_found = _search_sorted(ngrams, keys)
            lengths[pending[ngram_found]] += ngram_bits[indices[ngram_found]]
            pending = pending[~ngram_found]
            indices, context_found = _search_sorted(contexts, keys[~ngram_found] >> 8)
            lengths[pending[context_found]] += escape_bits[indices[context_found]]
        lengths[pending] += 8
        return lengths


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory model with one context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each normalised text's code length in bits per language, and its byte count."""
        return _code_lengths(self, texts, part=0, parts=1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, returning the fields added by `identify_language`."""
        return _predict(list(self.trees), texts, *self.code_lengths(texts))


@dataclass(frozen=True)
class PartitionedLanguageModel:
    """A model too large to send to tasks at once, with `counts` applied in `parts` partitions.

    The counts remain in a DataFrame. Contexts are hash-partitioned on their last two bytes, and
    shorter contexts are replicated to every partition. Each byte can therefore be encoded using a
    single partition, and a text's code length is the sum across partitions.
    """

    order: int
    languages: list[str]
    counts: DataFrame
    parts: int

    def code_lengths(self, docs: DataFrame) -> DataFrame:
        """Return each distinct text's `key` and `sums`: bits per language, then the byte count."""
        partition_results = (self._coded_by(part, docs) for part in range(self.parts))
        partial_sums = reduce(DataFrame.union, partition_results)
        deduplicated = partial_sums.groupBy("key", "part").agg(
            F.min("sums").alias("sums")
        )
        total = aggregate(
            sort_array(collect_list(struct("part", "sums"))),
            array_repeat(lit(0.0), len(self.languages) + 1),
            lambda acc, x: zip_with(acc, x["sums"], lambda a, b: a + b),
        )
        return deduplicated.groupBy("key").agg(total.alias("sums"))

    def _coded_by(self, part: int, docs: DataFrame) -> DataFrame:
        parts = self.parts
        in_partition = (col("depth") < 2) | (
            _context_partition(shiftright("gram", 8), parts) == part
        )
        model = _build_language_model(self.counts.where(in_partition), self.order)

        def compute_partial_sums(texts: pa.Array) -> pa.Array:
            sums = np.column_stack(_code_lengths(model, texts, part, parts))
            return pa.array(list(sums), pa.list_(pa.float64()))

        partial_sums = docs.select(
            _text_key(),
            lit(part),
            map_text_chunks(compute_partial_sums, "array<double>", "text"),
        )
        return stored(partial_sums.toDF("key", "part", "sums"), "code-lengths")


Model = LanguageModel | PartitionedLanguageModel


def fit_language_model(
    docs: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> Model:
    """Fit a model on all rows where both `text` and `lang` are non-null.

    Duplicate rows are counted each time, and no n-grams are pruned. `max_grams` affects only memory
    use and speed: a larger model is sent to the tasks in partitions of about that size, requiring
    one pass over the texts per partition plus a join. Without labelled rows, the model is empty.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}, not {order}")
    counts = stored(_count_ngrams(docs, order), "language-grams")
    parts = math.ceil(counts.count() / max_grams)
    if parts <= 1:
        return _build_language_model(counts, order)
    languages = sorted(lang for (lang,) in counts.select("lang").distinct().collect())
    return PartitionedLanguageModel(order, languages, counts, parts)


def identify_language(docs: DataFrame, model: Model) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`, based only on each row's full `text`.

    `score` is the predicted language's likelihood normalised over all languages. Ties go to the
    first language by name. Texts that are null or contain no letters get "und", 0 and null, as do
    all texts if the model is empty. All rows are preserved, and existing columns with these names
    are replaced.
    """
    df, prediction, temp_columns = _prepare_prediction(docs, model)
    output_columns = {
        name: prediction[name] for name in ("lang_pred", "score", "bits_per_byte")
    }
    return df.withColumns(output_columns).drop(*temp_columns)


def filter_known_languages(
    docs: DataFrame,
    model: Model,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep the rows whose text is in one of the model's languages, without modifying them.

    A row is dropped if its text is null, contains no letters, scores below `min_score`, or exceeds
    `max_bits_per_byte` even for the best-matching language. An empty model cannot score texts, so
    it keeps every text that contains a letter.
    """
    if isinstance(model, LanguageModel) and not model.trees:
        return docs.where(or_empty("text").rlike(r"\p{L}"))
    df, prediction, temp_columns = _prepare_prediction(docs, model)
    is_known = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    return df.where(is_known).drop(*temp_columns)


def _prepare_prediction(
    docs: DataFrame, model: Model
) -> tuple[DataFrame, Column, list[str]]:
    """Return the DataFrame to score, the prediction expression and any temporary column names."""
    if isinstance(model, LanguageModel):
        return docs, map_text_chunks(model.predict, _PREDICTION_SCHEMA, "text"), []
    languages = model.languages

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array, sums: pa.Array) -> pa.Array:
        matrix = sums.flatten().to_numpy().reshape(len(texts), len(languages) + 1)
        return _predict(languages, texts, matrix[:, :-1], matrix[:, -1])

    key_col, sums_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "sums"))
    joined = docs.join(
        model.code_lengths(docs).toDF(key_col, sums_col),
        _text_key() == col(key_col),
        "left",
    )
    return joined, predict(or_empty("text"), sums_col), [key_col, sums_col]


def _predict(
    languages: list[str], texts: pa.Array, bits: np.ndarray, byte_counts: np.ndarray
) -> pa.StructArray:
    best_idx = np.zeros(len(texts), int)
    score = np.zeros(len(texts))
    bits_per_byte = np.zeros(len(texts))
    has_prediction = np.zeros(len(texts), bool)
    if languages:
        has_prediction = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        score = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte = min_bits / byte_counts
    return to_struct_array(
        lang_pred=pa.array([UNDETERMINED, *languages]).take(
            np.where(has_prediction, best_idx + 1, 0)
        ),
        score=np.where(has_prediction, score, 0.0),
        bits_per_byte=pa.array(bits_per_byte, mask=~has_prediction),
    )


def _code_lengths(
    model: LanguageModel, texts: pa.Array, part: int, parts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bits per language and byte count, for contexts in partition `part`."""
    bits = np.zeros((len(texts), len(model.trees)))
    byte_counts = np.zeros(len(texts))
    for text_indices, starts, ngrams in _iter_ngrams(texts, model.order):
        codes, unique_ngrams = pd.factorize(ngrams, sort=True)
        in_partition = _context_partition(unique_ngrams >> 8, parts) == part
        lengths = np.zeros(len(unique_ngrams))
        byte_counts[text_indices] += np.add.reduceat(
            in_partition[codes], starts, dtype=np.int64
        )
        for lang_idx, tree in enumerate(model.trees.values()):
            lengths[in_partition] = tree.bits(unique_ngrams[in_partition])
            bits[text_indices, lang_idx] += np.add.reduceat(lengths[codes], starts)
    return bits, byte_counts


def _context_partition(
    contexts: Column | np.ndarray, parts: int
) -> Column | np.ndarray:
    """Hash each context's last two bytes to a partition ID, identically in Spark and NumPy."""
    return contexts % 65536 * 40503 % 65537 % parts


def _text_key() -> Column:
    return content_key(or_empty("text"))


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count n-grams by `lang`, `depth` and `gram`, rolling up lower orders from the highest."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for chunk in chunks(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    for _, _, ngrams in _iter_ngrams(chunk, order):
                        unique_ngrams, ngram_counts = np.unique(
                            ngrams, return_counts=True
                        )
                        langs = pa.repeat(lang, len(unique_ngrams))
                        yield pa.record_batch(
                            {
                                "lang": langs,
                                "gram": unique_ngrams,
                                "count": ngram_counts,
                            }
                        )

    masks = array(*(lit(_ngram_mask(depth)) for depth in range(order + 1)))
    return (
        docs.where(col("lang").isNotNull() & col("text").isNotNull())
        .select(
            col("lang").cast("string").alias("lang"), or_empty("text").alias("text")
        )
        .mapInArrow(count_partition, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("*", posexplode(masks).alias("depth", "mask"))
        .groupBy("lang", "depth", expr("gram & mask").alias("gram"))
        .agg(F.sum("count").alias("count"))
    )


def _build_language_model(counts: DataFrame, order: int) -> LanguageModel:
    counts_pdf = counts.toArrow().to_pandas(strings_to_categorical=True)
    trees = {
        lang: ContextTree(lang_counts, order)
        for lang, lang_counts in counts_pdf.groupby("lang", observed=True)
    }
    return LanguageModel(order, dict(sorted(trees.items())))


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte of the normalised texts, in windows of bounded size.

    Each window is a tuple of (text indices, start offsets within the window, n-grams). Contexts
    are zero-padded at the start of each text.
    """
    data, offsets = utf8_bytes(normalise_texts(texts, keep_digits=False))
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    sliding_view = np.ndarray(len(data), ">i8", padded, strides=1)
    for start in range(0, len(data), 2 * CHUNK_BYTES):
        ngrams = sliding_view[start : start + 2 * CHUNK_BYTES] & _ngram_mask(order)
        for depth in range(order):
            positions = offsets[:-1] + depth - start
            ngrams[
                positions[(positions >= 0) & (positions < len(ngrams))]
            ] &= _ngram_mask(depth)
        window_offsets = np.clip(offsets - start, 0, len(ngrams))
        text_indices = np.flatnonzero(np.diff(window_offsets))
        yield text_indices, window_offsets[text_indices], ngrams


def _ngram_mask(depth: int) -> int:
    """Return the bitmask for an n-gram with `depth` bytes of context."""
    return (1 << 8 * (depth + 1)) - 1


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
