"""Scoring texts with a class-based bigram language model.

As in Brown et al., "Class-Based n-gram Models of Natural Language" (1992), a token's probability
is P(class | previous token's class) * P(token | class).

Spark counts every token and bigram in the training texts. The vocabulary and bigram counts grow
with the corpus, so they stay distributed. Tasks receive only the classes and a bounded list of the
most frequent tokens, which would be hot join keys; other tokens get their counts and classes from
a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    get,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    split,
    when,
)

from cabledger.llm.batches import (
    chunks,
    to_list_array,
    or_empty,
    map_text_chunks,
    to_struct_array,
)
from cabledger.llm.tables import stored
from cabledger.llm.word_classes import (
    suffix_units,
    cluster_by_exchange,
    count_group_pairs,
    refine_classes,
)
from cabledger.llm.word_pairs import BLOCK_TOKENS, PairBlocks, Pairs
from cabledger.llm.words import Words, split_words
from cabledger.session import get_shuffle_partitions

# End-of-text token. Words never contain a space, so it cannot collide with one.
END_TOKEN = " "

_MAX_BROADCAST_TOKEN_LENGTH = 64
# Arrow rehashes all broadcast tokens on every lookup, which is slower than tokenising a chunk.
_CHUNKS_PER_LOOKUP = 8
_RARE_TOKENS_TYPE = (
    "array<struct<token string, own int, previous string, before int, after int>>"
)
_SUMS_SCHEMA = f"n_tokens bigint, n_known bigint, counts double, classes double, rare {_RARE_TOKENS_TYPE}"


@dataclass(frozen=True)
class ClassModelConfig:
    """Hyperparameters of the class-based model.

    Every word seen at least `min_count` times is assigned to one of the `classes` from its own
    bigrams, with no cap on the number of such words. Rarer words have too little context and are
    grouped into `ending_pools` suffix buckets, which also give unseen words their class. Clustering
    is initialised on just the top `clustered_words` and the buckets, then refined; each stage runs
    for up to `max_sweeps`. `smoothing` is added to every token's count. `shared_tokens` limits the
    number of broadcast tokens and affects only performance.
    """

    classes: int = 64
    clustered_words: int = 1024
    ending_pools: int = 1024
    max_sweeps: int = 12
    smoothing: float = 0.1
    shared_tokens: int = 200_000
    min_count: int = 5


@dataclass(frozen=True)
class _TokenLabels:
    """Unit or class ids for the broadcast `tokens`, including `END_TOKEN`, and suffix buckets."""

    tokens: pa.Array
    of_tokens: np.ndarray
    of_pools: np.ndarray

    def of(self, texts: pa.Array) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
        """Yield the words, their labels and their indices in `tokens` for each chunk of texts.

        Words that are not broadcast get their suffix bucket's label and index -1.
        """
        tokenised = map(_tokenise, chunks(texts))
        while pending := list(islice(tokenised, _CHUNKS_PER_LOOKUP)):
            distinct = pa.concat_arrays([words.distinct for words in pending])
            indices = pc.index_in(distinct, self.tokens).fill_null(-1).to_numpy()
            labels = self.of_tokens[indices].astype(np.int32)
            missing = np.flatnonzero(indices < 0)
            buckets = suffix_units(distinct.take(missing), len(self.of_pools))
            labels[missing] = self.of_pools[buckets - 1]
            while pending:
                words = pending.pop(0)
                yield words, labels[words.codes], indices[words.codes]
                labels = labels[len(words.distinct) :]
                indices = indices[len(words.distinct) :]


@dataclass(frozen=True)
class _BroadcastTables:
    """The bounded-size lookup tables of a model, sent to every task.

    `steps` holds each transition's log10 probability minus log10 of the target class's smoothed
    token count. Adding log10 of a token's own smoothed count gives the token's score.
    """

    classes: _TokenLabels
    steps: np.ndarray
    known: np.ndarray
    log_counts: np.ndarray

    def sum_up(self, texts: pa.Array) -> pa.Array:
        """Return per-text sums over broadcast tokens and their bigrams, plus the `rare` tokens."""
        return pa.concat_arrays(
            [self._sum_chunk(*chunk) for chunk in self.classes.of(texts)]
        )

    def _sum_chunk(
        self, words: Words, classes: np.ndarray, indices: np.ndarray
    ) -> pa.Array:
        is_broadcast = indices >= 0
        text_ids = words.owners
        transition_scores = self.steps[np.roll(classes, 1), classes]
        return to_struct_array(
            n_tokens=np.bincount(text_ids),
            n_known=np.bincount(
                text_ids[is_broadcast & self.known[indices]], minlength=text_ids[-1] + 1
            ),
            counts=np.bincount(text_ids, self.log_counts[indices] * is_broadcast),
            classes=np.bincount(
                text_ids, transition_scores * (is_broadcast & np.roll(is_broadcast, 1))
            ),
            rare=_rare_tokens(words, classes, indices),
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. `vocabulary` has the `count` and `class` of each `token`."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    smoothing: float
    tables: _BroadcastTables

    def word_classes(self) -> DataFrame:
        """Return the vocabulary with each token's `class`."""
        return self.vocabulary


def fit_class_model(
    docs: DataFrame, config: ClassModelConfig = ClassModelConfig()
) -> ClassModel:
    """Fit the model on the full `text` of every row, including duplicates.

    Texts are split on whitespace, A to Z is lowercased, and one `END_TOKEN` is appended. A null or
    empty text is just `END_TOKEN`. Each class has one extra token for out-of-vocabulary words, and
    transitions are interpolated with class frequencies (Witten-Bell smoothing). With empty input,
    every token is unknown and all classes are equally likely.
    """
    texts = docs.select(or_empty("text").alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token string, count bigint")
    vocabulary = stored(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "vocabulary"
    )
    end_count = when(col("token") == END_TOKEN, col("count"))
    n_tokens, n_texts = (
        n or 0 for n in vocabulary.agg(F.sum("count"), F.sum(end_count)).first()
    )

    indexed_vocab, n_units = _with_units(vocabulary, config)
    top_tokens = _most_frequent(
        indexed_vocab.filter(col("token") != END_TOKEN), config.shared_tokens
    )
    tokens = pa.array([END_TOKEN, *top_tokens["token"].to_pylist()])
    buckets = 1 + np.arange(config.ending_pools)
    unit_ids = np.append(0, top_tokens["unit"].fill_null(-1).to_numpy())
    units = _TokenLabels(
        tokens,
        np.where(unit_ids >= 0, unit_ids, suffix_units(tokens, len(buckets))),
        buckets,
    )

    layout = PairBlocks(
        n_units,
        max(get_shuffle_partitions(docs.sparkSession), n_tokens // BLOCK_TOKENS),
    )
    word_units = indexed_vocab.filter("unit > 0")
    all_broadcast = np.count_nonzero(unit_ids >= 0) + len(buckets) == n_units
    bigrams = _count_pairs(texts, units, None if all_broadcast else word_units, layout)
    initial_classes = _initial_classes(bigrams, layout, word_units, config)
    classes, class_bigrams = refine_classes(
        bigrams, layout, initial_classes, config.classes, config.max_sweeps
    )

    vocabulary = stored(
        _with_class(indexed_vocab, classes, len(buckets)), "word-classes"
    )
    totals = class_bigrams.sum(axis=1)
    class_sizes = np.zeros(config.classes)
    for class_id, size in vocabulary.groupBy("class").count().collect():
        class_sizes[class_id] = size
    in_use = np.isin(np.arange(config.classes), classes)
    unseen = np.append(class_sizes[0] == 0, np.ones(config.classes - 1))
    class_priors = (totals + 1) / (totals.sum() + in_use.sum())
    n_successors = np.maximum(1, np.count_nonzero(class_bigrams, axis=1))[:, None]
    transition_probs = (class_bigrams + n_successors * class_priors) / (
        totals[:, None] + n_successors
    )
    transition_scores = np.log10(
        transition_probs / (totals + config.smoothing * (class_sizes + unseen))
    )

    counts = np.append(n_texts, top_tokens["count"].to_numpy())
    labels = replace(
        units, of_tokens=classes[units.of_tokens], of_pools=classes[buckets]
    )
    tables = _BroadcastTables(
        labels, transition_scores, counts > 0, np.log10(counts + config.smoothing)
    )
    return ClassModel(
        vocabulary, int(totals.sum()), int(class_sizes.sum()), config.smoothing, tables
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `score`, `perplexity` and `base_score` per row.

    `score` is the log10 probability of the full `text`, and `base_score` is the same under a
    smoothed unigram model. Null text is treated as empty. Duplicate rows and rows with a null or
    duplicate id are scored independently. Other columns are ignored; empty input gives no rows.
    """
    tables = model.tables

    @arrow_udf(_SUMS_SCHEMA)
    def compute_partial_sums(texts: pa.Array) -> pa.Array:
        return tables.sum_up(texts)

    sums = compute_partial_sums(or_empty("text")).alias("sums")
    with_row_id = docs.select("doc_id", sums).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_scores = stored(
        with_row_id.select("row", "doc_id", "sums.*"), "partial-scores"
    )
    log_count = log10(coalesce("count", lit(0)) + model.smoothing)
    score_matrix = tables.steps
    context_score = _transition_score(score_matrix, "before", "own") + coalesce(
        _transition_score(score_matrix, "own", "after"), lit(0.0)
    )
    rare_scores = (
        _join_known_labels(
            partial_scores.select("row", inline("rare")), model.vocabulary, "class"
        )
        .groupBy("row")
        .agg(
            count("count").alias("rare_known"),
            F.sum(log_count).alias("rare_counts"),
            F.sum(context_score).alias("rare_classes"),
        )
    )
    log_count_sum = col("counts") + coalesce("rare_counts", lit(0.0))
    log_normaliser = np.log10(
        model.train_tokens + model.smoothing * (model.distinct_tokens + 1)
    )
    score = log_count_sum + col("classes") + coalesce("rare_classes", lit(0.0))
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        score.alias("score"),
        F.pow(lit(10), -score / col("n_tokens")).alias("perplexity"),
        (log_count_sum - col("n_tokens") * float(log_normaliser)).alias("base_score"),
    )


def _tokenise(texts: pa.Array) -> Words:
    """Split texts into words and append `END_TOKEN`, which also acts as the next start token."""
    distinct, codes, text_ids = split_words(texts)
    all_ids = np.arange(len(texts))
    ends = np.searchsorted(text_ids, all_ids, "right")
    dictionary = pa.concat_arrays([distinct.cast(pa.string()), pa.array([END_TOKEN])])
    return Words(
        dictionary,
        np.insert(codes, ends, len(distinct)),
        np.insert(text_ids, ends, all_ids),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_counts = (
            pa.table({"token": distinct, "count": np.bincount(codes)})
            for distinct, codes, _ in map(_tokenise, chunks(batch["text"]))
        )
        by_token = pa.concat_tables(chunk_counts).group_by("token", use_threads=False)
        totals = by_token.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        yield from totals.filter(pc.greater(totals["count"], 0)).to_batches()


def _most_frequent(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the top tokens short enough to broadcast, prefiltered with a histogram of counts."""
    candidates = vocabulary.filter(octet_length("token") <= _MAX_BROADCAST_TOKEN_LENGTH)
    count_bin = floor(4 * log2("count"))
    histogram = sorted(candidates.groupBy(count_bin).count().collect(), reverse=True)
    cumulative = accumulate(size for _, size in histogram)
    min_bin = next(
        (bin_id for (bin_id, _), size in zip(histogram, cumulative) if size >= limit), 0
    )
    return (
        candidates.filter(count_bin >= min_bin)
        .orderBy(desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


def _with_units(
    vocabulary: DataFrame, config: ClassModelConfig
) -> tuple[DataFrame, int]:
    """Return the vocabulary with a `unit` id (null for bucketed words) and the number of units.

    `END_TOKEN` is 0, followed by the suffix buckets and then the words by descending frequency.
    """
    is_end = col("token") == END_TOKEN
    is_frequent = (col("count") >= config.min_count) & ~is_end
    ordered = vocabulary.filter(is_frequent).orderBy(desc("count"), "token")
    ranked = stored(
        ordered.withColumn("id", monotonically_increasing_id()), "ranked-words"
    )
    partition = shiftright("id", 33)
    n_units, offsets = 1 + config.ending_pools, []
    partition_stats = ranked.groupBy(partition).agg(F.min("id"), count("*"))
    for partition_id, min_id, size in sorted(partition_stats.collect()):
        offsets.append(f"{partition_id}L, {n_units - min_id}L")
        n_units += size
    unit = col("id") + (expr(f"map({', '.join(offsets)})")[partition] if offsets else 0)
    remaining = vocabulary.filter(~is_frequent).withColumn("unit", when(is_end, 0))
    return (
        ranked.withColumn("unit", unit.cast("int")).drop("id").unionByName(remaining),
        n_units,
    )


def _rare_tokens(words: Words, labels: np.ndarray, indices: np.ndarray) -> pa.Array:
    """Return each text's non-broadcast tokens with their `before`, `own` and `after` labels.

    A bigram of two such tokens is recorded only on the second, with the first as `previous`.
    """
    distinct, codes, text_ids = words
    positions = np.flatnonzero(indices < 0)
    records = to_struct_array(
        token=distinct.take(codes[positions]),
        own=labels[positions],
        previous=distinct.take(
            pa.array(codes[positions - 1], mask=indices[positions - 1] >= 0)
        ),
        before=labels[positions - 1],
        after=pa.array(labels[positions + 1], mask=indices[positions + 1] < 0),
    )
    return to_list_array(
        records, np.bincount(text_ids[positions], minlength=text_ids[-1] + 1)
    )


def _join_known_labels(
    rare_tokens: DataFrame, vocabulary: DataFrame, label_col: str
) -> DataFrame:
    """Join rare tokens to `vocabulary`, replacing bucket labels with `label_col` where matched."""
    previous_labels = vocabulary.select(col("token").alias("previous"), label_col)
    with_previous = rare_tokens.filter("previous IS NOT NULL").join(
        previous_labels, "previous", "left"
    )
    return (
        with_previous.withColumn("before", coalesce(label_col, "before"))
        .drop(label_col)
        .unionByName(rare_tokens.filter("previous IS NULL"))
        .drop("previous")
        .join(vocabulary, "token", "left")
        .withColumn("own", coalesce(label_col, "own"))
    )


def _transition_score(score_matrix: np.ndarray, from_col: str, to_col: str) -> Column:
    lookup = split(lit(",".join(map(repr, score_matrix.ravel().tolist()))), ",").cast(
        "array<double>"
    )
    return get(lookup, (col(from_col) * len(score_matrix) + col(to_col)).cast("int"))


def _count_pairs(
    texts: DataFrame,
    units: _TokenLabels,
    word_units: DataFrame | None,
    layout: PairBlocks,
) -> DataFrame:
    """Count all unit bigrams. `word_units` is required unless all of its words are broadcast."""

    def extract_broadcast_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
        for _, labels, indices in units.of(batch["text"]):
            is_resolved = (indices >= 0) & np.roll(indices >= 0, 1) | all_broadcast
            yield np.roll(labels, 1)[is_resolved], labels[is_resolved]

    @arrow_udf(_RARE_TOKENS_TYPE)
    def extract_rare_tokens(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([_rare_tokens(*chunk) for chunk in units.of(batch)])

    def extract_joined_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
        before, current, after = (
            column.fill_null(-1).to_numpy() for column in batch.columns
        )
        yield np.append(before, current[after >= 0]), np.append(
            current, after[after >= 0]
        )

    all_broadcast = word_units is None
    partial_counts = layout.pieces(texts, extract_broadcast_pairs)
    if not all_broadcast:
        rare_tokens = stored(
            texts.select(inline(extract_rare_tokens("text"))), "rare-tokens"
        )
        joined = _join_known_labels(rare_tokens, word_units, "unit").select(
            "before", "own", "after"
        )
        partial_counts = partial_counts.unionByName(
            layout.pieces(joined, extract_joined_pairs)
        )
    return layout.summed(partial_counts)


def _initial_classes(
    bigrams: DataFrame,
    layout: PairBlocks,
    word_units: DataFrame,
    config: ClassModelConfig,
) -> np.ndarray:
    """Compute the initial clustering, merging all but the top words into their suffix buckets."""
    n_groups = min(layout.units, 1 + config.ending_pools + config.clustered_words)
    bucket = map_text_chunks(
        lambda words: pa.array(suffix_units(words, config.ending_pools)), "int", "token"
    )
    tail_words = (
        word_units.filter(col("unit") >= n_groups)
        .select("unit", bucket.alias("pool"))
        .toArrow()
    )
    groups = np.arange(layout.units, dtype=np.int32)
    groups[tail_words["unit"].to_numpy()] = tail_words["pool"].to_numpy()
    group_bigrams = count_group_pairs(bigrams, layout, groups, n_groups)
    return cluster_by_exchange(group_bigrams, config.classes, config.max_sweeps)[groups]


def _with_class(
    indexed_vocab: DataFrame, classes: np.ndarray, n_buckets: int
) -> DataFrame:
    @arrow_udf("bigint")
    def lookup_class(tokens: pa.Array, units: pa.Array) -> pa.Array:
        resolved_units = pc.coalesce(units, pa.array(suffix_units(tokens, n_buckets)))
        return pa.array(classes[resolved_units.to_numpy()].astype(np.int64))

    return indexed_vocab.select(
        "token", "count", lookup_class("token", "unit").alias("class")
    )
