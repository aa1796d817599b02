"""Weighted mixing of data sources into blocks with a fixed word count.

Each source's documents are concatenated and split into numbered blocks. Every output shard samples
how many of its slots each source fills. A source's sample indices are mapped to block numbers by a
pseudorandom permutation that changes with each pass over the source, and slots are joined to blocks
on that number. Only sizes and keys are shuffled until the text is requested.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from cabledger.llm.batches import or_empty
from cabledger.llm.hashing import content_key, splitmix64
from cabledger.llm.tables import explode_copies, all_columns, filter_by_key, stored
from cabledger.llm.words import WORD_PATTERN
from cabledger.operators.joins import join_aggregates

MAX_SOURCES = 100_000
RUN_DOCUMENTS = 4096

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: sample `volume` times the corpus's words, with up to `max_passes` per source."""

    volume: float = 1.0
    max_passes: float = 2.0
    block_words: int = 2048
    shards: int = 16
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A mixture sampled from `docs`.

    `layout` holds the `offset` of each document's first word within its source. `pieces` has one
    row per document span in a slot, with `shard`, `slot`, `pass`, `first_word` and `n_words`.
    """

    docs: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, `target` and words `taken`."""
        sampled_words = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        return self.layout.join(sampled_words, "row", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return one row per training block: `shard`, `slot`, `source`, `doc_ids` and `texts`."""
        texts = self._with_documents(self._cuts("row")).select(
            "document.doc_id",
            "document.source",
            explode(arrays_zip("cuts", _slice_texts().alias("text"))).alias("piece"),
        )
        sorted_parts = array_sort(collect_list(struct("offset", "doc_id", "text")))
        return (
            texts.select("doc_id", "source", "piece.text", "piece.cuts.*")
            .groupBy("shard", "slot", "source")
            .agg(sorted_parts.alias("parts"))
            .selectExpr(
                "shard",
                "slot",
                "source",
                "parts.doc_id AS doc_ids",
                "parts.text AS texts",
            )
        )

    def documents(self) -> DataFrame:
        """Return each input row once per pass that samples any of its words.

        Fully sampled documents are unchanged. For partially sampled documents, `text` contains
        only the sampled words and their whitespace.
        """
        sampled_words = expr("aggregate(cuts, 0L, (words, cut) -> words + cut.n_words)")
        full_text = when(sampled_words == col("size"), col("document.text"))
        text = full_text.otherwise(array_join(_slice_texts(), ""))
        sampled_docs = self._with_documents(self._cuts("row", "size", "pass"))
        return sampled_docs.select(
            col("document").withField("text", text).alias("cut")
        ).select("cut.*")

    def _cuts(self, *keys: str) -> DataFrame:
        span = struct("first_word", "n_words", "offset", "shard", "slot")
        sorted_spans = array_sort(collect_list(span))
        return self.pieces.groupBy("key", "copies", *keys).agg(
            sorted_spans.alias("cuts")
        )

    def _with_documents(self, spans: DataFrame) -> DataFrame:
        """Join spans to their `document`, handling heavily duplicated keys separately to avoid skew."""
        keyed_docs = self.docs.select(
            _row_key(self.docs), struct("*").alias("document")
        )
        is_hot = col("copies") > RUN_DOCUMENTS
        regular_rows = keyed_docs.dropDuplicates(["key"]).join(
            spans.filter(~is_hot), "key"
        )
        hot_keys = self.layout.filter(is_hot & (col("copy") == 0)).select("key")
        if hot_keys.isEmpty():
            return regular_rows
        hot_docs = filter_by_key(
            keyed_docs, col("key"), hot_keys, listed=True
        ).dropDuplicates(["key"])
        return regular_rows.unionByName(
            join_aggregates(spans.filter(is_hot), hot_docs, ["key"])
        )


def mix_sources(
    docs: DataFrame, weights: Weights, recipe: MixConfig = MixConfig()
) -> Mixture:
    """Sample a mixture that gives each `source` its weighted share of words, to the nearest word.

    `weights` is either a mapping from source to weight (default 0) or a function that takes the
    sources, sorted by code point with null last, and returns their weights. Null is a valid source.
    More than `MAX_SOURCES` sources raises an error, because quotas are computed in driver memory.

    Words are split on whitespace. Null or empty texts have size 0 and are never sampled; long texts
    span multiple blocks. Duplicate rows and rows without an id count as separate documents, and
    empty input yields an empty mixture. Other columns are passed through regardless of name. The
    result is deterministic for the same rows and seed, independent of partitioning.
    """
    spark = docs.sparkSession
    size = (
        regexp_count(or_empty("text"), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    source = col("source").cast("string").alias("source")
    # Count and then number duplicate rows so that each copy gets its own position.
    row_counts = docs.groupBy(_row_key(docs), "doc_id", source, size).agg(
        count("*").alias("copies")
    )
    doc_sizes = stored(explode_copies(row_counts, spread_by="key"), "document-sizes")

    plan = _plan_sources(doc_sizes, weights, recipe)
    layout = stored(
        _assign_offsets(doc_sizes, spark.createDataFrame(plan), recipe.seed),
        "source-layout",
    )
    quotas = np.rint(plan["target"].to_numpy()).astype(np.int64)
    slots = _fill_slots(spark, plan["source_size"].to_numpy(), quotas, recipe)

    block_words = recipe.block_words
    blocks = expr(
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    block_start = col("block") * block_words - col("offset")
    start = greatest(block_start, lit(0))
    end = least(block_start + col("length"), "size")
    spans = (
        layout.filter("size > 0")
        .select("row", "key", "copies", "doc_id", "number", "offset", "size")
        .withColumn("block", explode(blocks))
        .join(slots, ["number", "block"])
        .withColumns({"first_word": start, "n_words": end - start})
        .filter("n_words > 0")
    )
    return Mixture(docs, layout, spans)


def allocate_by_weight(
    total: float, weights: Sequence[float], limits: Sequence[float]
) -> list[float]:
    """Allocate `total` by weight, capping each share at its limit and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    exact_pairs = list(zip(map(Fraction, weights), map(Fraction, limits), strict=True))
    saturation_order = sorted(
        (limit / weight, i) for i, (weight, limit) in enumerate(exact_pairs) if weight
    )
    shares = [0.0] * len(exact_pairs)
    remaining = Fraction(total)
    remaining_weight = sum(w for w, _ in exact_pairs)
    for _, i in saturation_order:
        weight, limit = exact_pairs[i]
        share = min(limit, remaining * weight / remaining_weight)
        shares[i], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - weight,
        )
    return shares


def sample_slot_counts(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Sample slot counts per shard (rows) and source (columns), keeping shards evenly sized.

    Each shard samples from a multinomial over the remaining quotas and resamples any slots that
    exceed a quota. Shard composition is therefore random, while every source's total is exact.
    """
    rng = np.random.default_rng(seed)
    counts = np.zeros((shards, len(quotas)), np.int64)
    remaining = quotas.copy()
    for shard in range(shards):
        n_slots = remaining.sum() // (shards - shard)
        while n_unfilled := n_slots - counts[shard].sum():
            sampled = np.minimum(
                rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
            )
            counts[shard] += sampled
            remaining -= sampled
    return counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` defined by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values,
    so the permutation is never materialised in memory.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        high = permuted[pending] >> bits
        low = permuted[pending] & mask
        for _ in range(6):
            key = splitmix64(key)
            high, low = low, high ^ (splitmix64(low + key) & mask)
        permuted[pending] = (high << bits) | low
        pending = pending[permuted[pending].astype(np.int64) >= sizes[pending]]
    return permuted.astype(np.int64)


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, recipe: MixConfig
) -> pa.Table:
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size"), count("*")).take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    totals.sort(key=lambda row: (row[0] is None, row[0] or ""))
    names, sizes, row_counts = ([row[field] for row in totals] for field in range(3))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    limits = [recipe.max_passes * size for size in sizes]
    targets = allocate_by_weight(recipe.volume * sum(sizes), source_weights, limits)
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "number": np.arange(len(names)),
            "source_size": np.array(sizes, np.int64),
            "target": np.array(targets, float),
            "runs": -(-np.array(row_counts, np.int64) // RUN_DOCUMENTS),
        }
    )


def _assign_offsets(doc_sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Add each document's `offset` using a salted prefix sum, so large sources span many tasks."""
    joined = doc_sizes.join(
        broadcast(plan), doc_sizes["source"].eqNullSafe(plan["source"])
    )
    salt = pmod(xxhash64("key", "copy", lit(seed)), col("runs"))
    salted = joined.drop(plan["source"]).withColumn("run", salt)

    def sum_preceding_words(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("size").over(running_window) - col("size")

    bucket_sizes = salted.groupBy("number", "run").agg(F.sum("size").alias("size"))
    bucket_start = sum_preceding_words(
        Window.partitionBy("number").orderBy("run")
    ).alias("run_start")
    offset_in_bucket = sum_preceding_words(
        Window.partitionBy("number", "run").orderBy("key", "copy")
    )
    return (
        salted.join(
            bucket_sizes.select("number", "run", bucket_start), ["number", "run"]
        )
        .withColumn("offset", col("run_start") + offset_in_bucket)
        .drop("runs", "run", "run_start")
        .withColumn("row", monotonically_increasing_id())
    )


def _fill_slots(
    spark: SparkSession, sizes: np.ndarray, quotas: np.ndarray, recipe: MixConfig
) -> DataFrame:
    """Assign a source `number`, `block`, `pass` and `length` to each `shard` and `slot`.

    A source's partial block comes last in each pass, and its final sample is truncated to the quota.
    """
    block_words = recipe.block_words
    blocks_per_pass = -(-sizes // block_words)
    full_passes, remainder = np.divmod(quotas, np.maximum(sizes, 1))
    counts = sample_slot_counts(
        full_passes * blocks_per_pass - (-remainder // block_words),
        recipe.shards,
        recipe.seed,
    )
    shard_sizes = counts.sum(axis=1)
    shard_ends = shard_sizes.cumsum()
    cell_ends = counts.cumsum()
    cumulative_counts = counts.cumsum(0)

    def derive_keys(*parts: np.ndarray) -> np.ndarray:
        key = np.full(len(parts[0]), recipe.seed, np.uint64)
        for part in parts:
            key = splitmix64(key) + part.astype(np.uint64)
        return key

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch["id"].to_numpy()
            shard = np.searchsorted(shard_ends, position, "right")
            start = shard_ends[shard] - shard_sizes[shard]
            shuffled = start + permute(
                position - start, shard_sizes[shard], derive_keys(shard)
            )
            cell = np.searchsorted(cell_ends, shuffled, "right")
            source_id = cell % len(sizes)
            sample_index = cumulative_counts[shard, source_id] - (
                cell_ends[cell] - shuffled
            )
            passes, index = np.divmod(sample_index, blocks_per_pass[source_id])
            length = np.minimum(
                block_words,
                quotas[source_id] - passes * sizes[source_id] - index * block_words,
            )
            full_blocks = sizes[source_id] // block_words
            block, is_full = index.copy(), index < full_blocks
            block[is_full] = permute(
                index[is_full],
                full_blocks[is_full],
                derive_keys(source_id, passes)[is_full],
            )
            columns = [
                shard.astype(np.int32),
                position - start,
                source_id,
                block,
                passes,
                length,
            ]
            yield pa.record_batch(
                columns, ["shard", "slot", "number", "block", "pass", "length"]
            )

    schema = "shard int, slot bigint, number bigint, block bigint, pass bigint, length bigint"
    return spark.range(int(counts.sum())).mapInArrow(assign_blocks, schema)


def _row_key(docs: DataFrame) -> Column:
    return content_key(*all_columns(docs)).alias("key")


def _slice_texts() -> Column:
    """Return the `document` text for each span in `cuts`. The outer array avoids re-tokenising it."""
    tokens = regexp_extract_all(
        or_empty("document.text"), lit(rf"{WORD_PATTERN}\s*"), 0
    )
    return transform(
        array(tokens),
        lambda words: transform(
            "cuts",
            lambda span: array_join(
                F.slice(words, span.first_word + 1, span.n_words), ""
            ),
        ),
    )[0]
