"""Main-text extraction from web pages using a conditional random field (CRF) over leaf blocks.

Executors parse the pages and compute each block's features from its ancestors and text. The CRF
has fewer than 100 weights and is trained on a bounded sample of labelled pages. Inference decodes
each full page within its input partition, with no shuffle.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, xxhash64

from cabledger.llm.batches import or_empty, map_text_chunks
from cabledger.llm.crf import ChainModel, LabelledSequences, fit_crf
from cabledger.llm.html_blocks import Page
from cabledger.llm.html_features import FEATURES, N_RELATIONS, Outline
from cabledger.llm.page_labels import labels_from_markup, generate_synthetic_page

# Maximum blocks per training sequence, so that one long page cannot dominate the sample.
MAX_SEQUENCE_BLOCKS = 100


def extract_leaf_blocks(html: Column | str) -> Column:
    """Return the text of each leaf block in document order, for manual labelling."""

    def extract_block_texts(pages: pa.Array) -> pa.Array:
        texts = (
            [block.text for block in Page(page).blocks] for page in pages.to_pylist()
        )
        return pa.array(texts, pa.list_(pa.string()))

    return map_text_chunks(extract_block_texts, "array<string>", html)


def label_pages(
    pages: DataFrame, max_pages: int = 400, layouts: int = 1200
) -> DataFrame:
    """Build training data (`html`, `labels`) from up to `max_pages` distinct pages sampled by hash.

    The result contains the sampled pages whose markup identifies the article, plus about `layouts`
    synthetic pages generated from the sample's words.
    """
    hashed = pages.filter(length("html") > 0).select(or_empty("html").alias("html"))
    hashed = hashed.withColumn("hash", xxhash64("html"))
    sample_hashes = [
        row[0]
        for row in hashed.select("hash").distinct().orderBy("hash").take(max_pages)
    ]
    layouts_per_page = -(-layouts // max(1, len(sample_hashes)))
    schema = pa.schema({"html": pa.string(), "labels": pa.list_(pa.bool_())})

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for html in (page for batch in batches for page in batch["html"].to_pylist()):
            texts, seed = [block.text for block in Page(html).blocks], zlib.crc32(
                html.encode()
            )
            synthetic = [
                generate_synthetic_page(texts, seed + i)
                for i in range(layouts_per_page)
                if texts
            ]
            examples = [(html, labels_from_markup(html)), *synthetic]
            yield pa.record_batch(list(map(list, zip(*examples))), schema=schema)

    sample = (
        hashed.filter(col("hash") <= max(sample_hashes, default=0))
        .select("html")
        .distinct()
    )
    return sample.mapInArrow(
        label_batches, "html string, labels array<boolean>"
    ).dropna()


def fit_extractor(labelled_pages: DataFrame, max_sequences: int = 2000) -> ChainModel:
    """Train the CRF on `html` pages whose `labels` flag the leaf blocks that belong to the article.

    Labels follow the order of `extract_leaf_blocks`. Training uses at most `max_sequences` distinct
    sequences of up to `MAX_SEQUENCE_BLOCKS` blocks, sampled by hash. Rows with null labels are
    skipped, and a mismatch between label and block counts raises an error. A model trained on
    empty input extracts no text.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = [
                seq for page in batch.to_pylist() for seq in _encode_sequences(**page)
            ]
            yield pa.record_batch({"run": pa.array(sequences, pa.binary())})

    pages = labelled_pages.select(or_empty("html").alias("html"), "labels").dropna()
    sample = (
        pages.mapInArrow(encode_batches, "run binary")
        .distinct()
        .orderBy(xxhash64("run"), "run")
    )
    sequences = [row["run"] for row in sample.take(max_sequences)]
    row_width = len(FEATURES) + 2
    blocks = np.frombuffer(b"".join(sequences), np.uint8).reshape(-1, row_width)
    lengths = np.array([len(seq) // row_width for seq in sequences])
    training_data = LabelledSequences(
        blocks[:, :-2].astype(np.float32), blocks[:, -2], blocks[:, -1], lengths
    )
    return fit_crf(training_data, N_RELATIONS)


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add `text`: the article blocks of the full `html`, in order and separated by blank lines.

    Null or empty pages, and pages without an article, yield an empty string. Malformed markup is
    repaired. All rows are kept, including duplicates, and any existing `text` column is replaced.
    """

    def extract_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_text(html, model) for html in chunk.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_text_chunks(extract_chunk, "string", "html"))


def _extract_page_text(html: str, model: ChainModel) -> str:
    outline = Outline(Page(html))
    labels = model.decode(outline.features(), outline.relations())
    return "\n\n".join(
        block.text
        for block, is_article in zip(outline.page.blocks, labels)
        if is_article
    )


def _encode_sequences(html: str, labels: list[bool]) -> list[bytes]:
    """Encode a page as byte sequences with one row per block: features, relation, then label."""
    outline = Outline(Page(html))
    if len(labels) != len(outline.page.blocks):
        raise ValueError(
            f"{len(labels)} labels for a page of {len(outline.page.blocks)} blocks"
        )
    rows = np.column_stack(
        [outline.features(), outline.relations(), list(map(bool, labels))]
    )
    starts = range(0, len(rows), MAX_SEQUENCE_BLOCKS)
    return [
        rows[start : start + MAX_SEQUENCE_BLOCKS].astype(np.uint8).tobytes()
        for start in starts
    ]
