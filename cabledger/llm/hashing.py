"""Hash functions that are deterministic across machines and runs."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2, substring, unhex


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijective mixing function, to unsigned 64-bit values."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def content_key(*columns: Column) -> Column:
    """Hash the columns into a non-null 16-byte key to avoid shuffling their full values."""
    digests = (
        coalesce(sha2(column.cast("string"), 256), lit("")) for column in columns
    )
    return unhex(substring(sha2(concat_ws(",", *digests), 256), 1, 32))


def document_key() -> Column:
    """Build a document key from both `doc_id` and `text`, since IDs may be null or duplicated."""
    return content_key(col("doc_id"), col("text"))
