"""Helpers for applying vectorized functions to a text column in size-bounded chunks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

CHUNK_BYTES = 1 << 20


def or_empty(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `CHUNK_BYTES` each, without splitting any string."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:stop]
    # Python workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], kind: str, text: Column | str
) -> Column:
    """Apply `func` to chunks of a text column in an Arrow UDF with return type `kind`.

    Nulls are treated as empty strings.
    """

    @arrow_udf(kind)
    def process_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts)])

    return process_chunks(or_empty(text))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and their boundary offsets."""
    _, offset_buffer, data = (array := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
