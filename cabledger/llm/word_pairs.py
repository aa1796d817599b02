"""A sparse Spark table of bigram counts between vocabulary units.

Units are partitioned round-robin into blocks, whose number scales with the corpus. A block holds
all left and right neighbours of its units, so a single task can score them. There are nearly as
many distinct bigrams as tokens in the corpus, so each block is stored as one row of packed arrays
rather than one row per bigram.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabledger.llm.tables import stored

BLOCK_TOKENS = 2_000_000

Pairs = tuple[np.ndarray, np.ndarray]

_PACKED_SCHEMA = "block int, size bigint, gaps binary, counts binary"


class Neighbours(NamedTuple):
    """`units[rows[i]]` precedes (side 0) or follows (side 1) `others[i]`, `counts[i]` times."""

    units: np.ndarray
    rows: np.ndarray
    sides: np.ndarray
    others: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class PairBlocks:
    """Layout of a bigram table. Keys pack block, row, side and neighbour from high to low bits."""

    units: int
    blocks: int

    def pieces(
        self, df: DataFrame, extract_pairs: Callable[[pa.RecordBatch], Iterable[Pairs]]
    ) -> DataFrame:
        """Return partial counts of the bigrams that `extract_pairs` yields for each batch."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for first, second in (
                pairs for batch in batches for pairs in extract_pairs(batch)
            ):
                buffer += [self._keys(first, 0, second), self._keys(second, 1, first)]
                if sum(map(len, buffer)) >= 2 * BLOCK_TOKENS:
                    yield self._by_block(buffer)
                    buffer = []
            if any(map(len, buffer)):
                yield self._by_block(buffer)

        return df.mapInArrow(count_partition, _PACKED_SCHEMA)

    def summed(self, partial_counts: DataFrame) -> DataFrame:
        """Merge partial counts into one row per block and persist the result."""
        partitioned = partial_counts.repartitionById(self.blocks, "block")
        return stored(partitioned.mapInArrow(_sum_block, _PACKED_SCHEMA), "word-pairs")

    def read(
        self, batches: Iterator[pa.RecordBatch], unit_mask: np.ndarray | None = None
    ) -> Iterator[Neighbours]:
        """Decode the blocks in `batches`, keeping only bigrams of units in `unit_mask` if given."""
        unit_bits = self.units.bit_length()
        for block, keys, counts in _unpack_blocks(batches):
            units = np.arange(block, self.units, self.blocks)
            if unit_mask is not None:
                row_offsets = np.searchsorted(
                    keys, np.arange(len(units) + 1) << unit_bits + 1
                )
                pair_mask = np.repeat(unit_mask[units], np.diff(row_offsets))
                keys, counts = keys[pair_mask], counts[pair_mask]
            neighbours = keys & 2**unit_bits - 1
            keys >>= unit_bits
            sides = keys.astype(np.int8) & 1
            keys >>= 1
            yield Neighbours(units, keys, sides, neighbours, counts)

    @property
    def _block_bits(self) -> int:
        return (self.units // self.blocks).bit_length() + 1 + self.units.bit_length()

    def _keys(self, units: np.ndarray, side: int, neighbours: np.ndarray) -> np.ndarray:
        rows, blocks = np.divmod(units.astype(np.int64), self.blocks)
        return (
            blocks << self._block_bits
            | (2 * rows + side) << self.units.bit_length()
            | neighbours
        )

    def _by_block(self, key_arrays: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
        base_keys = np.arange(self.blocks + 1) << self._block_bits
        return _pack_blocks(
            (block, keys[start:stop] - base_keys[block], counts[start:stop])
            for block, (start, stop) in enumerate(
                pairwise(np.searchsorted(keys, base_keys))
            )
            if start < stop
        )


def _sum_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial counts incrementally, so frequent bigrams use no more memory than rare ones."""
    partials, n_buffered = [], 0
    for block, keys, counts in _unpack_blocks(batches):
        partials.append((keys, counts))
        n_buffered += len(keys)
        if n_buffered >= max(BLOCK_TOKENS, len(partials[0][0])):
            partials, n_buffered = [_sum_by_key(partials)], 0
    if partials:
        yield _pack_blocks([(block, *_sum_by_key(partials))])


def _sum_by_key(partials: list[Pairs]) -> Pairs:
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _pack_blocks(
    blocks: Iterable[tuple[int, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    rows = [
        (block, len(keys), _pack(np.diff(keys, prepend=0)), _pack(counts))
        for block, keys, counts in blocks
    ]
    columns = map(
        pa.array, zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary())
    )
    return pa.record_batch(list(columns), names=["block", "size", "gaps", "counts"])


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block, size, gaps, counts in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            keys = _unpack(gaps, size)
            yield block, keys.cumsum(out=keys), _unpack(counts, size)


def _pack(values: np.ndarray) -> bytes:
    """Compress integers with zstd, byte-shuffled (low bytes first) for a better ratio."""
    byte_width = int(values.max()).bit_length() // 8 + 1
    planes = (
        values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T[:byte_width]
    )
    return bytes([byte_width]) + pa.compress(planes.flatten(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = pa.decompress(packed[1:], packed[0] * size, "zstd", asbytes=True)
    high_plane, *lower_planes = np.frombuffer(planes, np.uint8).reshape(-1, size)[::-1]
    values = high_plane.astype(np.min_scalar_type(256 ** packed[0] - 1))
    for plane in lower_planes:
        values <<= 8
        values |= plane
    return values.astype(np.int64)
