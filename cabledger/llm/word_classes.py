"""Induce word classes with exchange clustering.

See Martin, Liermann and Ney, "Algorithms for Bigram and Trigram Word Clustering" (1998). Clustering
operates on *units*: the end-of-text marker, hash buckets of rare words grouped by suffix, and one
unit for each remaining word. Every word therefore has a class, including out-of-vocabulary words.

`cluster_by_exchange` moves one unit at a time on a small dense matrix to get a good initialisation.
`refine_classes` then optimises over all units, using their sparse bigram table in Spark.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cabledger.llm.batches import utf8_bytes
from cabledger.llm.hashing import splitmix64
from cabledger.llm.word_pairs import Neighbours, PairBlocks

SUFFIX_BYTES = 3

_MAX_GATHERED_CELLS = 2_000_000
_TRIALS_PER_PASS = 4
# Units per tile, chosen so that a tile's gains fit in the CPU cache.
_TILE_UNITS = 512


def suffix_units(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash each word's suffix to a bucket from 1 to `n_buckets`."""
    data, offsets = utf8_bytes(words)
    suffixes = np.zeros(len(words), np.uint64)
    for i in range(1, SUFFIX_BYTES + 1):
        in_bounds = np.diff(offsets) >= i
        suffixes[in_bounds] = (
            suffixes[in_bounds] * 256 + data[offsets[1:][in_bounds] - i]
        )
    return 1 + (splitmix64(suffixes) % np.uint64(n_buckets)).astype(np.int32)


def count_class_pairs(
    pair_counts: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ pair_counts @ membership


def cluster_by_exchange(
    pair_counts: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign a class to each unit, given bigram counts indexed by [first unit, second unit].

    In descending frequency order, each unit moves to the class that maximises the likelihood of the
    class bigram model, until a sweep makes no moves. Class 0 is reserved for unit 0, the end-of-text
    marker. The marker also precedes each text, so every unit's row and column sums are equal.
    """
    counts = pair_counts.sum(axis=1)
    sorted_units = 1 + np.argsort(-counts[1:], kind="stable")
    classes = np.zeros(len(pair_counts), np.int64)
    classes[sorted_units] = 1 + np.arange(len(sorted_units)) % (n_classes - 1)
    class_counts = count_class_pairs(pair_counts, classes, n_classes)

    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for unit in sorted_units[counts[sorted_units] > 0]:
            current = classes[unit]
            self_loops = pair_counts[unit, unit]
            after = np.bincount(classes, pair_counts[unit], n_classes)
            before = np.bincount(classes, pair_counts[:, unit], n_classes)
            after[current] -= self_loops
            before[current] -= self_loops
            _add_unit_counts(class_counts, current, -after, -before, -self_loops)
            gains = _likelihood_gains(class_counts, after, before, self_loops)
            best = 1 + gains[1:].argmax()
            classes[unit] = (
                best if gains[best] - gains[current] > 1e-9 * counts[unit] else current
            )
            _add_unit_counts(class_counts, classes[unit], after, before, self_loops)
        if (classes == previous_classes).all():
            break
    return classes


def refine_classes(
    pairs: DataFrame,
    layout: PairBlocks,
    classes: np.ndarray,
    n_classes: int,
    max_sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return refined `classes` for all units in a bigram table, and the class bigram counts.

    In each sweep, tasks find every unit's best move against the same snapshot of class counts.
    Individually good moves can conflict, so they are evaluated together and the set is halved until
    the likelihood improves. Only class assignments and class counts are collected to the driver.
    """
    classes = classes.astype(np.min_scalar_type(n_classes))
    class_counts = count_group_pairs(pairs, layout, classes, n_classes)
    for sweep in range(max_sweeps):
        units, targets = _propose_moves(pairs, layout, classes, class_counts)
        order = np.argsort(
            splitmix64(units.astype(np.uint64) + np.uint64(sweep * layout.units))
        )
        units, targets = units[order], targets[order]
        for n_moves, new_counts in evaluate_moves(
            pairs, layout, classes, class_counts, units, targets
        ):
            if _log_likelihood(new_counts) > _log_likelihood(class_counts):
                classes[units[:n_moves]], class_counts = targets[:n_moves], new_counts
                break
        else:
            break
    return classes, class_counts


def evaluate_moves(
    pairs: DataFrame,
    layout: PairBlocks,
    classes: np.ndarray,
    class_counts: np.ndarray,
    units: np.ndarray,
    targets: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (move count, resulting class counts) for all moves, then successively halved prefixes.

    Each pass evaluates several prefixes and processes only the bigrams of units that move.
    """
    prefix_sizes = [
        len(units) >> halvings for halvings in range(len(units).bit_length())
    ]
    for start in range(0, len(prefix_sizes), _TRIALS_PER_PASS):
        sizes = prefix_sizes[start : start + _TRIALS_PER_PASS]
        proposed = classes.copy()
        move_steps = np.full(len(classes), len(sizes), np.int8)
        proposed[units[: sizes[0]]] = targets[: sizes[0]]
        for halvings, size in enumerate(sizes):
            move_steps[units[:size]] = len(sizes) - 1 - halvings
        deltas = _class_count_deltas(
            pairs,
            layout,
            classes,
            proposed,
            move_steps,
            (len(sizes), *class_counts.shape),
        )
        yield from zip(sizes, class_counts + deltas.cumsum(axis=0)[::-1])


def count_group_pairs(
    pairs: DataFrame, layout: PairBlocks, groups: np.ndarray, size: int
) -> np.ndarray:
    """Return the `size` x `size` matrix of group bigram counts, given each unit's group."""

    def count_block(acc: np.ndarray, block: Neighbours) -> None:
        units, rows, sides, neighbours, counts = block
        row_offsets = groups[units].astype(np.int64) * size
        np.add.at(acc, row_offsets[rows] + groups[neighbours], counts * (sides == 0))

    return _aggregate_blocks(pairs, layout, size**2, count_block).reshape(size, size)


def find_best_moves(
    block: Neighbours, classes: np.ndarray, class_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's units that improve the likelihood if moved alone, and their best classes."""
    units, rows, sides, neighbours, counts = block
    n_units = len(units)
    n_classes = len(class_counts)
    current = classes[units].astype(np.int64)
    all_rows = np.arange(n_units)
    cells = (rows * 2 + sides) * n_classes + classes.take(neighbours)
    context_counts = np.bincount(cells, counts, n_units * 2 * n_classes).reshape(
        n_units, 2 * n_classes
    )
    after, before = np.hsplit(context_counts, 2)
    self_loop_idx = np.flatnonzero(units.take(rows) == neighbours)
    self_loops = np.bincount(rows[self_loop_idx], counts[self_loop_idx], n_units) / 2
    after[all_rows, current] -= self_loops
    before[all_rows, current] -= self_loops
    unit_totals = after.sum(axis=1) + self_loops
    class_totals = class_counts.sum(axis=1)

    # Gain from joining each class. Most counts are small, so evaluate each distinct value once.
    codes, unique_totals = pd.factorize(unit_totals)
    gains = (-2 * _n_log_n_delta(class_totals, unique_totals[:, None]))[codes]
    _accumulate_gains(
        gains, np.concatenate([class_counts.T, class_counts]), context_counts
    )

    # Correct for cells that a move updates twice, then compute the gain from leaving the old class.
    affected = np.flatnonzero((after > 0) | (before > 0) | (self_loops > 0)[:, None])
    unit_idx, dst = np.divmod(affected, n_classes)
    src = current[unit_idx]
    after_dst = after[unit_idx, dst]
    before_dst = before[unit_idx, dst]
    after_src = after[all_rows, current]
    before_src = before[all_rows, current]
    src_to_dst = class_counts.take(src * n_classes + dst)
    dst_to_src = class_counts.take(dst * n_classes + src)
    gains[unit_idx, dst] += (
        _interaction_gain(
            class_counts.diagonal()[dst], after_dst, before_dst, self_loops[unit_idx]
        )
        + _interaction_gain(src_to_dst, -after_dst, before_src[unit_idx])
        + _interaction_gain(dst_to_src, -before_dst, after_src[unit_idx])
    )
    removal_terms = _n_log_n_delta(src_to_dst, -after_dst) + _n_log_n_delta(
        dst_to_src, -before_dst
    )
    removal_gains = np.bincount(unit_idx, removal_terms, n_units) - 2 * _n_log_n_delta(
        class_totals[current], -unit_totals
    )
    removal_gains += _interaction_gain(
        class_counts[current, current], -after_src, -before_src, -self_loops
    )

    gains[all_rows, current] = gains[:, 0] = -np.inf
    best = gains.argmax(axis=1)
    should_move = (gains[all_rows, best] + removal_gains > 1e-9 * unit_totals) & (
        units > 0
    )
    return units[should_move], best[should_move]


def _propose_moves(
    pairs: DataFrame, layout: PairBlocks, classes: np.ndarray, class_counts: np.ndarray
) -> list[np.ndarray]:
    def find_partition_moves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in layout.read(batches):
            moves = [
                array.astype(np.int32)
                for array in find_best_moves(block, classes, class_counts)
            ]
            yield pa.record_batch(moves, names=["unit", "class"])

    moves = pairs.mapInArrow(find_partition_moves, "unit int, class int").toArrow()
    return [column.to_numpy() for column in moves.columns]


def _class_count_deltas(
    pairs: DataFrame,
    layout: PairBlocks,
    current: np.ndarray,
    proposed: np.ndarray,
    move_steps: np.ndarray,
    shape: tuple[int, int, int],
) -> np.ndarray:
    """Return per-step count deltas as units move from `current` to `proposed` at `move_steps`."""

    def accumulate_deltas(deltas: np.ndarray, block: Neighbours) -> None:
        units, rows, sides, neighbours, counts = block
        step = move_steps[units].astype(np.int64)[rows]
        n_classes = shape[-1]
        # If both units of a bigram move in the same step, apply the first unit's move first.
        neighbour_classes = np.where(
            move_steps[neighbours] < step + sides,
            proposed[neighbours],
            current[neighbours],
        )
        cells = step * n_classes**2 + neighbour_classes * np.where(sides, n_classes, 1)
        stride = np.where(sides, 1, n_classes)
        np.subtract.at(deltas, cells + stride * current[units][rows], counts)
        np.add.at(deltas, cells + stride * proposed[units][rows], counts)

    return _aggregate_blocks(
        pairs, layout, math.prod(shape), accumulate_deltas, current != proposed
    ).reshape(shape)


def _aggregate_blocks(
    pairs: DataFrame,
    layout: PairBlocks,
    size: int,
    count: Callable[[np.ndarray, Neighbours], None],
    unit_mask: np.ndarray | None = None,
) -> np.ndarray:
    """Accumulate all blocks into `size` cells with `count`, optionally filtered by `unit_mask`."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(size, np.int64)
        for block in layout.read(batches, unit_mask):
            count(acc, block)
        cells = np.flatnonzero(acc)
        yield from pa.table({"cell": cells, "count": acc[cells]}).to_batches(100_000)

    counts_df = pairs.mapInArrow(aggregate_partition, "cell bigint, count bigint")
    if layout.blocks * size > _MAX_GATHERED_CELLS:
        counts_df = counts_df.groupBy("cell").sum("count")
    cells, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    return np.bincount(cells, counts, size).astype(float)


def _accumulate_gains(
    gains: np.ndarray, matrix: np.ndarray, increments: np.ndarray
) -> None:
    """Add to `gains` the n log n change from applying each unit's `increments` to `matrix` rows."""
    nonzero_idx = np.flatnonzero(increments > 0)
    unit_idx, row_idx = np.divmod(nonzero_idx, len(matrix))
    codes, unique_keys = pd.factorize(
        increments.take(nonzero_idx).astype(np.int64) * len(matrix) + row_idx
    )
    count, row_idx = np.divmod(unique_keys, len(matrix))
    deltas = _n_log_n(matrix[row_idx] + count[:, None]) - _n_log_n(matrix)[row_idx]
    lengths = np.bincount(unit_idx, minlength=len(gains))
    starts = lengths.cumsum() - lengths
    longest_first = np.argsort(-lengths)
    for tile in np.split(longest_first, range(_TILE_UNITS, len(gains), _TILE_UNITS)):
        tile_gains = gains[tile]
        tile_starts = starts[tile]
        tile_lengths = lengths[tile]
        for step, n_active in enumerate(
            np.searchsorted(-tile_lengths, -np.arange(tile_lengths[0]))
        ):
            tile_gains[:n_active] += deltas.take(
                codes[tile_starts[:n_active] + step], axis=0
            )
        gains[tile] = tile_gains


def _log_likelihood(class_counts: np.ndarray) -> float:
    return _n_log_n(class_counts).sum() - 2 * _n_log_n(class_counts.sum(axis=1)).sum()


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _interaction_gain(
    counts: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    self_loops: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the joint gain of all three increments minus the separate `first` and `second` gains."""
    gains = np.zeros(len(counts))
    idx = np.flatnonzero((first != 0) & (second != 0) | (self_loops != 0))
    counts, second, self_loops = (
        array[idx] for array in np.broadcast_arrays(counts, second, self_loops)
    )
    gains[idx] = _n_log_n_delta(
        counts + first[idx], second + self_loops
    ) - _n_log_n_delta(counts, second)
    return gains


def _add_unit_counts(
    class_counts: np.ndarray,
    class_id: int,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: float,
) -> None:
    class_counts[class_id] += after
    class_counts[:, class_id] += before
    class_counts[class_id, class_id] += self_loops


def _likelihood_gains(
    class_counts: np.ndarray, after: np.ndarray, before: np.ndarray, self_loops: float
) -> np.ndarray:
    """Return the log-likelihood gain from adding an unassigned unit to each class."""
    baseline = _n_log_n(class_counts)
    row_gains = _n_log_n(class_counts + after) - baseline
    col_gains = _n_log_n(class_counts + before[:, None]) - baseline
    intra_class = (
        _n_log_n(class_counts.diagonal() + after + before + self_loops)
        - baseline.diagonal()
    )
    inter_class = (
        row_gains.sum(axis=1)
        + col_gains.sum(axis=0)
        - (row_gains + col_gains).diagonal()
    )
    totals = class_counts.sum(axis=1) + before
    return (
        intra_class
        + inter_class
        - 2 * (_n_log_n(totals + after.sum() + self_loops) - _n_log_n(totals))
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
