"""Shingle sets and their SuperMinHash signatures, for a chunk of texts at a time.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

import numpy as np
import pyarrow as pa
import xxhash

from cabledger.llm.hashing import splitmix64
from cabledger.llm.words import split_words

_UNFILLED = np.iinfo(np.uint64).max
_FRACTION_BITS = 48


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `width` words.

    A shorter text forms a single shingle, and a text with no words has none.
    """
    words = split_words(texts)
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
    lengths = np.bincount(words.owners, minlength=len(texts))
    starts = np.cumsum(lengths + width) - lengths - width
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = hashes[words.codes]
    shingles = padded
    for offset in range(1, width):
        shingles = splitmix64(shingles[:-1]) + padded[offset:]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return [
        _distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def compute_signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute a SuperMinHash signature of `size` values for each set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity. Each
    element seeds its own permutation of the slots and generates the candidate `rank + fraction` for
    the slot at each rank. Each slot keeps its minimum. All elements advance one rank at a time, and
    a set stops early once all its slots are filled, as higher ranks cannot lower any value.
    """
    signatures = np.full((len(sets), size), _UNFILLED, np.uint64)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    rng_states = np.concatenate(sets)
    permutations = None
    rows = None
    for rank in range(size):
        rng_states = splitmix64(rng_states)
        swap_idx = rank + (rng_states % np.uint64(size - rank)).astype(np.intp)
        rng_states = splitmix64(rng_states)
        candidates = np.uint64(rank << _FRACTION_BITS) | (
            rng_states >> np.uint64(64 - _FRACTION_BITS)
        )
        slots = permutations[rows, swap_idx] if rank else swap_idx
        np.minimum.at(signatures.reshape(-1), set_ids * size + slots, candidates)

        active = (signatures == _UNFILLED).any(axis=1)[set_ids]
        set_ids = set_ids[active]
        rng_states = rng_states[active]
        swap_idx = swap_idx[active]
        if not len(set_ids):
            break
        if rank:
            rows = rows[active]
        else:
            # Large sets are complete by now, so allocate permutations only for the small ones.
            rows = np.arange(len(set_ids))
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), (len(set_ids), 1)
            )
        permutations[rows, swap_idx] = permutations[rows, rank]
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands and return one hash per band."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for slot in range(bands.shape[2]):
        keys = splitmix64(keys) + bands[:, :, slot]
    return keys.view(np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
