"""Document fingerprints based on Lempel-Ziv phrases.

Text is parsed into byte phrases as in Lempel-Ziv compression: each phrase is the shortest sequence
not yet in the dictionary. Texts that compress well together share many phrases. The fingerprint
is a bottom-k MinHash signature of the phrase set, used to estimate that overlap. See Raff and
Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance" (2017).
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from cabledger.llm.batches import or_empty, map_text_chunks, to_struct_array
from cabledger.llm.hashing import splitmix64

SIGNATURE_SIZE = 128

# A phrase ID encodes its bytes as an integer, reduced modulo a Mersenne prime once it exceeds it.
_BASE, _PRIME = 263, (1 << 61) - 1


def fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the `size` smallest phrase hashes of the full text, as eight hex digits each.

    Identical texts have identical fingerprints. Null or empty text has an empty fingerprint.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_to_hex(compute_signature(data, size)) for data in _to_bytes(texts)],
            pa.string(),
        )

    return map_text_chunks(compute_fingerprints, "string", text)


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprints.

    The result is exact for up to `size` phrases. Nulls are treated as empty, and two empty
    fingerprints have a similarity of 1.
    """

    @arrow_udf("double")
    def estimate_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        signatures = (
            map(_from_hex, batch.to_pylist()) for batch in (left_batch, right_batch)
        )
        return pa.array(
            [_estimate_jaccard(*pair, size) for pair in zip(*signatures)], pa.float64()
        )

    return estimate_similarity(or_empty(left), or_empty(right))


def compare_texts(
    df: DataFrame, other_texts: Mapping[str, Column | str], size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add the `fingerprint` of `text`, and `NAME_fingerprint` and `near_NAME` for each other text.

    Equivalent to `fingerprint` followed by `fingerprint_similarity`, but uses a single UDF that
    parses each distinct text once per batch. Nulls are treated as empty. All rows are preserved,
    including duplicates, and existing columns with these names are replaced. Requires no shuffle.
    """
    names = list(other_texts)
    field_types = {"fingerprint": "string"}
    for name in names:
        field_types |= {f"{name}_fingerprint": "string", f"near_{name}": "double"}

    @arrow_udf(
        ", ".join(f"`{field}` {data_type}" for field, data_type in field_types.items())
    )
    def compare_batch(*columns: pa.Array) -> pa.Array:
        encoded = pa.chunked_array(columns).cast(pa.large_binary()).dictionary_encode()
        signatures = [
            compute_signature(text.as_py(), size)
            for text in encoded.chunk(0).dictionary
        ]
        text_sigs, *other_columns = (
            [signatures[i] for i in chunk.indices.to_pylist()]
            for chunk in encoded.chunks
        )
        fields = [pa.array(map(_to_hex, text_sigs), pa.string())]
        for other_sigs in other_columns:
            fields.append(pa.array(map(_to_hex, other_sigs), pa.string()))
            fields.append(
                pa.array(
                    [
                        _estimate_jaccard(*pair, size)
                        for pair in zip(text_sigs, other_sigs)
                    ]
                )
            )
        return to_struct_array(**dict(zip(field_types, fields)))

    comparison = compare_batch(*map(or_empty, ["text", *other_texts.values()]))
    return df.withColumns({field: comparison[field] for field in field_types})


def extract_phrase_ids(data: bytes) -> set[int]:
    """Extract the Lempel-Ziv phrase IDs from `data` in linear time.

    Any trailing bytes duplicate an existing phrase. They are added with a negated ID to
    distinguish texts that differ only in that suffix.
    """
    phrase_ids = set()
    phrase_id = 1
    base = _BASE
    prime = _PRIME
    for byte in data:
        phrase_id = phrase_id * base + byte
        if phrase_id not in phrase_ids:
            phrase_ids.add(phrase_id)
            phrase_id = 1
        elif phrase_id > prime:
            phrase_id %= prime
    if phrase_id != 1:
        phrase_ids.add(-phrase_id)
    return phrase_ids


def compute_signature(data: bytes, size: int) -> np.ndarray:
    """Return the `size` smallest distinct 32-bit phrase hashes in ascending order."""
    phrase_ids = extract_phrase_ids(data)
    reduced_ids = np.fromiter(
        map(_PRIME.__rmod__, phrase_ids), np.uint64, len(phrase_ids)
    )
    hashes = np.sort(splitmix64(reduced_ids).astype(np.uint32))
    return np.concatenate(
        [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]][: size - 1]]
    )


def _estimate_jaccard(left: np.ndarray, right: np.ndarray, size: int) -> float:
    """Return the fraction of the union's `size` smallest hashes that occur in both signatures."""
    merged = np.sort(np.concatenate([left, right]))
    if not len(merged):
        return 1.0
    duplicate_indices = np.flatnonzero(merged[1:] == merged[:-1])
    ranks = duplicate_indices - np.arange(len(duplicate_indices))
    return np.count_nonzero(ranks < size) / min(
        size, len(merged) - len(duplicate_indices)
    )


def _to_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _to_hex(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def _from_hex(digits: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(digits), ">u4")
