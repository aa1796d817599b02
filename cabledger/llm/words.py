"""Whitespace tokenisation and text normalisation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabledger.llm.batches import utf8_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_OTHER_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]+"


class Words(NamedTuple):
    """Dictionary-encoded tokens in order: token `i` is `distinct[codes[i]]`, in text `owners[i]`."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenise each text into matches of `WORD_PATTERN`, lowercasing ASCII letters only."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    non_empty = codes != encoded.dictionary.index("").as_py()
    return Words(encoded.dictionary, codes[non_empty], text_indices[non_empty])


def normalise_texts(texts: pa.Array, keep_digits: bool) -> pa.Array:
    """Lowercase each text, collapse non-word runs to one space, and pad each end with one space.

    Letters and marks from all scripts are preserved, as are the digits 0-9 if `keep_digits` is set.
    """
    lowered = pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_PUNCTUATION, " ")
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise("", lowered.cast(pa.string()), "", " ")
    )
    is_word_char = bytes.isalnum if keep_digits else bytes.isalpha
    table = bytes(
        byte if byte > 127 or is_word_char(bytes([byte])) else _SPACE
        for byte in range(256)
    )
    data = np.frombuffer(data.tobytes().translate(table), np.uint8)
    in_word = data != _SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    new_offsets = (
        offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    ).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(data[keep_mask])
    )
