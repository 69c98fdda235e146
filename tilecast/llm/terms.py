"""Terms of texts as Arrow dictionaries, cut and put in lower case with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tilecast.llm.arrays import Words, text_slices, word_codes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of terms, after A-Z are put in lower case. All bytes of characters beyond ASCII belong to terms.
LETTERS = np.zeros(256, bool)
LETTERS[97:123] = LETTERS[128:] = True
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[48:58] = True


class Terms(NamedTuple):
    """Terms of consecutive texts: the i-th is `words[index[i]]` and stands in text `text[i]`."""

    row: int  # of the first text in the column
    n_texts: int
    text: np.ndarray
    index: np.ndarray
    words: pa.Array


def terms(texts: pa.Array, kept: np.ndarray, max_bytes: int = 1 << 21) -> Iterator[Terms]:
    """The longest runs of `kept` bytes of whole texts, some texts at a time. A null text has none."""
    for part in text_slices(texts, max_bytes):
        data = _LOWER[part.data]
        inside = kept[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = part.ends[1:-1][(part.ends[1:-1] > 0) & (part.ends[1:-1] < len(data))]  # a term ends with its text
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        start = np.flatnonzero(opens)
        offsets = np.zeros(len(start) + 1, np.int64)
        np.cumsum(np.flatnonzero(closes) + 1 - start, out=offsets[1:])
        found = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
        text = np.searchsorted(part.ends, start, "right") - 1
        yield Terms(part.row, len(part.ends) - 1, text, found.indices.to_numpy(), found.dictionary)


def text_counts(found: Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, index, count) of each different term of each text, by text."""
    pairs, count = np.unique(found.text * np.int64(len(found.words)) + found.index, return_counts=True)
    return *np.divmod(pairs, max(1, len(found.words))), count


def codes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    words = words.cast(pa.large_string())
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if ends[-1] > ends[0] else np.zeros(0, np.uint8)
    return word_codes(raw, Words(ends[:-1] - ends[0], ends[1:] - ends[0], ends))
