"""NumPy helpers over Arrow text batches: slices of bytes, rolling hashes, and runs of windows."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
#: Low bits that hold a position while minima are taken.
POSITION_BITS = 32


class Slice(NamedTuple):
    """Consecutive texts of a batch as one byte array. Text i spans `ends[i]:ends[i + 1]`."""

    row: int  # of the first text in the batch
    data: np.ndarray
    ends: np.ndarray


def text_slices(texts: pa.Array, max_bytes: int = 1 << 17) -> Iterator[Slice]:
    """UTF-8 bytes of a string column, a few texts at a time; a null is an empty text.

    A text longer than `max_bytes` makes a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1)
        yield Slice(row, raw[ends[row] : ends[last]], ends[row : last + 1] - ends[row])
        row = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_WORD_POWERS = [_powers(int(BASE), 1 << 18), _powers(pow(int(BASE), -1, 2**64), 1 << 18)]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """Words of the texts of a slice: runs of bytes other than ASCII white space."""

    start: np.ndarray  # in the slice
    stop: np.ndarray
    ends: np.ndarray  # words of text i are ends[i]:ends[i + 1]


def split_words(data: np.ndarray, ends: np.ndarray) -> Words:
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=solid[1:-1])
    before = solid[:-1].copy()
    after = solid[1:].copy()
    before[ends] = False  # a word ends with its text
    starts = np.flatnonzero(after & ~before)
    before = solid[:-1].copy()
    after[ends] = False
    return Words(starts, np.flatnonzero(before & ~after), np.searchsorted(starts, ends))


def word_codes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    if len(data) >= len(_WORD_POWERS[0]):
        _WORD_POWERS[:] = _powers(int(BASE), len(data) * 2), _powers(pow(int(BASE), -1, 2**64), len(data) * 2)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _WORD_POWERS[0][: len(data)], out=sums[1:])
    return mix((sums[words.stop] - sums[words.start]) * _WORD_POWERS[1][words.start])


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def rolling_hashes(codes: np.ndarray, *lengths: int, base: np.uint64 = BASE) -> list[np.ndarray]:
    """For each length, the hash of `codes[i : i + length]` at every i where it fits."""
    found: list[np.ndarray | None] = [None] * len(lengths)
    covered = [0] * len(lengths)
    power, span, level = base, 1, codes
    while True:
        for k, length in enumerate(lengths):
            if length & span:
                fits = max(0, len(codes) - covered[k] - span + 1)
                part = level[covered[k] : covered[k] + fits]
                found[k] = part if found[k] is None else found[k][:fits] * power + part
                covered[k] += span
        if span * 2 > max(lengths) or len(level) <= span:
            break
        level = level[:-span] * power + level[span:]
        power, span = np.uint64(int(power) ** 2 % 2**64), span * 2
    return [h[: max(0, len(codes) - n + 1)] if c == n else h[:0] for h, c, n in zip(found, covered, lengths)]


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of `values[i : i + width]`, the first on ties, at every i where it fits."""
    low = np.uint64((1 << POSITION_BITS) - 1)
    level = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        level = np.minimum(level[:-span], level[span:])
        span *= 2
    if span < width:
        rest = width - span
        level = np.minimum(level[:-rest], level[rest:])
    return (level & low).astype(np.int64)


class Runs(NamedTuple):
    """Runs of consecutive windows of one text that share an anchor.

    Every window of `length` codes holds one anchor, the `anchor_length` codes with the smallest
    hash, and equal windows hold equal anchors at equal places. So windows can only repeat
    where their anchors do. `first` and `last` are the hashes of a run's outer windows, which
    together cover all its codes.
    """

    text: np.ndarray
    start: np.ndarray  # of the first window within its text
    count: np.ndarray  # windows in the run
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray


def window_runs(codes: np.ndarray, ends: np.ndarray, length: int, anchor_length: int) -> Runs:
    """The runs that cover every window of `length` codes of every text."""
    sizes = np.diff(ends)
    fits = np.maximum(sizes - length + 1, 0)
    if not fits.any():
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, *[np.zeros(0, np.uint64)] * 3)
    grams, windows = rolling_hashes(codes, anchor_length, length)
    grams = mix(grams)
    at = leftmost_minima(grams, length - anchor_length + 1)
    new = np.empty(len(at), bool)
    new[0] = True
    np.not_equal(at[1:], at[:-1], out=new[1:])
    full = np.flatnonzero(fits)
    new[ends[:-1][full]] = True  # a text's first window opens a run
    stops = ends[:-1][full] + fits[full]
    new[stops[stops < len(new)]] = True  # windows from here on would cross into the next text
    opens = np.flatnonzero(new)
    count = np.diff(np.append(opens, len(new)))
    text = np.searchsorted(ends, opens, "right") - 1
    inside = opens - ends[text] < fits[text]
    opens, count, text = opens[inside], count[inside], text[inside]
    return Runs(text, opens - ends[text], count, grams[at[opens]], mix(windows[opens]), mix(windows[opens + count - 1]))
