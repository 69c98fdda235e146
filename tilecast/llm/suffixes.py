"""Suffix sorting in blocks, with ranks of a difference cover to settle long ties.

A block holds some byte strings and the suffixes to sort by their first
`length` bytes. Positions whose remainder modulo 16 lies in the cover are
ranked once by the long strings that start there. Any two positions reach
ranked ones after the same shift of less than 16 bytes. So two suffixes that
agree at both ends need one look at two ranks, however long they are, and
memory stays within a small multiple of the block.
"""

from __future__ import annotations

import numpy as np

PERIOD = 16
#: Every difference modulo 16 occurs between two of these.
COVER = np.array([0, 1, 2, 5, 8])
#: Bytes compared directly at the start and the end of a suffix.
HEAD, TAIL = 16, 32

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_SHIFT = np.array(
    [[next(d for d in range(PERIOD) if _IN_COVER[(a + d) % PERIOD] and _IN_COVER[(b + d) % PERIOD])
      for b in range(PERIOD)] for a in range(PERIOD)]
)


def _loads(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number."""
    return np.lib.stride_tricks.sliding_window_view(data, 8)[at].view(">u8")[:, 0].astype(np.uint64)


def _classes(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by all keys, and the number of the class of equal keys at each place in it."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        sorted_key = key[order]
        new[1:] |= sorted_key[1:] != sorted_key[:-1]
    return order, np.cumsum(new)


def _cover_ranks(data: np.ndarray, blocks: int) -> np.ndarray:
    """At each position of the cover, the rank of the `blocks` * 16 bytes from there; `data` is padded."""
    size = len(data) - blocks * PERIOD
    at = np.flatnonzero(np.resize(_IN_COVER, size))
    order, classes = _classes([_loads(data, at), _loads(data, at + 8)])
    single = np.zeros(len(data), np.int64)
    single[at[order]] = classes
    ranks, done = single, 1
    while done < blocks:  # double while that fits, then add what is missing
        step = done if done * 2 <= blocks else 1
        pairs = ranks[at] << 32 | (ranks if step == done else single)[at + done * PERIOD]
        ranks = np.zeros(len(data), np.int64)
        ranks[at] = np.unique(pairs, return_inverse=True)[1]
        done += step
    return ranks


def equal_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each start, the same where the same `length` bytes begin; `length` is 32 or more."""
    blocks = (length - PERIOD + 1) // PERIOD
    data = np.concatenate([data, np.zeros(blocks * PERIOD + 8, np.uint8)])
    ends = [starts + length - TAIL + k for k in range(0, TAIL, 8)]
    order, classes = _classes([_loads(data, at) for at in (starts, starts + 8, *ends)])
    ranks = _cover_ranks(data, blocks)
    found = np.empty(len(starts), np.int64)
    at, group, names = starts[order], classes, 0
    while len(order):  # each round settles the suffixes that equal the first of their group
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        number = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(group))))
        lead = at[first][number]
        shift = _SHIFT[at % PERIOD, lead % PERIOD]
        same = ranks[at + shift] == ranks[lead + shift]
        found[order[same]] = names + number[same]
        names += len(first)
        order, at, group = order[~same], at[~same], group[~same]
    return found
