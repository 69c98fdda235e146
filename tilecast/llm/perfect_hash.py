"""Minimal perfect hashes of strings, with the keys kept for exact answers."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilecast.llm.arrays import mix
from tilecast.llm.terms import codes

#: A longer key is stored as its SHA-256, so that a key never takes more than 65 bytes.
LONGEST_KEY = 64
_LEVELS = 40
_ONES = np.array([k.bit_count() for k in range(256)], np.int64)


def _short(keys: pa.Array) -> pa.Array:
    keys = keys.cast(pa.large_string())
    long = pc.greater(pc.binary_length(keys), LONGEST_KEY)
    if not pc.any(long).as_py():
        return keys
    digests = ["#" + hashlib.sha256(k.encode()).hexdigest() for k in keys.filter(long).to_pylist()]
    return pc.replace_with_mask(keys, long, pa.array(digests, pa.large_string()))


class PerfectHash:
    """Numbers n different terms 0 to n - 1.

    Every level throws the keys still left into twice as many places. Keys that are alone
    in theirs take a bit there and go no further, and a key's slot is the number of bits before its own.
    Keys that no level parts, as they share all 64 bits of their hash, are listed. A term
    has no `#`, so it never equals a stored digest.
    """

    def __init__(self, keys: pa.Array) -> None:
        hashes, left, base, order = codes(keys), np.arange(len(keys)), 0, []
        self.levels = []
        for level in range(_LEVELS):
            if not len(left):
                break
            places = 2 * len(left) + 8
            at = _places(hashes[left], level, places)
            alone = np.bincount(at, minlength=places)[at] == 1
            bits = np.zeros(places, np.uint8)
            bits[at[alone]] = 1
            packed = np.packbits(bits, bitorder="little")
            before = np.concatenate([[0], np.cumsum(_ONES[packed])[:-1]]) + base
            self.levels.append((places, packed, before.astype(np.uint32)))
            order.append(left[alone][np.argsort(at[alone])])
            base += int(alone.sum())
            left = left[~alone]
        self.order = np.concatenate([*order, left]).astype(np.int64)  # the key of each slot
        self.keys = _short(keys).take(pa.array(self.order))
        self.listed = len(left)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: pa.Array) -> np.ndarray:
        """The slot of each key, or -1 for one that isn't stored."""
        hashes, keys = codes(keys), _short(keys)
        slots, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (places, packed, before) in enumerate(self.levels):
            at = _places(hashes[left], level, places)
            byte, bit = packed[at >> 3], at & 7
            hit = (byte >> bit.astype(np.uint8)) & 1 == 1
            slots[left[hit]] = before[at[hit] >> 3] + _ONES[byte[hit] & ((1 << bit[hit]) - 1)]
            left = left[~hit]
        if self.listed and len(left):
            first = len(self) - self.listed
            place = pc.index_in(keys.take(pa.array(left)), value_set=self.keys[first:])
            slots[left] = np.where(place.is_valid().to_numpy(False), place.fill_null(0).to_numpy() + first, -1)
        known = np.flatnonzero(slots >= 0)
        same = pc.equal(self.keys.take(pa.array(slots[known])), keys.take(pa.array(known)))
        slots[known[~same.to_numpy(False)]] = -1
        return slots


def _places(hashes: np.ndarray, level: int, places: int) -> np.ndarray:
    return (mix(hashes + np.uint64(level + 1)) % np.uint64(places)).astype(np.int64)
