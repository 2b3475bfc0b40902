"""Binary fuse filters: small, immutable sets of 64-bit keys.

A filter keeps one byte for each slot.  A key belongs to three slots in
neighbouring segments, whose bytes give its fingerprint when combined.  Keys of
the set always pass; of others one in 256 does.
"""

from __future__ import annotations

import math
import struct

import numpy as np

#: Seed, length of a segment, segments.
_HEADER = "<QII"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Spread the bits of keys (a 64-bit finalizer after adding the seed)."""
    h = keys + np.uint64(seed)
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ h >> np.uint64(33)) * np.uint64(multiplier)
    return h ^ h >> np.uint64(33)


def _slots(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots and the fingerprint of each key."""
    h = _mixed(keys, seed)
    first = (h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    within = [h & np.uint64(length - 1), h >> np.uint64(18) & np.uint64(length - 1), _mixed(h, 1) & np.uint64(length - 1)]
    slots = np.stack([(first + np.uint64(i)) * np.uint64(length) + w for i, w in enumerate(within)], 1)
    return slots.astype(np.int64), (_mixed(h, 2) & np.uint64(255)).astype(np.uint8)


def _peeled(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Keys in the order they come off, each with a slot that no key left
    behind uses; None if some never do."""
    count = np.bincount(slots.ravel(), minlength=size)
    # The sum of the keys at a slot names the key once it is the only one.
    total = np.bincount(slots.ravel(), np.repeat(np.arange(len(slots), dtype=float), 3), size).astype(np.int64)
    layers, left = [], len(slots)
    alone = np.flatnonzero(count == 1)
    while len(alone):
        keys, once = np.unique(total[alone], return_index=True)
        layers.append((keys, alone[once]))
        left -= len(keys)
        touched = slots[keys].ravel()
        np.subtract.at(count, touched, 1)
        np.subtract.at(total, touched, np.repeat(keys, 3))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    return None if left else layers


def build_filter(keys: np.ndarray) -> bytes:
    """The filter of a set of different unsigned 64-bit keys."""
    n = max(2, len(keys))
    length = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    segments = max(1, math.ceil(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) / length) - 2)
    size = (segments + 2) * length
    for seed in range(1, 1000):
        slots, prints = _slots(keys, seed, length, segments)
        if (layers := _peeled(slots, size)) is not None:
            table = np.zeros(size, np.uint8)
            for peeled, own in reversed(layers):
                table[own] = prints[peeled] ^ np.bitwise_xor.reduce(table[slots[peeled]], axis=1)
            return struct.pack(_HEADER, seed, length, segments) + table.tobytes()
    raise ValueError("keys repeat")


def may_contain(packed: bytes, keys: np.ndarray) -> np.ndarray:
    """Which keys pass the filter."""
    seed, length, segments = struct.unpack_from(_HEADER, packed)
    table = np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER))
    slots, prints = _slots(keys, seed, length, segments)
    return np.bitwise_xor.reduce(table[slots], axis=1) == prints
