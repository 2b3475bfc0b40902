"""SimHash fingerprints: 64 majority bits over hashed features."""

from __future__ import annotations

import numpy as np

#: For each byte, its eight bits spread over the bytes of one integer, so that
#: adding 255 of them counts every bit without overflow.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()
_RUN = 255


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A fingerprint for each consecutive group of ``hashes``.

    ``sizes`` holds the groups' sizes, none of them 0.  A bit is set if it is
    set in over half the group's hashes.
    """
    if not len(sizes):
        return np.zeros(0, np.uint64)
    runs = -(-sizes // _RUN)
    first_run = np.cumsum(runs) - runs
    first_hash = np.cumsum(sizes) - sizes
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    spread = _SPREAD[np.ascontiguousarray(hashes, "<u8").view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(spread, np.repeat(first_hash, runs) + _RUN * within, axis=0)
    counts = np.add.reduceat(sums.view(np.uint8).astype(np.int64), first_run, axis=0)
    return np.packbits(2 * counts > sizes[:, None], axis=1, bitorder="little").view("<u8").ravel()
