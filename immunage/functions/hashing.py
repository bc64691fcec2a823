"""Spark's ``xxhash64`` of whole numbers, for arrays: tasks can go on hashing where a column expression stopped."""

from __future__ import annotations

import numpy as np

#: Constants of the XXH64 hash.
PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                                 0x27D4EB2F165667C5)]


def hash_int(value: np.ndarray | int, before: np.ndarray) -> np.ndarray:
    """Hash of an integer that follows columns whose hash is ``before`` (both broadcast against each other)."""
    number = np.atleast_1d(np.asarray(value, np.int64)).astype(np.uint64) & np.uint64(0xFFFFFFFF)
    h = (np.asarray(before).astype(np.uint64) + PRIMES[4] + np.uint64(4)) ^ (number * PRIMES[0])
    h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * PRIMES[1] + PRIMES[2]
    h = (h ^ (h >> np.uint64(33))) * PRIMES[1]
    h = (h ^ (h >> np.uint64(29))) * PRIMES[2]
    return h ^ (h >> np.uint64(32))
