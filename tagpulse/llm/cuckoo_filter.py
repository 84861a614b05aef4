"""A cuckoo filter: a compact set of keys that tells which keys it may hold, and forgets them again.

Each key leaves a fingerprint of 16 bits in one of two buckets of four slots. A key that
was added is always found; another one is taken for a member about once in 8,000 times.
Keys may only be removed if they were added. All operations take whole arrays of keys.
"""

import numpy as np

from tagpulse.llm.words import mix

SLOTS = 4
#: Share of the slots that may be taken before the filter grows.
FULLEST = 0.85
_TRIES = 500


def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The fingerprint of each key (never 0, which marks a free slot) and its two buckets."""
    spread = mix(keys.view(np.uint64))
    fingerprints = (spread >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    first = (spread & np.uint64(buckets - 1)).astype(np.int64)
    return fingerprints, first, _other(fingerprints, first, buckets)


def _other(fingerprints: np.ndarray, bucket: np.ndarray, buckets: int) -> np.ndarray:
    return bucket ^ (mix(fingerprints.astype(np.uint64)) & np.uint64(buckets - 1)).astype(np.int64)


def empty_filter(keys: int) -> np.ndarray:
    """A filter with room for so many keys."""
    buckets = 1 << max(0, int(np.ceil(np.log2(max(keys, 1) / (SLOTS * FULLEST)))))
    return np.zeros((buckets, SLOTS), np.uint16)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the filter may hold it; never false for a key that was added."""
    fingerprints, first, second = _places(keys, len(table))
    return (table[first] == fingerprints[:, None]).any(axis=1) | (table[second] == fingerprints[:, None]).any(axis=1)


def add_keys(table: np.ndarray, keys: np.ndarray) -> bool:
    """Add distinct keys in place; false if they do not fit, which spoils the filter.

    A fingerprint that finds both its buckets full takes the slot of another one, which
    moves to its own other bucket, and so on.
    """
    fingerprints, bucket, _ = _places(keys, len(table))
    for attempt in range(_TRIES):
        if not len(bucket):
            return True
        # One fingerprint for each bucket at a time; the others wait for the next attempt.
        _, turn = np.unique(bucket, return_index=True)
        waiting = np.ones(len(bucket), bool)
        waiting[turn] = False
        at, mine = bucket[turn], fingerprints[turn]
        free = table[at] == 0
        slot = np.where(free.any(axis=1), free.argmax(axis=1), attempt % SLOTS)
        evicted = table[at, slot]
        table[at, slot] = mine
        moved = evicted != 0
        fingerprints = np.concatenate((fingerprints[waiting], evicted[moved]))
        bucket = np.concatenate((bucket[waiting], _other(evicted[moved], at[moved], len(table))))
    return False


def remove_keys(table: np.ndarray, keys: np.ndarray) -> None:
    """Remove distinct keys, all of which were added, in place."""
    fingerprints, first, second = _places(keys, len(table))
    while len(first):
        bucket = np.where((table[first] == fingerprints[:, None]).any(axis=1), first, second)
        _, turn = np.unique(np.minimum(first, second), return_index=True)
        waiting = np.ones(len(first), bool)
        waiting[turn] = False
        at = bucket[turn]
        table[at, (table[at] == fingerprints[turn][:, None]).argmax(axis=1)] = 0
        fingerprints, first, second = fingerprints[waiting], first[waiting], second[waiting]
