"""Minimal perfect hashing of 64-bit fingerprints by hash and displace (Belazzougui et al., 2009).

Fingerprints are hashed into buckets with an average size of two. Each bucket has a *pilot*: the
seed that maps all its keys to free slots or, for a singleton bucket, the slot itself encoded as a
negative number. A lookup therefore reads one pilot, and ``n`` fingerprints fill exactly the slots
0 to ``n - 1``.
"""

import itertools

import numpy as np

from ledgerloom.llm.arrays import splitmix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and thus pilots, for ``num_keys`` fingerprints."""
    return num_keys // 2 + 1


def compute_buckets(fingerprints: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each fingerprint's bucket, which is its index into the pilot table."""
    return (splitmix64(fingerprints) % np.uint64(bucket_count(num_keys))).astype(
        np.int64
    )


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each fingerprint's slot, given its pilot. Unknown fingerprints get an arbitrary slot."""
    hashed_slots = splitmix64(
        fingerprints ^ splitmix64(pilots.astype(np.uint64))
    ) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Build the pilot table for distinct fingerprints. The result is independent of input order."""
    num_keys = len(fingerprints)
    if len(np.unique(fingerprints)) < num_keys:
        raise ValueError("fingerprints must be distinct")
    buckets = compute_buckets(fingerprints, num_keys)
    order = buckets.argsort()
    fingerprints = fingerprints[order]
    buckets = buckets[order]
    bucket_sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(bucket_count(num_keys), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)

    # Place the largest buckets first, while slots are plentiful. Equal sizes try each seed together.
    for bucket_size in np.unique(bucket_sizes[bucket_sizes > 1])[::-1]:
        keys = fingerprints[bucket_sizes == bucket_size].reshape(-1, bucket_size)
        pending = buckets[bucket_sizes == bucket_size][::bucket_size]
        seeds = itertools.count()
        while len(pending):
            seed = next(seeds)
            slots = compute_slots(keys, np.array([seed]), num_keys)
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            _, inverse, slot_counts = np.unique(
                slots[candidates], return_inverse=True, return_counts=True
            )
            placed = candidates[
                (slot_counts[inverse] == 1).reshape(-1, bucket_size).all(axis=1)
            ]
            occupied[slots[placed]] = True
            pilots[pending[placed]] = seed
            keys = np.delete(keys, placed, axis=0)
            pending = np.delete(pending, placed)
    pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
    return pilots
