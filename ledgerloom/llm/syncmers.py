"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer (substring of ``k`` characters) is an *anchor* if its first or last s-mer has the minimum
hash. Selection is context-free, so a passage has the same anchors wherever it appears. About two
in every ``k - s + 1`` k-mers are anchors, and texts with a common substring of ``2k - s - 1``
characters always share an anchor.

A fingerprint is a binary value: a text's ``ANCHOR_DTYPE`` records, sorted by hash and position.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from ledgerloom.llm.arrays import strings_to_buffers, lists_from_offsets
from ledgerloom.llm.corpus import limit_arrow_batch_size, text_or_empty

K, S = 20, 5

# ``position`` is a zero-based offset in code points.
ANCHOR_DTYPE = np.dtype([("hash", "<i8"), ("position", "<i4")])

# Odd multipliers for the polynomial hashes, derived from the golden ratio.
_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    k: int = K,
    s: int = S,
) -> DataFrame:
    """Set ``output_col`` to the fingerprint of each row's full text, preserving other columns.

    Equal texts have equal fingerprints, and null is treated as empty. A text too short to contain
    a syncmer gets its own hash as its only anchor, so it matches only exact duplicates.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("binary")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, k, s) for text in texts.to_pylist()],
            pa.binary(),
        )

    return docs.withColumn(output_col, compute_fingerprints(text_or_empty(text_col)))


def anchors(fingerprint: Column | str) -> Column:
    """Unpack a fingerprint to a ``(hash, position)`` array to explode and join on; empty if null."""

    @arrow_udf("array<struct<hash: long, position: int>>")
    def unpack_anchors(fingerprints: pa.Array) -> pa.Array:
        offsets, data = strings_to_buffers(fingerprints.fill_null(b""))
        fields = [data.view(ANCHOR_DTYPE)[name].copy() for name in ANCHOR_DTYPE.names]
        records = pa.StructArray.from_arrays(fields, ANCHOR_DTYPE.names)
        return lists_from_offsets(offsets // ANCHOR_DTYPE.itemsize, records)

    return unpack_anchors(fingerprint)


def compare_fingerprints(first: Column | str, second: Column | str) -> Column:
    """Match the anchors of two fingerprints and return a struct, or null if either is null.

    ``likeness``  multiset Jaccard similarity of the anchors, from 0 to 1
    ``shift``     the most frequent offset (position in the second text minus that in the first);
                  the smallest wins ties, and it is null if nothing matches
    ``aligned``   the number of matches with that shift
    """
    fields = {"likeness": pa.float64(), "shift": pa.int64(), "aligned": pa.int64()}

    @arrow_udf("likeness double, shift long, aligned long")
    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [*map(_match_anchors, left.to_pylist(), right.to_pylist())],
            pa.struct(fields),
        )

    return compare_batch(first, second)


def substring_hashes(text: str, s: int) -> np.ndarray:
    """Compute a 32-bit hash of every substring of ``s`` code points, used to order the s-mers."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = np.ones(max(len(code_points) - s + 1, 0), np.uint32)
    for offset in range(s):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER_32
    return hashes


def _syncmer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Find windows whose first or last hash is the minimum, computing the minima by doubling."""
    minima, span = hashes, 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return np.flatnonzero(
        minima == np.minimum(hashes[: len(minima)], hashes[window_size - 1 :])
    )


def _compute_fingerprint(text: str, k: int, s: int) -> bytes:
    smer_hashes = substring_hashes(text, s)
    positions = _syncmer_positions(smer_hashes, k - s + 1)
    if not len(positions):
        return xxhash.xxh3_64_digest(text.encode()) + bytes(4)
    hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, k - s, s), k - s):
        hashes += smer_hashes[offset:][positions]
        hashes *= _MULTIPLIER_64
    order = hashes.view(np.int64).argsort(kind="stable")
    records = np.empty(len(order), ANCHOR_DTYPE)
    records["hash"], records["position"] = (
        hashes.view(np.int64)[order],
        positions[order],
    )
    return records.tobytes()


def _match_anchors(first: bytes | None, second: bytes | None) -> tuple | None:
    """Pair the n-th occurrence of an anchor in one text with its n-th occurrence in the other."""
    if not first or not second:
        return None
    left = np.frombuffer(first, ANCHOR_DTYPE)
    right = np.frombuffer(second, ANCHOR_DTYPE)
    left_hashes = left["hash"].copy()
    right_hashes = right["hash"].copy()
    occurrence = np.arange(len(left)) - left_hashes.searchsorted(left_hashes)
    right_idx = right_hashes.searchsorted(left_hashes) + occurrence
    matched = (right_idx < len(right)) & (
        right_hashes.take(right_idx, mode="clip") == left_hashes
    )
    deltas = right["position"][right_idx[matched]] - left["position"][matched]
    if not len(deltas):
        return 0.0, None, 0
    shifts, counts = np.unique(deltas, return_counts=True)
    similarity = len(deltas) / (len(left) + len(right) - len(deltas))
    return similarity, int(shifts[counts.argmax()]), int(counts.max())
