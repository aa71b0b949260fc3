"""Collinear chaining and alignment of matches between a *target* document and its *source*."""

import bisect
import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Gap penalty per word skipped in either document; each matched word scores 1.
GAP_COST = 0.04

# Maximum extension beyond a match, in words. Chains are split at gaps over twice this length.
MARGIN = 100

# Maximum consecutive edited words an alignment can skip, provided three matching words follow.
_MAX_EDIT_WORDS = 8
_RESYNC_WORDS = 3

# An alignment segment as word counts: (target length, source length, matching words).
_Segment = tuple[int, int, int]


class Match(NamedTuple):
    """An ungapped match: its start positions in both documents and its length in words."""

    target: int
    source: int
    length: int


class _PrefixMaximum:
    """A Fenwick tree of ``(score, item)`` pairs for O(log n) prefix-maximum queries."""

    _NOTHING = (-np.inf, None)

    def __init__(self, size: int):
        self._tree = [self._NOTHING] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        # Each node covers the earlier ones on the update path, so stop at the first unchanged node.
        while index < len(self._tree) and self._tree[index] < entry:
            self._tree[index] = entry
            index += index & -index

    def best(self, prefix_length: int) -> tuple[float, int | None]:
        maximum = self._NOTHING
        while prefix_length:
            if self._tree[prefix_length] > maximum:
                maximum = self._tree[prefix_length]
            prefix_length -= prefix_length & -prefix_length
        return maximum


def build_collinear_chains(
    matches: Sequence[Match], gap_cost: float = GAP_COST
) -> list[list[Match]]:
    """Group matches, sorted by target position, into collinear chains, highest score first.

    The gap penalty separates into one term for each adjacent match. A sweep over the target can
    therefore store completed matches in a Fenwick tree indexed by source end position, and find
    each match's best predecessor with a single query.
    """
    if len(matches) == 1:
        return [list(matches)]
    source_ends = sorted({match.source + match.length for match in matches})
    prefix_max = _PrefixMaximum(len(source_ends))
    active_heap = []
    scores, predecessors = [], []
    for index, (target, source, length) in enumerate(matches):
        while active_heap and active_heap[0][0] <= target:
            target_end, source_end, predecessor = heapq.heappop(active_heap)
            adjusted_score = scores[predecessor] + gap_cost * (target_end + source_end)
            prefix_max.offer(
                bisect.bisect_left(source_ends, source_end),
                (adjusted_score, predecessor),
            )
        adjusted_score, predecessor = prefix_max.best(
            bisect.bisect_right(source_ends, source)
        )
        gain = adjusted_score - gap_cost * (target + source)
        scores.append(length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else None)
        heapq.heappush(active_heap, (target + length, source + length, index))

    chains, unassigned = [], set(range(len(matches)))
    for index in sorted(unassigned, key=lambda index: -scores[index]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def split_at_long_gaps(chain: Sequence[Match]) -> Iterator[list[Match]]:
    """Split a chain at gaps that are too long to align."""
    subchain = [chain[0]]
    for match, next_match in itertools.pairwise(chain):
        gap = (
            max(next_match.target - match.target, next_match.source - match.source)
            - match.length
        )
        if gap > 2 * MARGIN:
            yield subchain
            subchain = []
        subchain.append(next_match)
    yield subchain


def extend_matches(chain: Sequence[Match], num_words: int) -> Iterator[Match]:
    """Extend each match in a chain by up to ``num_words``, without overlapping the next."""
    for match, next_match in itertools.pairwise(chain):
        max_length = min(
            next_match.target - match.target, next_match.source - match.source
        )
        yield match._replace(length=min(match.length + num_words, max_length))
    yield chain[-1]._replace(length=chain[-1].length + num_words)


def align_chain(
    target: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Match],
    min_identity: float,
    min_words: int,
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, end, identity)`` for each target passage aligned along a chain.

    Gaps between matches are aligned by longest common subsequence. A low-identity gap ends the
    passage and is excluded from it. Both ends of a passage are extended as far as the documents
    match. Identity is the number of matching words divided by the length of the longer side.
    If a passage is below ``min_words`` or ``min_identity``, its ends are refined word by word.
    """
    first_match, num_matched = chain[0], 0
    for match, next_match in itertools.zip_longest(chain, chain[1:]):
        target_end = match.target + match.length
        source_end = match.source + match.length
        is_equal = (
            target[match.target : target_end] == source[match.source : source_end]
        )
        num_matched += int(np.count_nonzero(is_equal))
        if next_match:
            gaps = (
                target[target_end : next_match.target],
                source[source_end : next_match.source],
            )
            gap_lcs = lcs_length(*(gap.tolist() for gap in gaps))
            if gap_lcs + _MAX_EDIT_WORDS >= min_identity * max(map(len, gaps)):
                num_matched += gap_lcs
                continue
        left_context = (
            target[: first_match.target][::-1],
            source[: first_match.source][::-1],
        )
        right_context = target[target_end:], source[source_end:]
        core = (
            target_end - first_match.target,
            source_end - first_match.source,
            num_matched,
        )
        left = _extend_alignment(*left_context)
        right = _extend_alignment(*right_context)
        length, identity = _length_and_identity(left, core, right)
        if length < min_words or identity < min_identity:
            left, right = _select_best_extensions(
                left_context, core, right_context, min_identity, min_words
            ) or (left, right)
        yield first_match.target - left[0], target_end + right[0], _length_and_identity(
            left, core, right
        )[1]
        first_match, num_matched = next_match, 0


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, using bit-parallel LCS (Hyyrö, 2004)."""
    masks = dict.fromkeys(set(first).intersection(second), 0)
    first, second = ([*filter(masks.__contains__, words)] for words in (first, second))
    for index, word in enumerate(first):
        masks[word] |= 1 << index
    row = full_mask = (1 << len(first)) - 1
    for word in second:
        matched = row & masks[word]
        row = ((row + matched) | (row - matched)) & full_mask
    return len(first) - row.bit_count()


def _length_and_identity(*segments: _Segment) -> tuple[int, float]:
    """Return the target length and identity of the concatenated segments."""
    target_len, source_len, num_matched = map(sum, zip(*segments, strict=True))
    return target_len, num_matched / max(target_len, source_len)


def _select_best_extensions(
    left_context: Sequence[np.ndarray],
    core: _Segment,
    right_context: Sequence[np.ndarray],
    min_identity: float,
    min_words: int,
) -> tuple[_Segment, _Segment] | None:
    """Return the best left and right extensions that bring the core to both thresholds, or None."""
    # Exit early: most cores are a common line in unrelated text, with too few matches nearby.
    if (missing_words := min_words - core[0]) > 0:
        window_size = missing_words + _MAX_EDIT_WORDS
        windows = (
            [words[:window_size].tolist() for words in side]
            for side in (left_context, right_context)
        )
        if (
            core[2] + sum(lcs_length(*side) for side in windows)
            < min_identity * min_words
        ):
            return None
    left = _candidate_extensions(*left_context)
    right = _candidate_extensions(*right_context)
    left = left[_can_reach_identity(left + core, right, min_identity, min_words)]
    right = right[_can_reach_identity(right + core, left, min_identity, min_words)]
    target_len, source_len, num_matched = np.moveaxis(
        left[:, None] + right + core, 2, 0
    )
    max_len = np.maximum(target_len, source_len)
    is_valid = (target_len >= min_words) & (num_matched / max_len >= min_identity)
    if not is_valid.any():
        return None
    row, column = np.unravel_index(
        np.where(is_valid, 2 * num_matched - max_len, -np.inf).argmax(), is_valid.shape
    )
    return tuple(left[row].tolist()), tuple(right[column].tolist())


def _can_reach_identity(
    segments: np.ndarray, extensions: np.ndarray, min_identity: float, min_words: int
) -> np.ndarray:
    """Return a mask of segments that might meet ``min_identity`` when extended to ``min_words``."""
    surplus_weights = np.array([[-min_identity, 0], [0, -min_identity], [1, 1]])
    max_surplus = np.full((MARGIN + 2, 2), -np.inf)
    np.maximum.at(max_surplus, extensions[:, 0], extensions @ surplus_weights)
    max_surplus = np.maximum.accumulate(max_surplus[::-1])[::-1]
    missing_words = np.clip(min_words - segments[:, 0], 0, MARGIN + 1)
    return (segments @ surplus_weights + max_surplus[missing_words] >= -1e-9).all(
        axis=1
    )


def _candidate_extensions(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return the empty segment and the prefix alignments that end on a matching word.

    Among segments that differ only in source length, only the shortest is needed.
    """
    target = target[:MARGIN]
    source = source[:MARGIN].copy()
    target_pos, source_pos = np.divmod(
        np.flatnonzero(target[:, None] == source), len(source)
    )
    # Words that occur in only one sequence cannot contribute to the LCS.
    target_shared = np.bincount(target_pos).nonzero()[0]
    source_shared = np.bincount(source_pos).nonzero()[0]
    masks: dict[int, int] = defaultdict(int)
    for index, word in enumerate(target[target_shared].tolist()):
        masks[word] |= 1 << index
    row = full_mask = (1 << len(target_shared)) - 1
    rows, row_bytes = [], len(target_shared) // 8 + 1
    for word in source[source_shared].tolist():
        rows.append((row << 1).to_bytes(row_bytes, "little"))
        matched = row & masks[word]
        row = ((row + matched) | (row - matched)) & full_mask
    bits = np.unpackbits(np.frombuffer(b"".join(rows), np.uint8), bitorder="little")
    num_unmatched = bits.reshape(-1, 8 * row_bytes).cumsum(axis=1, dtype=np.int16)
    columns = target_shared.searchsorted(target_pos)
    num_matched = (
        columns + 1 - num_unmatched[source_shared.searchsorted(source_pos), columns]
    )
    keep_mask = np.ones(len(target_pos), bool)
    keep_mask[1:] = (target_pos[1:] != target_pos[:-1]) | (
        num_matched[1:] != num_matched[:-1]
    )
    extensions = np.stack([target_pos + 1, source_pos + 1, num_matched], axis=1)[
        keep_mask
    ]
    return np.vstack(
        [(0, 0, 0), extensions[source_pos[keep_mask].argsort(kind="stable")]]
    )


def _extend_alignment(target: np.ndarray, source: np.ndarray) -> _Segment:
    """Greedily align the prefixes of both sequences, allowing short edits; return the segment."""
    target_words = target[:MARGIN].tolist()
    source_words = source[:MARGIN].tolist()
    i = j = num_matched = 0
    while True:
        while (
            i < len(target_words)
            and j < len(source_words)
            and target_words[i] == source_words[j]
        ):
            i, j, num_matched = i + 1, j + 1, num_matched + 1
        target_ngrams, source_ngrams = _find_resync_points(
            target_words, i
        ), _find_resync_points(source_words, j)
        skips = [
            (target_ngrams[ngram], source_ngrams[ngram])
            for ngram in target_ngrams.keys() & source_ngrams.keys()
        ]
        if not skips:
            return i, j, num_matched
        target_skip, source_skip = min(sorted(skips), key=max)
        i, j = i + target_skip, j + source_skip


def _find_resync_points(words: list[int], start: int) -> dict[tuple[int, ...], int]:
    """Map each n-gram where alignment could resume to its smallest offset from ``start``."""
    lookahead = words[start : start + _MAX_EDIT_WORDS + _RESYNC_WORDS]
    ngrams = zip(*[lookahead[offset:] for offset in range(_RESYNC_WORDS)], strict=False)
    return {ngram: skip for skip, ngram in reversed([*enumerate(ngrams)])}
