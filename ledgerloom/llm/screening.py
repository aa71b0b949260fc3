"""Pre-alignment filters that prune sources whose seed cannot extend to a matching passage.

Each filter uses an upper bound on the similarity of two texts, so there are no false negatives.

*Flanks* are the hashed words before and after a seed, ordered outward from it and zero-padded past
the ends of the text. They have the shape ``(sites, 2, words)``. A target flank's length is the
minimum passage length minus the seed length. Source flanks are longer, to allow for insertions.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import lengths_to_offsets

# Batch sizes, in (target, source) pairs, for the word overlap and longest common subsequence (LCS)
# filters. The LCS filter takes a target's sources in stages, since the first one often suffices.
_WORD_TESTS = 65_536
_ORDER_TESTS = 256
_FIRST_PORTIONS = (4, 32)

# Match scores are stored as int16, within a range around a bias that represents a score of zero.
# A stored zero is far below that range, so it is a sentinel for words where no passage can end.
_SURPLUS_RANGE, _LEVEL = 8_000, 16_000


def find_candidate_sources(
    targets: np.ndarray,
    sources: np.ndarray,
    source_limits: np.ndarray,
    seed_words: int,
    min_identity: float,
    group_sizes: tuple[np.ndarray, np.ndarray] | None = None,
) -> Iterator[tuple[int, Iterator[int]]]:
    """Yield targets in order, each with the candidates among its first ``source_limits`` sources.

    A target is filtered by word overlap with the union of its sources, then by overlap with each
    source, and finally by word order. To batch many small jobs into one call, pass the target and
    source counts of each as ``group_sizes``; targets are then compared only within their group.
    """

    def check_word_order(target_ids: np.ndarray, source_ids: np.ndarray) -> np.ndarray:
        passes = np.zeros(len(target_ids), bool)
        for batch in (
            slice(i, i + _ORDER_TESTS) for i in range(0, len(target_ids), _ORDER_TESTS)
        ):
            flanks = targets[target_ids[batch]], sources[source_ids[batch]]
            passes[batch] = _passes_lcs_filter(*flanks, seed_words, min_identity)
        return passes

    def iter_candidates(
        target_id: int, passed: np.ndarray, untested: np.ndarray
    ) -> Iterator[int]:
        yield from passed
        start = 0
        while len(batch := untested[start : 2 * start + _FIRST_PORTIONS[-1]]):
            yield from batch[check_word_order(np.full(len(batch), target_id), batch)]
            start += len(batch)

    sizes = group_sizes or ([len(targets)], [len(sources)])
    for target_ids, source_ids in _filter_by_word_overlap(
        targets, sources, source_limits, seed_words, min_identity, sizes
    ):
        ranks = np.arange(len(target_ids)) - target_ids.searchsorted(target_ids)
        passed, untested = np.zeros(len(target_ids), bool), np.ones(
            len(target_ids), bool
        )
        for rank_limit in _FIRST_PORTIONS:
            pending = np.flatnonzero(untested & (ranks < rank_limit))
            pending = pending[~np.isin(target_ids[pending], target_ids[passed])]
            passed[pending], untested[pending] = (
                check_word_order(target_ids[pending], source_ids[pending]),
                False,
            )
        for start, end in itertools.pairwise(
            [*np.flatnonzero(ranks == 0), len(target_ids)]
        ):
            subsets = (
                source_ids[start:end][mask[start:end]] for mask in (passed, untested)
            )
            yield target_ids[start], iter_candidates(target_ids[start], *subsets)


def _filter_by_word_overlap(
    targets: np.ndarray,
    sources: np.ndarray,
    source_limits: np.ndarray,
    seed_words: int,
    min_identity: float,
    group_sizes: tuple[np.ndarray, np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield sorted (target, source) pairs with enough word overlap, in batches of bounded size."""
    target_groups, source_groups = (
        np.arange(len(sizes)).repeat(sizes) for sizes in group_sizes
    )
    group_offsets = lengths_to_offsets(group_sizes[1])
    criteria = (seed_words, min_identity, targets.shape[2])
    word_ids, first_word_ids, shared_ids, source_ids = _index_common_words(
        targets, target_groups, sources, source_groups
    )
    source_ids = (np.arange(len(sources)) - group_offsets[source_groups])[source_ids]
    first_source = np.full(word_ids.max() + 1, len(sources))
    np.minimum.at(first_source, shared_ids, source_ids)
    in_any_source = (
        first_source.take(ids) < source_limits for ids in (word_ids, first_word_ids)
    )
    candidates = np.flatnonzero(
        _has_enough_matches(*in_any_source, *criteria) & (source_limits > 0)
    )
    in_candidates = np.zeros(len(first_source), bool)
    in_candidates[word_ids[:, :, candidates]] = True
    hits, pairs = np.flatnonzero(in_candidates.take(shared_ids)), []
    shared_ids = shared_ids[hits]
    source_ids = source_ids[hits]
    while len(candidates):
        pair_counts = np.maximum.accumulate(source_limits[candidates]) * np.arange(
            len(candidates)
        )
        batch, candidates = np.split(
            candidates, [pair_counts.searchsorted(_WORD_TESTS)]
        )
        # Build a word-by-source incidence matrix for this batch of targets.
        in_batch, word_to_row = np.zeros(len(first_source), bool), np.zeros(
            len(first_source), np.int32
        )
        in_batch[word_ids[:, :, batch]] = True
        incidence = np.zeros(
            (np.count_nonzero(in_batch), source_limits[batch].max()), bool
        )
        word_to_row[in_batch] = np.arange(len(incidence))
        hits = np.flatnonzero(
            in_batch.take(shared_ids) & (source_ids < incidence.shape[1])
        )
        incidence[word_to_row[shared_ids[hits]], source_ids[hits]] = True
        in_each_source = (
            incidence.take(word_to_row[ids[:, :, batch]], axis=0)
            for ids in (word_ids, first_word_ids)
        )
        is_eligible = np.arange(incidence.shape[1]) < source_limits[batch, None]
        target_idx, source_idx = np.nonzero(
            _has_enough_matches(*in_each_source, *criteria) & is_eligible
        )
        pairs.append(
            np.stack(
                [
                    batch[target_idx],
                    source_idx + group_offsets[target_groups[batch]][target_idx],
                ]
            )
        )
        if not len(candidates) or sum(chunk.shape[1] for chunk in pairs) >= _WORD_TESTS:
            yield np.hstack(pairs)
            pairs = []


def _index_common_words(
    targets: np.ndarray,
    target_groups: np.ndarray,
    sources: np.ndarray,
    source_groups: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode target words, keyed by word, group, flank side and occurrence number.

    Returns the word ids and the ids of each word's first occurrence, both with the shape
    ``(words, 2, targets)``, followed by the ids also found in sources and those sources' indices.
    """

    def build_keys(flanks: np.ndarray, groups: np.ndarray) -> np.ndarray:
        key_offsets = (2 * groups[:, None] + np.arange(2)) * sources.shape[2]
        return flanks.astype(np.int64) << 32 | key_offsets[:, :, None]

    prior_counts, first_indices = _count_prior_occurrences(targets)
    encoded = pa.array(
        (build_keys(targets, target_groups) + prior_counts).ravel()
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    sorted_sources = np.sort(sources, axis=2)
    source_keys = (
        build_keys(sorted_sources, source_groups) + _rank_within_runs(sorted_sources)
    ).ravel()
    source_word_ids = (
        pc.index_in(source_keys, value_set=encoded.dictionary).fill_null(-1).to_numpy()
    )
    hits = np.flatnonzero((source_word_ids >= 0) & (sorted_sources.ravel() > 0))
    target_word_ids = (
        ids.T.copy()
        for ids in (word_ids.reshape(targets.shape), word_ids[first_indices])
    )
    return *target_word_ids, source_word_ids[hits], hits // sources[0].size


def _rank_within_runs(sorted_flanks: np.ndarray) -> np.ndarray:
    """Return each word's zero-based rank within its run of equal words in a sorted flank."""
    is_repeat = np.zeros(sorted_flanks.shape, bool)
    is_repeat[:, :, 1:] = sorted_flanks[:, :, 1:] == sorted_flanks[:, :, :-1]
    positions = np.flatnonzero(is_repeat)
    ranks = np.zeros(sorted_flanks.size, np.int32)
    ranks[positions] = (
        positions
        + 1
        - np.maximum.accumulate(positions * ~is_repeat.ravel()[positions - 1])
    )
    return ranks.reshape(sorted_flanks.shape)


def _count_prior_occurrences(flanks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's count of prior occurrences in its flank and the first one's flat index."""
    indices = np.arange(flanks.size)
    sorted_keys = np.sort(
        flanks.astype(np.int64) << 32 | indices.reshape(flanks.shape), axis=2
    )
    positions = sorted_keys.ravel() & 0xFFFFFFFF
    ranks = _rank_within_runs(sorted_keys >> 32).ravel()
    prior_counts = np.empty_like(ranks)
    first_indices = np.empty_like(positions)
    prior_counts[positions], first_indices[positions] = (
        ranks,
        positions[indices - ranks],
    )
    return prior_counts.reshape(flanks.shape), first_indices.reshape(flanks.shape)


def _compute_score_weights(min_identity: float, num_words: int) -> tuple[int, int]:
    """Return the integer match reward and per-word penalty, rounded to avoid false negatives.

    Both are even, and about as large as the score range allows over ``num_words`` words.
    """
    reward = _SURPLUS_RANGE // num_words // 20 * 20
    return reward, int(min(max(min_identity, 0), 1) * reward / 2) * 2


def _has_enough_matches(
    matched: np.ndarray,
    is_valid_end: np.ndarray | bool,
    seed_words: int,
    min_identity: float,
    min_length: int,
) -> np.ndarray:
    """Check whether the ``matched`` words can form a passage whose ends satisfy ``is_valid_end``.

    Both masks have the shape ``(words, 2, ...)``, and the result has their remaining axes.
    """
    reward, penalty = _compute_score_weights(min_identity, len(matched) + seed_words)
    scores = np.empty((len(matched) + 1, *matched.shape[1:]), np.int16)
    scores[0], scores[1:] = _LEVEL, matched
    scores[1:] *= reward
    scores[1:] -= penalty
    for previous, current in itertools.pairwise(scores):
        current += previous
    scores[1:] *= is_valid_end
    return _flanks_reach_identity(scores, min_length, seed_words * (reward - penalty))


def _flanks_reach_identity(
    scores: np.ndarray, min_length: int, seed_score: int
) -> np.ndarray:
    """Check if flank prefixes totalling at least ``min_length`` words meet the identity threshold.

    ``scores`` has the shape ``(words + 1, 2, ...)``, excludes the seed, and is modified in place.
    """
    left_scores = scores[:, 0]
    right_scores = scores[:, 1]
    for longer, shorter in itertools.pairwise(right_scores[::-1]):
        np.maximum(longer, shorter, out=shorter)
    best_right = right_scores[np.maximum(min_length - np.arange(len(left_scores)), 0)]
    return (left_scores >= 2 * _LEVEL - seed_score - best_right).any(axis=0)


def _passes_lcs_filter(
    targets: np.ndarray, sources: np.ndarray, seed_words: int, min_identity: float
) -> np.ndarray:
    """Check if common subsequences ending on a match meet the threshold for each text's length.

    Each target is compared with the source at the same index.
    """
    target_len = targets.shape[2]
    source_len = sources.shape[2]
    source_words = sources.T.copy()
    reward, penalty = _compute_score_weights(min_identity, source_len + seed_words)
    matches = np.zeros((target_len + 1, source_len + 1, 2, len(targets)), np.uint8)
    np.equal(targets.T.copy()[:, None], source_words, out=matches[1:, 1:].view(bool))
    # Apply the length penalty in three ways: to the target, half to each text, and to the source.
    scores = np.full((target_len + 1, 2, 3, len(targets)), _LEVEL, np.int16)
    end_scores = _compute_lcs_table(matches).astype(np.int16) * reward + _LEVEL
    end_scores *= matches
    target_pos, source_pos = (
        np.arange(size + 1, dtype=np.int16)[:, None, None]
        for size in (target_len, source_len)
    )
    for variant, target_penalty in enumerate((penalty, penalty // 2, 0)):
        scores[1:, :, variant] = np.maximum(
            end_scores.max(axis=1) - target_pos * target_penalty, 0
        )[1:]
        end_scores -= source_pos * (penalty // 2)
    passes = _flanks_reach_identity(
        scores, target_len, seed_words * (reward - penalty)
    ).all(axis=0)
    # Check overlap in reverse too: enough of the source's words must occur in the target.
    target_counts = matches[:, 1:].sum(axis=0, dtype=np.min_scalar_type(target_len)) * (
        source_words > 0
    )
    in_target = (
        _count_prior_occurrences(sources[passes])[0].T < target_counts[:, :, passes]
    )
    passes[np.flatnonzero(passes)] = _has_enough_matches(
        in_target, True, seed_words, min_identity, target_len
    )
    return passes


def _compute_lcs_table(matches: np.ndarray) -> np.ndarray:
    """Compute the LCS length for every pair of prefixes of two flanks, given their match matrix.

    Row 0 and column 0 represent empty prefixes. The table is filled one antidiagonal at a time.
    """
    target_len = matches.shape[0] - 1
    source_len = matches.shape[1] - 1
    lcs = np.zeros(
        ((target_len + 1) * (source_len + 1), matches[0, 0].size),
        np.min_scalar_type(target_len),
    )
    current = lcs[source_len + 2 :]
    left = lcs[source_len + 1 :]
    above = lcs[1:]
    flat_matches = matches.reshape(lcs.shape)[source_len + 2 :]
    for diagonal in range(target_len + source_len - 1):
        first_row = max(diagonal - source_len + 1, 0)
        last_row = min(diagonal, target_len - 1)
        cells = slice(
            diagonal + first_row * source_len,
            diagonal + last_row * source_len + 1,
            source_len,
        )
        best_skip = np.maximum(left[cells], above[cells])
        np.maximum(best_skip, lcs[cells] + flat_matches[cells], out=current[cells])
    return lcs.reshape(matches.shape)
