from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import syncmers
from ledgerloom.plans.frames import create_literal_df
from tests.llm import corpora

SIZES = st.sampled_from([(3, 2), (8, 3), (syncmers.K, syncmers.S)])
TEXT = st.text("ab é🙂", min_size=40, max_size=150)


def find_closed_syncmers(text, k, s):
    """Return the closed syncmers by position, checking each k-mer independently of its context."""
    kmers = {start: text[start : start + k] for start in range(len(text) - k + 1)}
    smer_hashes = {
        start: syncmers.substring_hashes(kmer, s) for start, kmer in kmers.items()
    }
    return {
        start: kmers[start]
        for start, hashes in smer_hashes.items()
        if hashes.min() in hashes[[0, -1]]
    }


@settings(deadline=None)
@given(TEXT, SIZES)
def test_anchors_are_closed_syncmers_with_bounded_gaps(text, sizes):
    k, s = sizes
    records = np.frombuffer(
        syncmers._compute_fingerprint(text, k, s), syncmers.ANCHOR_DTYPE
    )
    positions = sorted(records["position"])
    assert positions == sorted(find_closed_syncmers(text, k, s))
    assert np.diff([-1, *positions, len(text) - k + 1]).max() <= k - s


@settings(deadline=None)
@given(TEXT, TEXT, SIZES)
def test_similarity_equals_jaccard_index_of_syncmers(first, second, sizes):
    left_counts, right_counts = (
        Counter(find_closed_syncmers(t, *sizes).values())
        for t in (first, second + first)
    )
    fingerprints = (
        syncmers._compute_fingerprint(text, *sizes) for text in (first, second + first)
    )
    expected = (left_counts & right_counts).total() / (
        left_counts | right_counts
    ).total()
    assert syncmers._match_anchors(*fingerprints)[0] == pytest.approx(expected)


def test_compare_fingerprints_returns_similarity_and_shift(spark):
    text = corpora.generate_text(1, 600)
    other_text = corpora.generate_text(2, 600)
    half = len(text) // 2
    edits = [text, "é" * 37 + text, text[:half] + other_text[:half], other_text]
    pairs_df = create_literal_df(
        spark, [(text, edit) for edit in edits], "text string, edit string"
    )
    pairs_df = syncmers.with_fingerprint(
        syncmers.with_fingerprint(pairs_df), "edit", "edited"
    )
    matches_df = pairs_df.select(syncmers.compare_fingerprints("fingerprint", "edited"))
    identical, shifted, half_overlap, unrelated = (
        row[0] for row in matches_df.collect()
    )
    assert (identical.likeness, identical.shift) == (1, 0)
    assert (shifted.shift, shifted.aligned) == (37, identical.aligned)
    assert half_overlap.likeness == pytest.approx(1 / 3, abs=0.05)
    assert unrelated == (0, None, 0)


def test_fingerprint_handles_edge_case_rows(spark):
    texts = [*corpora.EDGE_CASE_TEXTS, corpora.generate_text(0, 50_000)]
    docs_df = corpora.with_extra_columns(
        corpora.create_text_df(spark, [(None, t) for t in texts * 2]), "fingerprint"
    )
    fingerprinted_df = syncmers.with_fingerprint(docs_df)
    assert fingerprinted_df.columns == docs_df.columns
    rows = fingerprinted_df.withColumn(
        "anchors", syncmers.anchors("fingerprint")
    ).collect()
    fingerprints = [row.fingerprint for row in rows]
    assert fingerprints[: len(texts)] == fingerprints[len(texts) :]
    assert (
        fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == len(texts) - 1
    )
    assert (
        max(anchor.position for anchor in rows[-1].anchors)
        > len(texts[-1]) - 2 * syncmers.K
    )


def test_handles_null_fingerprints_and_empty_input(spark):
    df = create_literal_df(spark, [(None,)], "missing binary")
    result_df = df.select(
        syncmers.anchors("missing"), syncmers.compare_fingerprints("missing", "missing")
    )
    assert result_df.collect() == [([], None)]
    assert syncmers.with_fingerprint(corpora.create_text_df(spark, [])).collect() == []
