import itertools
import random
import re

import pytest
import xxhash

from ledgerloom.llm import queries, simhash
from ledgerloom.llm.components import smallest_reachable
from ledgerloom.plans.frames import create_literal_df
from ledgerloom.plans.scratch import materialize
from tests.llm import corpora


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(bits) or "0", 2)


def cluster_fingerprints(fingerprints, radius):
    pairs = itertools.combinations(fingerprints.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= radius]
    return corpora.find_connected_components(fingerprints, edges)


def test_sample_groups_match_brute_force(spark, sample_dir):
    docs = corpora.read_sample_rows(sample_dir, "documents")
    fingerprints = {doc["doc_id"]: fingerprint(doc["text"]) for doc in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in cluster_fingerprints(fingerprints, 2).items()
    ]
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(("size", "radius"), [(1, 2), (10**6, 2), (10**8, 3)])
def test_tiled_search_matches_brute_force_for_any_segmentation(spark, size, radius):
    rng = random.Random(size)
    values = {0, 1, 2**63, 2**64 - 1, 2**63 - 1}
    for value in [rng.getrandbits(64) for _ in range(30)]:
        for _ in range(12):
            values.add(
                value := value ^ sum(1 << n for n in rng.sample(range(64), radius))
            )
            value ^= (rng.random() < 0.3) << rng.randrange(64)
    fingerprints = dict(enumerate(values))
    rows = [(node, value - (value >> 63 << 64)) for node, value in fingerprints.items()]
    fingerprints_df = create_literal_df(spark, rows, "node long, fingerprint long")
    segments = simhash._choose_segments(size, radius, simhash.TILE_ROWS)
    assert (len(segments) > 1) == (size > 1)
    tiles = materialize(simhash._build_tiles(fingerprints_df, segments, tile_rows=3))
    actual = dict(
        smallest_reachable(simhash._find_links(tiles, len(segments), radius)).collect()
    )
    assert {
        node: actual.get(node, node) for node in fingerprints
    } == cluster_fingerprints(fingerprints, radius)


def test_edge_case_rows_and_large_duplicate_group(large_scale):
    words = corpora.generate_words(1, 50_000)
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        " ".join(words),
        "\n".join(words[1:]).upper(),
        *["a b c d"] * 500,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = corpora.with_extra_columns(
        corpora.create_text_df(large_scale, rows), "fingerprint", "_original"
    )
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    expected = cluster_fingerprints(fingerprints, 2)
    actual = simhash.find_near_duplicate_groups(docs).collect()
    assert sorted((row[0], row[1] % 2**64, row[2]) for row in actual) == [
        (doc_id, fingerprints[doc_id], expected[doc_id]) for doc_id in fingerprints
    ]
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(
        set(expected.values())
    )


def test_empty_input(spark):
    assert (
        simhash.find_near_duplicate_groups(corpora.create_text_df(spark, [])).collect()
        == []
    )
