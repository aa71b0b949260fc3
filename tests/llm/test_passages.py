import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import chaining, packets, passages, queries, screening
from ledgerloom.llm.chaining import Match
from tests.llm import corpora
from tests.llm.corpora import generate_words

POSITIONS = st.integers(0, 300)


def chain_score(chain):
    gaps = [
        (
            curr.target - prev.target - prev.length,
            curr.source - prev.source - prev.length,
        )
        for prev, curr in zip(chain, chain[1:], strict=False)
    ]
    if any(min(gap) < 0 for gap in gaps):
        return -np.inf
    return sum(match.length for match in chain) - chaining.GAP_COST * sum(
        map(sum, gaps)
    )


@settings(deadline=None)
@given(
    st.sets(
        st.builds(Match, POSITIONS, POSITIONS, st.integers(1, 30)),
        min_size=1,
        max_size=8,
    )
)
def test_first_chain_has_highest_score_of_all_subsets(matches):
    matches = sorted(matches)
    chains = chaining.build_collinear_chains(matches)
    subsets = (
        [match for n, match in enumerate(matches) if mask >> n & 1]
        for mask in range(2 ** len(matches))
    )
    assert chain_score(chains[0]) == pytest.approx(max(map(chain_score, subsets)))
    assert (
        sorted(sum(chains, [])) == matches and min(map(chain_score, chains)) > -np.inf
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 4)))
def test_lcs_length_matches_full_dp_table(first, second):
    table = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, j in np.ndindex(len(first), len(second)):
        diagonal = table[i, j] + (first[i] == second[j])
        table[i + 1, j + 1] = max(diagonal, table[i, j + 1], table[i + 1, j])
    assert chaining.lcs_length(first, second) == table[-1, -1]


@pytest.mark.parametrize("vocabulary", [3, 1_000])
def test_screening_has_no_false_negatives(vocabulary):
    rng = np.random.default_rng(0)
    seed = np.arange(2_000, 2_005)
    base_flanks = rng.integers(1, vocabulary + 1, (2, 57))
    target = base_flanks[:, :45]
    sources = np.zeros((150, 2, 57), int)
    for index, side in np.ndindex(150, 2):
        rate = index / 600
        flank = base_flanks[side].repeat(
            rng.choice(3, 57, p=[rate, 1 - 2 * rate, rate])
        )[:57]
        sources[index, side, : len(flank)] = np.where(
            rng.random(len(flank)) < rate, 9, flank
        )

    def aligns_with_target(flanks):
        left, right = (flank[flank > 0] for flank in flanks)
        texts = np.r_[target[0, ::-1], seed, target[1]], np.r_[left[::-1], seed, right]
        [(start, end, identity)] = chaining.align_chain(
            *texts, [Match(45, len(left), 5)], 0.8, 50
        )
        return end - start >= 50 and identity >= 0.8

    expected = {
        index for index, flanks in enumerate(sources) if aligns_with_target(flanks)
    }
    [(_, candidates)] = screening.find_candidate_sources(
        target[None], sources, np.array([150]), 5, 0.8
    )
    assert (
        expected <= (candidates := set(candidates))
        and 20 < len(expected)
        and len(candidates) < 130
    )


def test_batched_screening_only_matches_sources_within_each_group():
    # Synthetic data: all flanks are edited copies of one pair, and some are truncated.
    rng = np.random.default_rng(1)
    sizes = (np.array([3, 1, 20, 2]), np.array([5, 1, 90, 40]))
    flanks = np.tile(rng.integers(1, 30, (2, 57)), (162, 1, 1))
    flanks[rng.random(flanks.shape) < rng.random((162, 1, 1)) / 3] = 99
    flanks[::7, 0, 10:] = 0
    targets = flanks[:26, :, :45]
    sources = flanks[26:]
    earlier_counts = rng.integers(0, sizes[1].repeat(sizes[0]) + 1)
    expected = []
    for target, offset in enumerate((sizes[1].cumsum() - sizes[1]).repeat(sizes[0])):
        for source in range(offset, offset + earlier_counts[target]):
            pair = targets[[target]], sources[[source]], np.array([1])
            pairwise = screening.find_candidate_sources(*pair, 5, 0.8)
            expected += [
                (target, source) for _, candidates in pairwise for _ in candidates
            ]
    batched = screening.find_candidate_sources(
        targets, sources, earlier_counts, 5, 0.8, sizes
    )
    assert [
        (target, source) for target, candidates in batched for source in candidates
    ] == expected
    assert 100 < len(expected) < earlier_counts.sum()


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from("aab"), max_size=70), min_size=1, max_size=4))
def test_seed_minimizers_are_computed_per_document(texts):
    rules = passages.PassageRules()
    encoded_texts = [" ".join(text).encode() for text in texts]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": encoded_texts})
    seed_packets = [
        row["packet"]
        for output in passages._emit_seed_packets(rules, 1, [batch])
        for row in output.to_pylist()
    ]
    seeds = (
        packets._unpack_packets(seed_packets, 4)
        if seed_packets
        else np.zeros((4, 0), int)
    )
    for doc_id, text in enumerate(texts):
        hashes, _, positions, flags = seeds[:, seeds[1] == doc_id]
        assert positions.tolist() == list(range(len(text) - 4))
        minimizers = sorted(
            {n + hashes[n : n + 14].argmin() for n in range(len(hashes) - 13)}
        )
        redundant = {
            pos
            for prev_pos, pos, next_pos in zip(
                minimizers, minimizers[1:], minimizers[2:], strict=False
            )
            if hashes[prev_pos] == hashes[pos] == hashes[next_pos]
            and prev_pos // 14 == pos // 14
        }
        assert set(np.flatnonzero(flags)) == set(minimizers) - redundant


INTEGERS = st.integers(0, 2) | st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.tuples(INTEGERS, INTEGERS, INTEGERS), min_size=1))
def test_int64_tables_sort_and_round_trip_through_packing(rows):
    table = np.array(rows, np.int64).T.copy()
    assert packets.argsort_columns(*table).tolist() == np.lexsort(table[::-1]).tolist()
    batches = (
        batch
        for part in np.array_split(table, 2, axis=1)
        for batch in packets.pack_by_bucket(part, 3)
    )
    unpacked = packets._unpack_packets(
        [row["packet"] for batch in batches for row in batch.to_pylist()], 3
    )
    assert sorted(zip(*unpacked.tolist(), strict=True)) == sorted(rows)


def test_document_without_overlap_is_hashed_once(spark, monkeypatch):
    text_row_count = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def count_text_rows(batch):
        text_row_count.add(len(batch) * ("text" in batch.schema.names))
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(count_text_rows, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    assert (
        collect_spans(
            spark, {doc_id: generate_words(doc_id, 200) for doc_id in range(20)}
        )
        == []
    )
    assert text_row_count.value == 20


def perturb_passage(passage, seed):
    """Return a copy of the passage with one substitution, insertion or deletion every 20 words."""
    rng, result = random.Random(seed), list(passage)
    for pos in range(len(passage) - 10, 9, -20):
        result[pos : pos + 1] = rng.choice([[], ["new"], ["new", result[pos]]])
    return result


@pytest.fixture(scope="module")
def planted(spark):
    """Return documents with known repeats, as word lists, and the spans detected in each."""
    short = generate_words(1, 50)
    long = generate_words(2, 300)
    other = generate_words(3, 80)
    fragmented = generate_words(4, 60)
    docs = {
        1: generate_words(11, 30) + short + generate_words(12, 200) + long + other,
        2: generate_words(13, 70) + short + generate_words(14, 9),
        3: generate_words(15, 70) + short[:49] + generate_words(16, 70),
        4: generate_words(17, 40) + perturb_passage(long, 0) + generate_words(18, 40),
        5: other + generate_words(19, 25) + long,
        6: long[:100] + generate_words(20, 90) + long[190:],
        7: generate_words(21, 60) * 3,
        8: short + generate_words(22, 30) + short,
        **{
            100
            + n: generate_words(n + 30, 20)
            + fragmented[n : n + 25]
            + generate_words(n + 70, 20)
            for n in range(36)
        },
        200: generate_words(23, 5) + fragmented,
        201: fragmented + generate_words(24, 5),
        **{
            1_000 + n: generate_words(1_000 + n, 3) + ["hot"] + other
            for n in range(400)
        },
    }
    df = corpora.create_text_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in docs.items()]
    )
    spans_by_doc = {doc_id: [] for doc_id in docs}
    for row in sorted(passages.find_repeated_passages(df).collect()):
        spans_by_doc[row.doc_id].append((row.start, row.end, row.source_id))
    return docs, spans_by_doc


def test_detects_exact_repeats_of_at_least_50_words_except_first_occurrence(planted):
    _, spans_by_doc = planted
    assert (spans_by_doc[1], spans_by_doc[2], spans_by_doc[3]) == (
        [],
        [(70, 120, 1)],
        [],
    )
    assert spans_by_doc[8] == [(0, 50, 1), (80, 130, 1)]


def test_detects_full_span_of_edited_passage(planted):
    docs, spans_by_doc = planted
    assert spans_by_doc[4] == [(40, len(docs[4]) - 40, 1)]


def test_preserves_original_text_between_passages_in_any_order(planted):
    _, spans_by_doc = planted
    assert spans_by_doc[5] == [(0, 80, 1), (105, 405, 1)]
    assert spans_by_doc[6] == [(0, 100, 1), (190, 300, 1)]
    assert spans_by_doc[7] == []


def test_detects_passage_when_earlier_documents_contain_all_its_seeds(planted):
    _, spans_by_doc = planted
    assert (spans_by_doc[200], spans_by_doc[201]) == ([], [(0, 60, 200)])
    assert not any(spans_by_doc[100 + n] for n in range(36))


def test_detects_passage_shared_by_most_documents(planted):
    _, spans_by_doc = planted
    spans = [span for n in range(400) for span in spans_by_doc[1_000 + n]]
    assert len(spans) == 400 and all(
        start <= 4 and rest == [84, 1] for start, *rest in spans
    )


def collect_spans(spark, docs):
    df = corpora.create_text_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in docs.items()]
    )
    spans = passages.find_repeated_passages(df).collect()
    return sorted((row.doc_id, row.start, row.end, row.source_id) for row in spans)


def test_detects_short_passages_down_to_minimum_identity(spark):
    # The passages and their edits are synthetic.
    rng, docs, expected = random.Random(0), {}, []
    for size in (50, 60, 100):
        periodic_positions = [
            range(step - 1, size - 1, step) for step in (6, 7, 10) for _ in range(10)
        ]
        edit_counts = [size // 10, size // 5] * 10
        for positions in periodic_positions + [
            rng.sample(range(1, size - 1), count) for count in edit_counts
        ]:
            doc_id = len(docs)
            passage = generate_words(doc_id, size)
            edited = [
                "new" if n in positions else word for n, word in enumerate(passage)
            ]
            docs[doc_id] = [*(f"a{doc_id}-{n}" for n in range(30)), *passage, "end"]
            docs[doc_id + 1] = [
                *(f"b{doc_id}-{n}" for n in range(20)),
                *edited,
                "finale",
            ]
            expected.append((doc_id + 1, 20, 20 + size, doc_id))
    actual = collect_spans(spark, docs)
    assert [(doc_id, source_id) for doc_id, _, _, source_id in actual] == [
        (row[0], row[3]) for row in expected
    ]
    for (_, start, end, _), (_, true_start, true_end, _) in zip(
        actual, expected, strict=True
    ):
        assert (
            true_start <= start
            and end <= true_end
            and end - start >= max(50, 0.8 * (true_end - true_start))
        )


def test_matches_edited_copy_to_source_among_partial_matches(spark):
    # Synthetic data: documents with fragments precede the source, and in two cases also follow it.
    docs, expected = {}, []
    for base, offsets, edit in (
        (0, [0], ["new"]),
        (500, [0, 200], ["new"]),
        (1_000, [0, 200], []),
    ):
        passage = generate_words(base + 499, 60)
        for doc_id, n in (
            (base + offset + n, n) for offset in offsets for n in range(36)
        ):
            docs[doc_id] = (
                generate_words(doc_id, 20)
                + passage[n : n + 25]
                + generate_words(doc_id + 50, 20)
            )
        docs[base + 100] = generate_words(base + 100, 5) + passage
        docs[base + 300] = (
            passage[:30] + edit + passage[31:] + generate_words(base + 300, 5)
        )
        expected.append((base + 300, 0, 59 + len(edit), base + 100))
    assert collect_spans(spark, docs) == expected


def test_detects_edited_copy_when_other_documents_fill_all_three_candidate_slots(
    spark, monkeypatch
):
    # Synthetic data: fragments of each passage appear before and after its source, and the earlier
    # ones are surrounded by more shared text than the source has.
    monkeypatch.setattr(passages, "_BLOCK_SITES", 2)
    docs, expected = {}, []
    edits = ([30], ["new"]), ([30], []), ([30], ["new"] * 6), (range(5, 59, 6), ["new"])
    for base, (positions, edit) in zip(range(0, 400, 100), edits, strict=True):
        passage = [f"p{base}-{n}" for n in range(60)]
        for n in range(8):
            fragment = passage[5 * n : 5 * n + 25]
            padding = [f"q{base + n}-{k}" for k in range(100)]
            docs[base + n] = [*padding[:50], *fragment, *padding[50:]]
            docs[base + 10 + n], docs[base + 20 + n] = padding[10:50], padding[50:90]
            docs[base + 60 + n] = fragment
        docs[base + 50] = ["opening", *passage]
        docs[base + 90] = sum(
            (edit if n in positions else [word] for n, word in enumerate(passage)), []
        )
        expected.append((base + 90, 0, len(docs[base + 90]), base + 50))
    assert collect_spans(spark, docs) == expected


def test_ignores_short_line_shared_by_all_documents(spark):
    line = generate_words(1, 30)
    unique_words = {
        doc_id: [f"w{doc_id}-{n}" for n in range(80)] for doc_id in range(700)
    }
    assert (
        collect_spans(
            spark,
            {
                doc_id: words[:40] + line + words[40:]
                for doc_id, words in unique_words.items()
            },
        )
        == []
    )


def test_edge_case_rows(large_scale):
    long_text = corpora.generate_text(5, 60_000)
    shared_text = "é\n\t".join(generate_words(6, 70))
    rows = [
        *enumerate(corpora.EDGE_CASE_TEXTS * 2),
        (20, long_text),
        (21, f" {long_text}\n"),
        (22, shared_text),
    ]
    rows += [(23, f"Ünï  cödé\n{shared_text} \n end ")] * 2 + [(None, shared_text)]
    rows += [(24, "la " * 400), (25, "la " * 300 + "finale")]
    docs = corpora.with_extra_columns(
        corpora.create_text_df(large_scale, rows), "passages", "_passages", "hash"
    )
    cleaned = passages.drop_repeated_passages(docs)
    assert cleaned.columns == docs.columns
    expected = {doc_id: text for doc_id, text in rows if doc_id not in (None, 21)}
    expected |= {23: "Ünï  cödé\nend ", 25: "finale"}
    assert sorted(row[:2] for row in cleaned.collect()) == sorted(expected.items())


def test_empty_input(spark):
    assert (
        passages.remove_repeated_passages(corpora.create_text_df(spark, [])).collect()
        == []
    )


def test_sample_dedup_removes_all_exact_repeats_and_preserves_original_text(
    spark, sample_dir
):
    actual = {
        row.doc_id: row for row in queries.substring_dedup(spark, sample_dir).collect()
    }
    seen_by_size = {5: set(), 50: set()}
    for doc in sorted(
        corpora.read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        words, row = doc["text"].encode().split(), actual[doc["doc_id"]]
        removed = {
            n for passage in row.passages for n in range(passage.start, passage.end)
        }
        assert row.text.encode().split() == [
            w for n, w in enumerate(words) if n not in removed
        ]
        assert row.removed_words == len(removed)
        repeated = {}
        for size, seen_hashes in seen_by_size.items():
            ngram_hashes = [
                hash(tuple(words[n : n + size])) for n in range(len(words) - size + 1)
            ]
            starts = [
                n
                for n, ngram_hash in enumerate(ngram_hashes)
                if ngram_hash in seen_hashes
            ]
            repeated[size] = {n for start in starts for n in range(start, start + size)}
            seen_hashes.update(ngram_hashes)
        assert repeated[50] <= removed
        assert len(removed & repeated[5]) >= 0.6 * len(removed)
