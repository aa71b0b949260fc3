import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from ledgerloom.llm import perfect_hash, queries, token_store
from ledgerloom.llm.corpus import tokenizer_path
from ledgerloom.llm.token_store import TokenStore, write_token_store
from tests.llm import corpora


def encode_full_texts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 100, 50_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size, dtype=np.uint64) * np.uint64(1024)
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, size)], size
    )
    assert sorted(slots) == list(range(size))
    assert (pilots == perfect_hash.find_pilots(keys[::-1])).all()


def test_rejects_duplicate_fingerprints():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.array([5, 5], np.uint64))


@pytest.fixture
def encoder():
    tokenizer_json = Tokenizer.from_file(
        tokenizer_path(queries.WORD_TOKENIZER)
    ).to_str()
    return token_store._ChunkEncoder(tokenizer_json, 1)


def test_memory_per_cached_word_is_bounded(encoder):
    texts = pa.array(
        [" ".join(f"w{n}" for n in range(batch, 50_000, 5)) for batch in range(5)]
    )
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for batch in range(5):
            encoder.encode(texts[batch : batch + 1])
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes / 50_000 < 50


def test_token_ids_are_correct_after_cache_eviction(encoder, monkeypatch):
    monkeypatch.setattr(token_store, "CACHED_CHUNKS", 150)
    for seed in (0, 1, 0, 2, 3, 1, 0):
        texts = [corpora.generate_text(seed, 60 * seed + 40), "", "long" * 20]
        encoded = [[*ids, 1] for ids in encoder.encode(pa.array(texts)).to_pylist()]
        assert encoded == encode_full_texts(queries.WORD_TOKENIZER, texts)
        assert len(encoder._known) <= 150


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_by_key_and_in_order(spark, tmp_path, name):
    texts = [*corpora.EDGE_CASE_TEXTS, corpora.generate_text(0, 40_000)]
    texts += [corpora.generate_text(n, 9) for n in range(40)]
    keys = [-(2**63), *range(-9, 7 * len(texts), 7)][: len(texts) - 1] + [2**63 - 1]
    rows = [*zip(keys, texts, strict=True), (keys[3], texts[3]), (None, "no key")]
    docs_df = corpora.with_extra_columns(
        corpora.create_text_df(spark, rows[::-1]), "shard", "ids", "start"
    )
    store_dir = tmp_path / "the store"
    write_token_store(
        docs_df, str(store_dir), tokenizer_path(name), 1, shards=4, index_keys=2
    )

    expected = dict(zip(keys, encode_full_texts(name, texts), strict=True))
    shards = [
        np.fromfile(path, "<u2") for path in sorted(store_dir.glob("shard-*.bin"))
    ]
    assert len(shards) == 4 and np.concatenate(shards).tolist() == sum(
        expected.values(), []
    )

    store = TokenStore.open(str(store_dir))
    assert {key: store.get(key).tolist() for key in keys} == expected
    assert all(store.get(key) is None for key in range(1_000, 1_500))
    assert store.documents(spark).count() == len(keys)

    lookup_df = corpora.create_text_df(
        spark, [(key, None) for key in [*keys, None, 999_999]]
    )
    offset = 0
    for row, key in zip(sorted(store.fetch(lookup_df).collect()), keys, strict=True):
        assert row == (key, offset, len(expected[key]), expected[key])
        offset += row.n_tokens


def test_large_ids_use_32_bits_and_existing_store_is_not_overwritten(spark, tmp_path):
    docs_df = corpora.create_text_df(spark, [(4, None)])
    tokenizer_file = tokenizer_path(queries.WORD_TOKENIZER)
    assert write_token_store(docs_df, f"{tmp_path}/s", tokenizer_file, 70_000).get(
        4
    ).tolist() == [70_000]
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, f"{tmp_path}/s", tokenizer_file, 1)


def test_empty_input_writes_empty_store(spark, tmp_path):
    tokenizer_file = tokenizer_path(queries.WORD_TOKENIZER)
    store = write_token_store(
        corpora.create_text_df(spark, []), f"{tmp_path}/s", tokenizer_file, 1
    )
    assert (
        store.get(0) is None
        and not store.fetch(corpora.create_text_df(spark, [(0, "")])).collect()
    )


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    model = models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    Tokenizer(model).save(f"{tmp_path}/spanning.json")
    with pytest.raises(ValueError, match="each word"):
        write_token_store(
            corpora.create_text_df(spark, []),
            f"{tmp_path}/s",
            f"{tmp_path}/spanning.json",
            1,
        )


def test_checksums_need_no_second_python_worker(spark, tmp_path):
    data_dir = corpora.write_tables(
        tmp_path, documents=[(3, "two words", "en", "web", 9)]
    )
    report_df = queries.token_shards(spark, data_dir)
    [ids] = encode_full_texts(queries.WORD_TOKENIZER, ["two words"])
    assert report_df.collect() == [(3, 0, len(ids), zlib.crc32(np.array(ids, "<u4")))]
    assert "EvalPython" not in report_df._jdf.queryExecution().executedPlan().toString()


def test_token_shards_match_tokenizer_on_sample_data(spark, sample_dir):
    docs = sorted(
        corpora.read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    encoded = encode_full_texts(queries.WORD_TOKENIZER, [doc["text"] for doc in docs])
    offsets = np.cumsum([0, *map(len, encoded)])
    expected = [
        (doc["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, ids, offset in zip(docs, encoded, offsets, strict=False)
    ]
    assert sorted(queries.token_shards(spark, sample_dir).collect()) == expected
