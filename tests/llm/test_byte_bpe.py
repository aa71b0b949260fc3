import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import byte_bpe, queries
from ledgerloom.llm.corpus import read_table, tokenizer_path
from ledgerloom.plans.frames import create_literal_df
from tests.llm import corpora

EDGE_CASE_CHARS = "aAsdtl'é1٣ ,.!\n\t\u00a0\u2003\x1c\x85\u0301×日🙂"


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(tokenizer_path(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def encode_whole(ranks):
    return tiktoken.Encoding(
        "whole texts",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(EDGE_CASE_CHARS), min_size=1))
def test_pre_tokenize_matches_split_pattern(texts):
    words, word_indices = byte_bpe._pre_tokenize(pa.array(texts))
    actual = [
        [words[n].as_py() for n in indices] for indices in word_indices.to_pylist()
    ]
    assert actual == [regex.findall(byte_bpe.SPLIT_PATTERN, text) for text in texts]


def test_edge_case_and_duplicate_rows_round_trip(large_scale, ranks, encode_whole):
    large_scale.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    rng = random.Random(1)
    noise = ["".join(rng.choices(EDGE_CASE_CHARS, k=40)) for _ in range(150)]
    rows = [
        *enumerate([*corpora.EDGE_CASE_TEXTS, corpora.generate_text(0, 60_000), *noise])
    ]
    rows += [(5, "same id"), (5, "same id"), (None, "no id")]
    docs = corpora.with_extra_columns(
        corpora.create_text_df(large_scale, rows), "ids", "route", "_text"
    )
    encoded = byte_bpe.encode(docs.repartition(3), ranks, keep=["doc_id", "route"])
    result = encoded.withColumn(
        "bytes", byte_bpe.decode(large_scale, "ids", ranks)
    ).collect()
    assert Counter(
        (row.doc_id, row.route, tuple(row.ids), row.bytes) for row in result
    ) == Counter(
        (doc_id, "clutter", tuple(encode_whole(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encode_handles_input_without_words(spark, ranks, rows):
    encoded = byte_bpe.encode(corpora.create_text_df(spark, rows), ranks)
    assert sorted(encoded.collect()) == [(doc_id, []) for doc_id, _ in rows]


def test_unknown_ids_decode_to_null(spark, ranks):
    valid_id = ranks[b"a"]
    sequences = [
        [valid_id],
        None,
        [],
        [valid_id, -1],
        [len(ranks)],
        [None],
        [10**9],
        [valid_id, valid_id],
    ]
    df = create_literal_df(
        spark, enumerate(sequences), "n int, ids array<int>"
    ).coalesce(1)
    decoded = dict(df.select("n", byte_bpe.decode(spark, "ids", ranks)).collect())
    assert [*decoded.values()] == [b"a", None, b"", None, None, None, None, b"aa"]


def test_sample_encoding_matches_tiktoken(spark, sample_dir, encode_whole):
    def build_expected_row(doc):
        ids = np.array(encode_whole(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        return doc["doc_id"], len(ids), *digests

    expected = sorted(
        map(build_expected_row, corpora.read_sample_rows(sample_dir, "documents"))
    )
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == expected


def test_encode_plan_has_one_scan_and_two_shuffles(spark, sample_dir, ranks):
    encoded = byte_bpe.encode(read_table(spark, sample_dir, "documents"), ranks).select(
        "doc_id"
    )
    encoded.collect()
    plan = (
        encoded._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1 and plan.count("- Exchange") == 2
