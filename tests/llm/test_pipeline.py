import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from ledgerloom.llm import corpus
from tests.llm import corpora
from tests.llm.corpora import generate_text


@pytest.mark.parametrize("broadcast_bytes", [0, corpus.MAX_BROADCAST_BYTES])
def test_each_stage_produces_expected_output(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = {n: generate_text(n, 100 + 40 * n) for n in range(40)}
    texts |= {n: "### ".join(corpora.generate_words(n, 100)) for n in range(40, 50)}
    texts |= {50: texts[3], 51: texts[4].replace(" ", "\n", 3), 52: None, 53: ""}
    texts |= {
        54: f"{generate_text(54, 300)} {texts[1]}",
        55: " ".join(texts[9].split()[:150]),
    }
    rows = [
        (n, text, "xx" if n % 5 else None, ("a", "b", None)[n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    rows += [rows[7], (None, "no id", None, None, None)]
    labels = [(n, int(n < 40)) for n in range(0, 50, 2)]
    data_dir = corpora.write_tables(tmp_path, documents=rows, labels=labels)

    docs = corpora.with_extra_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "score", "ids"
    )
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.collect())

    filtered, deduplicated, cleaned, resampled, encoded = results
    assert sorted(row.doc_id for row in filtered) == [*range(40), *range(50, 56)]
    assert sorted(row.doc_id for row in deduplicated) == [*range(40), 52, 54, 55]
    expected = {n: texts[n] for n in [*range(40), 52]} | {
        54: f"{generate_text(54, 300)} "
    }
    assert {row.doc_id: row.text for row in cleaned} == expected
    assert all(row.n_chars == len(row.text or "") for row in cleaned)
    row_counts = Counter(resampled)
    assert row_counts.keys() <= set(cleaned) and max(row_counts.values()) == 2
    assert all(row_counts[row] == 2 for row in cleaned if row.source == "a")
    assert sorted((row.doc_id, row.decoded_sha256) for row in encoded) == sorted(
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in resampled
    )


def test_empty_input(spark, tmp_path):
    data_dir = corpora.write_tables(tmp_path, documents=[], labels=[])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
