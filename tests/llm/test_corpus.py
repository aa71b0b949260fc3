import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgerloom.llm import arrays, components, corpus, workers
from ledgerloom.plans import joins
from ledgerloom.plans.frames import create_literal_df
from tests.llm import corpora


def test_deduplicate_by_id_ignores_row_order_and_drops_null_ids(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d")]
    first, second = (
        sorted(
            corpus.deduplicate_by_id(
                corpora.create_text_df(spark, ordered_rows), "doc_id"
            ).collect()
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert first == second and [row.doc_id for row in first] == [1, 2]


@pytest.mark.parametrize("limit", [0, corpus.MAX_BROADCAST_BYTES])
def test_add_lookup_column_broadcasts_only_within_size_limit(
    large_scale, monkeypatch, limit
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", limit)
    docs = corpora.create_text_df(large_scale, [(1, "a"), (2, "b"), (3, None)])
    docs = corpora.with_extra_columns(docs, "value", "_keyvalue")
    lookup = create_literal_df(
        large_scale, [("a", 10), ("z", 20)], "key string, value int"
    )
    joined = corpus.add_lookup_column(docs, "value", col("text"), lookup)
    assert {row.doc_id: row.value for row in joined.collect()} == {
        1: 10,
        2: None,
        3: None,
    }
    assert sorted(joined.columns) == sorted(docs.columns)
    assert (
        "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
    ) == bool(limit)


@pytest.mark.parametrize("words", [1, 8, joins.BLOOM_WORDS])
def test_results_are_independent_of_bloom_filter_saturation(
    large_scale, monkeypatch, words
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "BLOOM_WORDS", words)
    ids = [*range(-300, 300), *range(0, 300, 2), None]
    docs = corpora.create_text_df(large_scale, [(doc_id, None) for doc_id in ids])
    docs = corpora.with_extra_columns(docs, "_word", "_bits", "_mark", "rows", "row")
    excluded_ids = large_scale.range(-300, 300, 3).toDF("doc_id")
    filtered = corpus.exclude_doc_ids(
        corpus.deduplicate_by_id(docs, "doc_id"), excluded_ids
    )
    assert filtered.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered.collect()) == [
        n for n in range(-300, 300) if n % 3
    ]


@pytest.mark.parametrize("final_links", [20, components.FINAL_LINKS])
def test_connected_components_are_independent_of_contraction_threshold(
    spark, monkeypatch, final_links
):
    monkeypatch.setattr(components, "FINAL_LINKS", final_links)
    rng = random.Random(1)
    edges = [tuple(rng.sample(range(-50, 200), 2)) for _ in range(150)]
    actual = components.smallest_reachable(
        create_literal_df(spark, edges, "source long, target long")
    )
    assert dict(actual.collect()) == corpora.find_connected_components(
        set(sum(edges, ())), edges
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_find_roots_returns_minimum_node_of_each_component(edges):
    sources, targets = np.array(edges, int).reshape(-1, 2).T
    expected = corpora.find_connected_components(range(30), edges)
    assert components.find_roots(30, sources, targets).tolist() == list(
        expected.values()
    )


@settings(deadline=None)
@given(st.lists(st.text("aZé日 ,.\n"), min_size=2))
def test_chunks_reconstruct_original_texts(texts):
    chunks, sequences = arrays.split_into_chunks(pa.array(texts)[1:])
    assert [
        "".join(chunks[n] for n in indices) for indices in sequences.to_pylist()
    ] == texts[1:]
    assert len(set(chunks)) == len(chunks)


def test_task_releases_memory_after_last_batch(monkeypatch):
    events = []
    monkeypatch.setattr(workers, "release_memory", lambda: events.append("released"))
    for batch in workers.releasing_memory(iter)(["first", "last"]):
        events.append(batch)
    assert events == ["first", "last", "released"]
