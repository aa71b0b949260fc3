import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, get, lit

from ledgerloom.llm import mixing, queries
from ledgerloom.plans.frames import create_literal_df
from tests.llm import corpora

SOURCE_SCHEMA = "source string, source_size long, weight double"


def allocate_budget(sizes, weights, scale, max_rate):
    """Allocate the budget by weight, capping sources at max_rate and redistributing the excess."""
    targets = {}
    while uncapped_sources := sizes.keys() - targets.keys():
        remaining = scale * sum(sizes.values()) - sum(targets.values())
        shares = {
            s: remaining * weights[s] / sum(map(weights.get, uncapped_sources))
            for s in uncapped_sources
        }
        capped = {
            s: max_rate * sizes[s] for s in shares if shares[s] > max_rate * sizes[s]
        }
        targets |= capped or shares
    return targets


@pytest.mark.parametrize(
    ("scale", "targets"),
    [(0.2, [20, 120, 60]), (1.0, [20, 200, 780]), (5.0, [20, 200, 1_600])],
)
def test_redistributes_budget_until_no_source_exceeds_max_rate(spark, scale, targets):
    rows = [("a", 10, 5.0), ("b", 100, 2.0), (None, 800, 1.0)]
    rows += [("empty", 0, 9.0), ("unweighted", 60, None), ("unwanted", 30, 0.0)]
    rates = mixing.add_sampling_rates(
        create_literal_df(spark, rows, SOURCE_SCHEMA), scale, max_rate=2
    )
    actual = {row.source: row.target for row in rates.collect()}
    assert [actual[row[0]] for row in rows] == pytest.approx([*targets, 0, 0, 0])


def test_resampling_matches_rates_regardless_of_partitioning(spark):
    source = get(lit(["a", "b", "unlisted"]), (col("id") % 4).cast("int")).alias(
        "source"
    )
    docs = spark.range(12_000).select(col("id").alias("doc_id"), source)
    target_rates = {"a": 0.25, "b": 2.0, None: 1.6}
    rates = create_literal_df(spark, target_rates.items(), "source string, rate double")
    row_counts = Counter(mixing.resample_by_source(docs, rates).collect())
    assert row_counts == Counter(
        mixing.resample_by_source(docs.repartition(5), rates).collect()
    )
    assert row_counts != Counter(
        mixing.resample_by_source(docs, rates, seed=7).collect()
    )
    assert {row.source for row in row_counts} == target_rates.keys()
    for name, rate in target_rates.items():
        counts = [count for row, count in row_counts.items() if row.source == name]
        assert set(counts) <= {math.floor(rate), math.ceil(rate)}
        assert sum(counts) / 3_000 == pytest.approx(rate, abs=0.03)


def test_resampling_preserves_edge_case_rows(spark):
    texts = [*corpora.EDGE_CASE_TEXTS, corpora.generate_text(0, 50_000)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = corpora.create_text_df(spark, rows).withColumn(
        "source", lit(None).cast("string")
    )
    docs = corpora.with_extra_columns(docs, "rate", "_rate", "_copy", "source_size")
    sizes = mixing.compute_source_sizes(docs, mixing.word_count("text"))
    assert sizes.collect() == [
        (None, sum(len((text or "").encode().split()) for _, text in rows))
    ]
    rates = mixing.add_sampling_rates(
        sizes.withColumn("weight", lit(1)), scale=3, max_rate=2
    )
    resampled = mixing.resample_by_source(docs, rates)
    assert resampled.columns == docs.columns
    assert Counter(resampled.collect()) == Counter(docs.collect() * 2)


def test_empty_input(spark, tmp_path):
    assert (
        queries.source_mix(
            spark, corpora.write_tables(tmp_path, documents=[])
        ).collect()
        == []
    )


def test_sample_mix_is_within_tolerance_of_targets(spark, larger_sample_dir):
    docs = corpora.read_sample_rows(larger_sample_dir, "documents")
    word_counts = {doc["doc_id"]: len(doc["text"].encode().split()) for doc in docs}
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, larger_sample_dir).collect():
        assert row.size == word_counts.pop(row.doc_id) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        by_source[row.source].append(row)
    assert not word_counts

    sizes = {name: sum(row.size for row in rows) for name, rows in by_source.items()}
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted(sizes))}
    for name, target in allocate_budget(sizes, weights, 1.5, 2).items():
        rows = by_source[name]
        assert (rows[0].source_size, rows[0].target) == (
            sizes[name],
            pytest.approx(target),
        )
        max_stddev = math.sqrt(sum(row.size**2 for row in rows)) / 2
        assert abs(sum(row.taken for row in rows) - target) < 3.5 * max_stddev
