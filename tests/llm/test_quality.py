import pytest
from pyspark.sql.functions import avg, col

from ledgerloom.llm import quality, queries
from ledgerloom.llm.corpus import read_table
from ledgerloom.plans.frames import create_literal_df
from tests.llm import corpora

SITE_SCHEMA = "doc_id long, text string, host string, path string"
LABEL_SCHEMA = "doc_id long, quality int"
SITE_COLUMNS = "host", "path"


def collect_scores(spark, rows, labels):
    docs = create_literal_df(spark, rows, SITE_SCHEMA)
    labels = create_literal_df(spark, labels, LABEL_SCHEMA)
    scored = quality.score_quality(docs, labels, *map(col, SITE_COLUMNS))
    return {row.doc_id: row for row in scored.collect()}


def test_sample_held_out_accuracy(spark, larger_sample_dir):
    docs, labels = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter(col("doc_id") % 3 > 0)
    site_columns = queries.document_site_columns()
    scored = quality.score_quality(
        docs, train_labels, *site_columns, max_training_rows=1_000
    )
    held_out = scored.join(labels.filter(col("doc_id") % 3 == 0), "doc_id")
    retention_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.02


def test_site_priors_score_identical_texts_and_sparse_sites_shrink_to_mean(spark):
    sites = [
        ("good", "/", 200, 190),
        ("bad", "/", 200, 10),
        ("fair", "/", 200, 120),
        ("mixed", "/news", 100, 95),
        ("mixed", "/tags", 100, 5),
        ("sparse", "/", 1, 0),
        ("new", "/", 0, 0),
    ]
    rows, labels, unlabeled_ids = [], [], {}
    for host, path, num_labeled, num_positive in sites:
        labels += [(len(rows) + n, int(n < num_positive)) for n in range(num_labeled)]
        rows += [
            (len(rows) + n, "The same words.", host, path)
            for n in range(num_labeled + 1)
        ]
        unlabeled_ids[host + path] = len(rows) - 1
    scored = collect_scores(spark, rows, labels)
    site_scores = {site: scored[doc_id].score for site, doc_id in unlabeled_ids.items()}
    assert min(site_scores["good/"], site_scores["mixed/news"]) > 0.9
    assert max(site_scores["bad/"], site_scores["mixed/tags"]) < 0.1
    assert site_scores["new/"] == pytest.approx(420 / 801, abs=0.01)
    assert site_scores["bad/"] < 0.2 < site_scores["sparse/"] < site_scores["new/"]
    # Priors are leave-one-out: a document's own label is excluded.
    assert scored[unlabeled_ids["sparse/"] - 1].path_prior == pytest.approx(
        site_scores["new/"], abs=0.01
    )


def test_filters_edge_case_rows_and_preserves_columns(large_scale):
    low_quality_text = "$$$ ".join(corpora.generate_words(0, 30_000))
    rows = [(n, corpora.generate_text(n, 80), "a", "/") for n in range(40)]
    rows += [
        (n, "### ".join(corpora.generate_words(n, 80)), "a", "/") for n in range(40, 50)
    ]
    rows += [
        (60, None, None, None),
        (61, "", "a", None),
        (62, low_quality_text, None, "/"),
    ]
    rows += [(63, corpora.generate_text(1, 200), "a", "/")] * 2 + [
        (None, "no id", "a", "/")
    ]
    labels = [(n, int(n < 40)) for n in range(50)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 0),
        (99, 1),
    ]
    docs = create_literal_df(large_scale, rows, SITE_SCHEMA)
    docs = corpora.with_extra_columns(docs, "score", "_score", "label", "features")
    labels = create_literal_df(large_scale, labels, LABEL_SCHEMA)
    filtered = quality.drop_low_quality(docs, labels, *map(col, SITE_COLUMNS))
    assert filtered.columns == docs.columns
    assert sorted(row.doc_id for row in filtered.collect()) == [*range(40), 60, 61, 63]


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_keeps_all_documents_when_no_labels_are_negative(spark, labels):
    scored = collect_scores(
        spark, [(0, "words", "a", "/"), (1, "%%% %%%", "a", "/")], labels
    )
    assert [(row.evidence, row.kept) for row in scored.values()] == [(0, True)] * 2


def test_empty_input(spark):
    assert collect_scores(spark, [], [(1, 1), (2, 0)]) == {}
