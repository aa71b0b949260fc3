"""Tests for URL classification. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm import urls
from ledgerloom.llm.urls import ALLOW, BLOCK, Rule, UrlModel, classify_urls
from ledgerloom.plans.frames import create_literal_df
from tests.llm import corpora

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Generate labelled URLs; blocked ones have a random host, many parameters or a bad suffix."""
    rng, rows = random.Random(seed), []
    for name in corpora.generate_words(seed, count):
        host = f"{name}.{rng.choice(['example', 'test'])}"
        path = "/".join(name[:3])
        kind = rng.randrange(6)
        if kind == 0:
            host = f"{rng.getrandbits(48):012x}.test"
        elif kind == 1:
            path += "?" + "&".join(
                f"{letter}=1" for letter in "abcdefg"[: rng.randint(4, 7)]
            )
        elif kind == 2:
            host = f"{name}.invalid"
        elif kind == 3:
            path += "?page=2"
        rows.append((f"https://{host}/{path}", kind < 3))
    return rows


@pytest.fixture(scope="module")
def untrained(spark):
    return UrlModel.fit(create_literal_df(spark, [], LABELLED_URL_SCHEMA))


def test_held_out_accuracy_without_python_udfs(spark):
    train_rows = [
        *generate_labelled_urls(1, 900),
        (None, True),
        ("http://unlabelled.test", None),
    ]
    model = UrlModel.fit(
        create_literal_df(spark, train_rows, LABELLED_URL_SCHEMA),
        trees=5,
        max_training_rows=600,
    )
    classified_df = classify_urls(
        create_literal_df(spark, generate_labelled_urls(2, 400), LABELLED_URL_SCHEMA),
        model,
    )
    assert (
        sum((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())
        > 0.98 * 400
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Python", "Arrow", "UDF", "ShuffleQuery") if node in plan
    ]


def test_longest_matching_rule_takes_precedence(spark, untrained):
    rules = [
        Rule(ALLOW, "org"),
        Rule(BLOCK, "example.org", "/en/1"),
        Rule(ALLOW, "com", "/de/"),
        Rule(BLOCK, "com", "/de/"),
    ]
    long_path = "/" + "ab" * 50_000
    expected = {
        "http://M.Example.org/en/12?x#y": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
        "http://badexample.org/en/1": ("badexample.org", "/en/1", "org/", ALLOW),
        "http://example.org?to=/en/1": ("example.org", "", None, ALLOW),
        "x://com/de/://a.org/": ("com", "/de/://a.org/", "com/de/", BLOCK),
        "://É.COM:80/de/\n": ("É.com:80", "/de/\n", None, ALLOW),
        f"http://a.test{long_path}": ("a.test", long_path, None, ALLOW),
        "example.org/en/1": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    urls_df = create_literal_df(
        spark, [(url,) for url in [*expected] * 2], "url string"
    )
    urls_df = corpora.with_extra_columns(
        urls_df, "host", "verdict", "_features", "_suffix"
    )
    rows = classify_urls(urls_df, untrained, rules).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert [(row["_features"], row["_suffix"]) for row in rows] == [
        ("clutter",) * 2
    ] * 20


def test_model_trained_on_single_class_predicts_that_class(spark):
    train_df = create_literal_df(spark, [("http://a.test/", True)], LABELLED_URL_SCHEMA)
    assert classify_urls(train_df, UrlModel.fit(train_df)).first().verdict == BLOCK


def test_entropy(spark):
    texts = "", "aaa", "a🙂b🙂", "abc"
    entropy_df = spark.range(1).select([urls._entropy(lit(text)) for text in texts])
    assert tuple(entropy_df.first()) == pytest.approx((0, 0, 1.5, math.log2(3)))


def test_empty_input_returns_no_rows(spark, untrained):
    assert (
        classify_urls(
            create_literal_df(spark, [], LABELLED_URL_SCHEMA), untrained
        ).collect()
        == []
    )
