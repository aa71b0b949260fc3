"""URL filtering with explicit rules and a gradient-boosted tree classifier as the fallback.

Features are SQL expressions, and the trained trees are compiled to ``CASE`` expressions, so
inference runs entirely in Spark's generated code.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.llm.corpus import add_lookup_column, text_or_empty
from ledgerloom.plans.frames import unique_column_name
from ledgerloom.plans.scratch import materialize, release

ALLOW, BLOCK = "allow", "block"

# The trees are fitted on at most this many labelled URLs. Suffix statistics use all of them.
MAX_TRAINING_ROWS = 50_000

# Prior weight, in URLs, used to smooth each suffix's block rate toward the global rate.
_SUFFIX_PRIOR = 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"


def url_host(column: str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = regexp_extract(text_or_empty(column), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(column: str) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if there is no host."""
    return regexp_extract(text_or_empty(column), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted URL classifier with per-suffix statistics from the labelled URLs.

    ``log_odds`` is a SQL template in which ``{0}`` is the placeholder for the feature array.
    """

    log_odds: str
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        trees: int = 12,
        depth: int = 4,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "UrlModel":
        """Fit the model on rows with a ``url`` and a ``blocked`` label.

        Rows with nulls and duplicate rows are dropped. With only one class, the model always
        predicts that class; with no labels, it allows every URL.
        """
        label = col("blocked").cast("boolean").cast("double").alias("label")
        examples = materialize(labelled_df.select("url", label).dropna().distinct())
        num_rows, num_blocked = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        block_rate = (num_blocked + 1) / (num_rows + 2)
        smoothed_rate = (F.sum("label") + _SUFFIX_PRIOR * block_rate) / (
            count("*") + _SUFFIX_PRIOR
        )
        statistics = array(smoothed_rate, count("*") / max(num_rows, 1)).alias(
            "statistics"
        )
        suffixes = materialize(
            examples.groupBy(_suffix().alias("suffix")).agg(statistics)
        )
        model = cls(
            f"{math.log(block_rate / (1 - block_rate))!r}D", suffixes, block_rate
        )
        if 0 < num_blocked < num_rows:
            sample_df = examples.orderBy(xxhash64("url"), "label").limit(
                max_training_rows
            )
            features_df = materialize(
                model._with_features(sample_df, "features").drop("url")
            )
            gbt_model = GBTClassifier(
                maxIter=trees, maxDepth=depth, stepSize=0.3, seed=42
            ).fit(features_df.withColumn("features", array_to_vector("features")))
            tree_exprs = (
                _tree_to_sql(tree._java_obj.rootNode(), 2 * weight)
                for tree, weight in zip(
                    gbt_model.trees, gbt_model.treeWeights, strict=True
                )
            )
            model = cls(" + ".join(tree_exprs), suffixes, block_rate)
            release(features_df)
        release(examples)
        return model

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``block_probability`` for each row's ``url``."""
        features_col = unique_column_name(df, "features")
        probability = 1 / (1 + exp(-expr(self.log_odds.format(features_col))))
        features_df = self._with_features(df, features_col)
        return features_df.withColumn("block_probability", probability).drop(
            features_col
        )

    def _with_features(self, df: DataFrame, output_col: str) -> DataFrame:
        stats_col = unique_column_name(df, "suffix")
        default_stats = array(lit(self.block_rate), lit(0.0))
        features = concat(_lexical_features(), coalesce(stats_col, default_stats))
        # The explode stops Catalyst from inlining the features into every branch of every tree.
        enriched_df = add_lookup_column(df, stats_col, _suffix(), self.suffixes)
        return enriched_df.withColumn(output_col, explode(array(features))).drop(
            stats_col
        )


def classify_urls(
    df: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL
    is blocked when its block probability exceeds 0.5. Rules compile to a single expression, so use
    them for at most a few hundred overrides; supply longer lists as training labels instead.

    A null URL, or one without ``://``, gets an empty host and path and falls back to the model.
    Each row is classified independently on its full URL. Existing columns with the names above are
    overwritten; all others are preserved.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be '{ALLOW}' or '{BLOCK}'")
    dotted_host = concat(lit("."), "host")
    rule_exprs = (
        when(
            dotted_host.endswith(f".{host.lower()}") & col("path").startswith(path),
            array(lit(host + path), lit(verdict)),
        )
        for verdict, host, path in sorted(rules, key=_precedence)
    )
    best_match = coalesce(*rule_exprs, lit(None).cast("array<string>"))
    model_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return (
        model.score(df)
        .withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumns(
            {"rule": best_match[0], "verdict": coalesce(best_match[1], model_verdict)}
        )
    )


def _precedence(rule: Rule) -> tuple[int, bool]:
    return -len(rule.host + rule.path), rule.verdict == ALLOW


def _suffix() -> Column:
    """Extract the host's top-level domain, such as ``org``."""
    return substring_index(substring_index(url_host("url"), ".", -1), ":", 1)


def _lexical_features() -> Column:
    url = text_or_empty("url")
    host = url_host("url")
    path = url_path("url")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    extension = regexp_extract(substring_index(path, "/", -1), r"\.(\w{1,8})\z", 1)

    def count_chars(text: Column, characters: str) -> Column:
        return length(text) - length(translate(text, characters, ""))

    def digit_ratio(text: Column) -> Column:
        return count_chars(text, string.digits) / greatest(length(text), lit(1))

    lengths = [length(part) for part in (url, host, path, query, _suffix(), extension)]
    depths = [count_chars(host, "."), count_chars(path, "/")]
    symbol_counts = [
        count_chars(host, "-"),
        count_chars(path, "-_"),
        count_chars(url, "%@~"),
    ]
    num_params = regexp_count(query, lit("[^&;]+"))
    ratios = [digit_ratio(url), digit_ratio(host)]
    features = array(*lengths, *depths, *symbol_counts, num_params, *ratios).cast(
        "array<double>"
    )
    return concat(features, transform(array(url, host), _entropy))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy, in bits."""

    def char_frequency(character: Column) -> Column:
        return try_divide(length(text) - length(replace(text, character)), length(text))

    frequencies = transform(array_distinct(F.split(text, "")), char_frequency)
    entropy = aggregate(frequencies, lit(0.0), lambda acc, p: acc - p * log2(p))
    return coalesce(entropy, lit(0.0))


def _tree_to_sql(node: JavaObject, weight: float) -> str:
    if not node.numDescendants():
        return f"{weight * node.prediction()!r}D"
    split = node.split()
    left = _tree_to_sql(node.leftChild(), weight)
    right = _tree_to_sql(node.rightChild(), weight)
    condition = f"{{0}}[{split.featureIndex()}] <= {split.threshold()!r}D"
    return f"CASE WHEN {condition} THEN {left} ELSE {right} END"
