"""Score document quality with hierarchical empirical Bayes.

A logistic regression on surface features of the text gives each document's *evidence*, a log
likelihood ratio. Its *prior* comes from the other documents on its site: the host's rate of good
documents is shrunk toward the global rate, and the path's rate toward the host's. The shrinkage
strength at each level is estimated from the between-group variance. A site with few documents thus
stays near the global prior, while a large site gets its own. Evidence and prior are summed as log
odds.
"""

import math
import operator
import string
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    try_divide,
    xxhash64,
)

from ledgerloom.llm.corpus import (
    limit_arrow_batch_size,
    deduplicate_by_id,
    text_or_empty,
    exclude_doc_ids,
)
from ledgerloom.plans.joins import skew_join
from ledgerloom.plans.scratch import materialize, release

# The classifier is fitted on at most this many labelled documents. Site counts use all documents.
MAX_TRAINING_ROWS = 100_000

# Bounds on the prior strength: the weight given to the parent level, as a document pseudo-count.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 10_000.0

# Character classes whose ratios are features: uppercase, digits, sentence punctuation and symbols.
_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
)
_CHARACTER_CLASSES = [
    chars.encode()
    for chars in (
        string.ascii_uppercase,
        string.digits,
        _SENTENCE_PUNCTUATION,
        _SYMBOLS,
    )
]

# Maps every symbol to "#" and all whitespace to spaces.
_NORMALIZATION_TABLE = bytes.maketrans(
    (_SYMBOLS + string.whitespace).encode(),
    b"#" * len(_SYMBOLS) + b" " * len(string.whitespace),
)


@dataclass(frozen=True)
class _Classifier:
    """Linear model of the log odds that a text is good: the training ``base`` plus the evidence."""

    base: float
    bias: float = 0.0
    weights: tuple[float, ...] = ()

    def evidence(self, features: Column) -> Column:
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.bias))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score each document's quality from its text features and site priors.

    Returns ``doc_id``, ``evidence``, ``host_prior``, ``path_prior``, ``score`` and ``kept``.
    ``score`` is the probability that the document is good, and ``kept`` is true if that is at least
    ``threshold``.

    ``labels`` assigns a ``quality`` of 1 (good) or 0 to a subset of ``doc_id`` values. ``host`` and
    ``path`` identify a document's site and section; null is treated as the empty string.

    Null texts are scored as empty, and long texts are not truncated. Multiple labels are resolved
    by majority vote; ties and nulls count as no label. Evidence is zero unless both classes occur,
    and with no labels every score is 0.5. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    site_cols = (coalesce(column.cast("string"), lit("")) for column in (host, path))
    doc_features = deduplicate_by_id(docs, "doc_id").select(
        "doc_id", *site_cols, _features("text")
    )
    votes = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("share")
    )
    majority_labels = votes.filter(col("share") != 0.5).select(
        "doc_id", (col("share") > 0.5).cast("double").alias("label")
    )
    examples = materialize(
        doc_features.toDF("doc_id", "host", "path", "features").join(
            majority_labels, "doc_id", "left"
        )
    )
    classifier = _fit_classifier(examples.filter(isnotnull("label")), max_training_rows)

    # Site rates use each document's label, falling back to its predicted probability.
    examples = examples.withColumn(
        "evidence", classifier.evidence(col("features"))
    ).withColumn(
        "belief", coalesce("label", _sigmoid(col("evidence") + classifier.base))
    )
    prior = col("path_prior")
    score = _sigmoid(col("evidence") + log(prior) - log1p(-prior))
    return (
        _with_site_priors(examples)
        .select(
            "doc_id",
            "evidence",
            "host_prior",
            "path_prior",
            F.round(score, 9).alias("score"),
        )
        .withColumn("kept", col("score") >= threshold)
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the documents that ``score_quality`` rejects, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id")
    rejected = score_quality(docs, labels, host, path, threshold).filter(~col("kept"))
    return exclude_doc_ids(docs, rejected)


def _features(text_col: str) -> Column:
    """Compute the feature array for a text column.

    Features are the ratios of each character class, consecutive duplicate words, duplicate words,
    words ending in a symbol, and duplicate lines. A square-root transform makes small amounts of
    noise count. Each denominator includes a pseudo-count, so very short texts give little evidence.
    """

    def compute_features(text: bytes) -> list[float]:
        words, lines = text.split(), text.splitlines()
        char_counts = (
            len(text) - len(text.translate(None, chars)) for chars in _CHARACTER_CLASSES
        )
        noisy_word_counts = (
            sum(map(operator.eq, words, words[1:])),
            len(words) - len(set(words)),
            (text + b" ").translate(_NORMALIZATION_TABLE).count(b"# "),
        )
        ratios = (
            *(count / (len(text) + 60) for count in char_counts),
            *(count / (len(words) + 10) for count in noisy_word_counts),
            (len(lines) - len(set(lines))) / (len(lines) + 2),
        )
        return [*map(math.sqrt, ratios)]

    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [*map(compute_features, texts.to_pylist())], pa.list_(pa.float64())
        )

    return features_udf(text_or_empty(text_col).cast("binary"))


def _fit_classifier(labelled: DataFrame, max_rows: int) -> _Classifier:
    sampled = labelled.orderBy(xxhash64("doc_id")).limit(max_rows)
    training_set = materialize(sampled.select("features", "label"))
    num_rows, num_positives = training_set.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    classifier = _Classifier(
        math.log((num_positives + 1) / (num_rows - num_positives + 1))
    )
    if 0 < num_positives < num_rows:
        examples = training_set.withColumn("features", array_to_vector("features"))
        model = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-5).fit(examples)
        weights = tuple(model.coefficients.toArray().tolist())
        classifier = _Classifier(
            classifier.base, model.intercept - classifier.base, weights
        )
    release(training_set)
    return classifier


def _with_site_priors(docs: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior rates for each document's host and path."""
    size, positives = col("size"), col("good")
    host_size = col("host_size")
    host_positives = col("host_good")
    path_stats = materialize(
        docs.groupBy("host", "path").agg(
            F.count("*").alias("size"), F.sum("belief").alias("good")
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum(size).alias("host_size"), F.sum(positives).alias("host_good")
        )
    )
    total_size, total_positives = (
        host_stats.agg(F.sum(host_size), F.sum(host_positives)).fillna(0).first()
    )
    site_stats = skew_join(path_stats, host_stats, ["host"])
    host_strength = _estimate_concentration(
        host_stats, host_size, host_positives, lit(total_size), lit(total_positives)
    )
    path_strength = _estimate_concentration(
        site_stats, size, positives, host_size, host_positives
    )

    def shrink_rate(
        size: Column, positives: Column, prior_mean: Column, strength: float
    ) -> Column:
        return (positives - col("belief") + strength * prior_mean) / (
            size - 1 + strength
        )

    host_prior = shrink_rate(
        host_size,
        host_positives,
        lit((total_positives + 1) / (total_size + 2)),
        host_strength,
    )
    path_prior = shrink_rate(size, positives, host_prior, path_strength)
    # Clip the prior so that strong evidence can outweigh it, even on a uniform site.
    clipped_prior = least(greatest(path_prior, lit(0.01)), lit(0.99))
    priors = {"host_prior": host_prior, "path_prior": clipped_prior}
    return skew_join(docs, site_stats, ["host", "path"]).withColumns(priors)


def _estimate_concentration(
    groups: DataFrame,
    size: Column,
    positives: Column,
    parent_size: Column,
    parent_positives: Column,
) -> float:
    """Estimate the beta-binomial concentration of the groups by the method of moments.

    The more overdispersed the group rates are around the parent rate, the lower the concentration.
    """
    parent_rate = try_divide(parent_positives, parent_size)
    sampling_variance = (
        parent_rate * (1 - parent_rate) * (1 - try_divide(size, parent_size))
    )
    excess_variance = F.sum(
        size * (positives / size - parent_rate) ** 2 - sampling_variance
    )
    correlation = groups.agg(
        try_divide(excess_variance, F.sum(sampling_variance * (size - 1)))
    ).first()[0]
    if not correlation or correlation < 0:
        return _STRONGEST_PRIOR
    return min(max(1 / correlation - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
