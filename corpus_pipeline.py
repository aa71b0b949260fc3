"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All
but the last preserve the input columns. Null, empty and very long texts are handled as documented
by each stage's operator, and empty input yields empty output. The first three stages drop rows with
a null ``doc_id`` and deduplicate on it; the mixing stage then intentionally oversamples documents.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from ledgerloom.llm import mixing, passages, quality, queries, simhash
from ledgerloom.llm.corpus import read_table
from ledgerloom.plans.files import validate_output_path
from ledgerloom.plans.scratch import scratch_path, temporary_scratch
from ledgerloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    labels = read_table(spark, sf_dir, "labels")
    return quality.drop_low_quality(docs, labels, *queries.document_site_columns())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, dropping documents that become empty."""
    cleaned = passages.drop_repeated_passages(docs)
    return cleaned.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source matches its share of the standard mix."""
    return mixing.resample_by_source(
        docs, queries.compute_standard_rates(docs, mixing.word_count("text"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and include a digest of the decoded text to verify the round trip."""
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with temporary_scratch(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    validate_output_path(spark, args.output, "error")
    with temporary_scratch(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
