"""Read corpus tables and join results back to rows that are expensive to shuffle."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from ledgerloom.plans.frames import union_by_name, unique_column_name
from ledgerloom.plans.joins import bloom_split, skew_join
from ledgerloom.plans.scratch import materialize, materialize_counted

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Broadcast threshold for ``add_lookup_column``, with table size measured as JSON text.
MAX_BROADCAST_BYTES = 16 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches for Python workers to 8 MB, unless the session already sets a limit.

    Text expands several times in memory during processing, so Spark's default is too large.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def text_or_empty(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def deduplicate_by_id(rows: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id, chosen by content hash.

    Ids are counted first so that only candidate duplicates are shuffled.
    """
    rows = rows.filter(isnotnull(key))
    duplicate_keys = (
        rows.groupBy(key).agg(count("*").alias("rows")).filter(col("rows") > 1)
    )
    if duplicate_keys.isEmpty():
        return rows
    candidates_df, unique_df = bloom_split(
        rows, *materialize_counted(duplicate_keys), [key]
    )
    max_hash_row = max_by(struct("*"), xxhash64(to_json(struct("*"))))
    return unique_df.union(
        candidates_df.groupBy(key).agg(max_hash_row.alias("row")).select("row.*")
    )


def add_lookup_column(
    rows: DataFrame, name: str, key: Column, lookup_df: DataFrame, sparse: bool = False
) -> DataFrame:
    """Set column ``name`` to the lookup value for each row's key, or null if there is no match.

    ``lookup_df`` has two columns, a unique key and its value. It is materialized and its size
    measured: small tables are broadcast, and large ones use a shuffle join that splits hot keys.
    Set ``sparse`` if most rows have no match; a Bloom filter then lets those rows bypass the
    shuffle at the cost of a second scan.
    """
    join_key = unique_column_name(rows, f"key{name}")
    metrics = Observation()
    size_bytes = F.sum(octet_length(to_json(struct("*")))).alias("bytes")
    row_count = count("*").alias("rows")
    lookup_df = materialize(
        lookup_df.toDF(join_key, name).observe(metrics, size_bytes, row_count)
    )
    keyed_df = rows.withColumn(join_key, key).drop(name)
    if (metrics.get["bytes"] or 0) <= MAX_BROADCAST_BYTES:
        return keyed_df.join(broadcast(lookup_df), join_key, "left").drop(join_key)
    if not sparse:
        return skew_join(keyed_df, lookup_df, [join_key], "left").drop(join_key)
    candidates_df, unmatched_df = bloom_split(
        keyed_df, lookup_df, metrics.get["rows"], [join_key]
    )
    return union_by_name(
        skew_join(candidates_df, lookup_df, [join_key], "left"), unmatched_df
    ).drop(join_key)


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join documents on ``doc_id`` against ``excluded_ids``, whose ids must be distinct."""
    flag_col = unique_column_name(docs, "mark")
    key = col("doc_id").cast(excluded_ids.schema["doc_id"].dataType)
    flagged_df = add_lookup_column(
        docs, flag_col, key, excluded_ids.select("doc_id", lit(1)), sparse=True
    )
    return flagged_df.filter(isnull(flag_col)).drop(flag_col)
