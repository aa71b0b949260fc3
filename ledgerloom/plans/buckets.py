"""A hash-bucketed table for repeated small joins, such as lookups from streaming micro-batches."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from ledgerloom.plans.scratch import scratch_path
from ledgerloom.plans.sizing import estimate_source_bytes

# Target bucket size, in compressed bytes of the source tables, and the maximum bucket count.
BUCKET_BYTES = 32 * 2**20
_MOST_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketedTable:
    """A table stored with one partition directory per hash bucket of its key."""

    rows: DataFrame
    buckets: int

    @classmethod
    def store(cls, rows: DataFrame, key: str) -> "BucketedTable":
        """Write the rows once to the scratch directory, partitioned by hash bucket."""
        spark = rows.sparkSession
        buckets = min(
            max(math.ceil(estimate_source_bytes(rows) / BUCKET_BYTES), 1), _MOST_BUCKETS
        )
        bucketed_df = rows.withColumn("_bucket", _bucket(key, buckets))
        path = scratch_path(spark, "buckets")
        bucketed_df.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(
            path
        )
        return cls(spark.read.schema(bucketed_df.schema).parquet(path), buckets)

    def near(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Return all rows in the buckets that the keys hash to. Other partitions are pruned."""
        bucket_ids = keys_df.agg(collect_set(_bucket(key, self.buckets))).first()[0]
        return self.rows.filter(col("_bucket").isin(bucket_ids)).drop("_bucket")


def _bucket(key: str, buckets: int) -> Column:
    return pmod(xxhash64(key), lit(buckets)).cast("int")
