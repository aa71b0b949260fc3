"""Streaming file sources backed by landing directories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.text import write_text

# Limits the micro-batch size, which also bounds the rows that a single key can send to one task.
MAX_BYTES_PER_BATCH = 8 * 2**30

# By default, Spark ignores a new file whose timestamp is over a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory, read as Parquet if a schema is given and as text otherwise."""

    path: str
    schema: str | None = None
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame. Text sources have a single ``raw_line`` column."""
        reader = spark.readStream.options(
            maxBytesPerTrigger=self.max_bytes_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        if self.schema is None:
            return reader.text(self.path).toDF("raw_line")
        return reader.schema(self.schema).parquet(self.path)

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the landing directory as new files."""
        if self.schema is None:
            write_text(df, self.path, "append")
        else:
            df.write.parquet(self.path, "append")
