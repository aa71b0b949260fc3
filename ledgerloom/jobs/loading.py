"""Load a raw export into a typed Parquet table and quarantine invalid lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from ledgerloom.plans.files import validate_output_path
from ledgerloom.sources.exports import (
    HEADER,
    CountedExport,
    Layout,
    LineCounts,
    is_rejected,
)
from ledgerloom.sources.tables import LOADED, QUARANTINED


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: typed rows, quarantined ``(raw_line, reason)`` rows and line counts."""

    rows: DataFrame
    quarantine: DataFrame
    line_counts: LineCounts


def load_export(
    spark: SparkSession,
    source: str,
    output: str,
    layout: Layout,
    strict: bool = False,
    mode: str = "error",
) -> LoadResult:
    """Write valid rows to ``output/status=loaded`` and rejects to ``output/status=quarantined``.

    One pass over the text writes both, and they are committed together. With ``strict``, the first
    bad line fails the job and nothing is committed.
    """
    validate_output_path(spark, output, mode)
    export = CountedExport(spark, source, layout)
    rejected = is_rejected()
    error_message = format_string(
        f"{layout.name} has a line with a %s: %s", "outcome", "raw_line"
    )
    on_reject = raise_error(error_message) if strict else lit(QUARANTINED)
    output_df = export.lines.filter(col("outcome") != HEADER).select(
        *(when(~rejected, col(name)).alias(name) for name in layout.columns),
        when(rejected, col("raw_line")).alias("raw_line"),
        when(rejected, col("outcome")).alias("reason"),
        when(rejected, on_reject).otherwise(LOADED).alias("status"),
    )
    output_df.write.partitionBy("status").parquet(output, mode=mode)

    stored_df = spark.read.schema(output_df.schema).parquet(output)
    return LoadResult(
        rows=stored_df.filter(col("status") == LOADED).select(*layout.columns),
        quarantine=stored_df.filter(col("status") == QUARANTINED).select(
            "raw_line", "reason"
        ),
        line_counts=export.line_counts(),
    )
