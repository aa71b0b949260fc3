"""Mix sources to target weights by upsampling and downsampling whole documents.

``compute_source_sizes`` totals each source, ``add_sampling_rates`` converts weights to target sizes
and sampling rates, and ``resample_by_source`` emits the documents. The sources table is never
collected to the driver, so it scales to millions of sources.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.llm.corpus import WORD_PATTERN, add_lookup_column, text_or_empty
from ledgerloom.plans.frames import unique_column_name
from ledgerloom.plans.scratch import materialize

SEED = 42


def word_count(column: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(text_or_empty(column), lit(WORD_PATTERN)).cast("long")


def source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return to_json(array(col("source").cast("string")))


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum ``size`` into ``source_size`` for each ``source``, including the null source."""
    total_size = coalesce(F.sum(size), lit(0)).cast("long")
    return docs.groupBy(col("source").cast("string")).agg(
        total_size.alias("source_size")
    )


def add_sampling_rates(sources: DataFrame, scale: float, max_rate: float) -> DataFrame:
    """Add ``target`` and ``rate``, given one row per source with ``source_size`` and ``weight``.

    A budget of ``scale`` times the total size is allocated in proportion to the weights. Each
    target is capped at ``max_rate`` times the source size; the excess is redistributed, or left
    unused if every source is capped. Empty sources and those without a positive weight get 0.
    """
    if scale < 0 or max_rate < 0:
        raise ValueError("scale and max_rate must not be negative")
    sources = materialize(sources)
    size = col("source_size")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_target = size * float(max_rate)

    # Water-filling: raise the allocation per unit of weight until no more sources hit their cap.
    unit_allocation = 0.0
    while True:
        is_capped = (weight > 0) & (max_target <= weight * unit_allocation)
        remaining_budget = F.sum(size) * float(scale) - F.sum(
            when(is_capped, max_target).otherwise(0.0)
        )
        next_allocation = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_allocation is None or next_allocation <= unit_allocation * (1 + 1e-12):
            break
        unit_allocation = next_allocation
    target = least(max_target, weight * unit_allocation)
    rate = coalesce(try_divide(target, size), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def resample_by_source(
    docs: DataFrame, rates: DataFrame, seed: int = SEED
) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``.

    ``rates`` has one ``rate`` per ``source``; sources missing from it are dropped. Sampling hashes
    the seed and ``doc_id``, so it is deterministic, and rows with the same id (including null) get
    the same random value. Input rows are not deduplicated. All columns pass through unchanged.
    """
    rate_col = unique_column_name(docs, "rate")
    copy_col = unique_column_name(docs, "copy")
    with_rates = add_lookup_column(
        docs, rate_col, source_key(), rates.select(source_key(), "rate")
    )
    random_value = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(2**53)
    num_copies = floor(rate_col) + (
        random_value < col(rate_col) - floor(rate_col)
    ).cast("long")
    exploded_copies = explode(array_repeat(lit(True), num_copies.cast("int")))
    return with_rates.withColumn(copy_col, exploded_copies).drop(rate_col, copy_col)
