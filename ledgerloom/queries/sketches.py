"""Approximate aggregations that avoid exact per-address counts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import sketches
from ledgerloom.sources.tables import Tables


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct receiving addresses per month, per year and overall."""
    tables = Tables(spark, data_dir)
    return sketches.approx_active_addresses(tables.transactions, tables.vout)


def approx_output_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of output value for each month."""
    tables = Tables(spark, data_dir)
    return sketches.approx_output_quantiles(tables.transactions, tables.vout)


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: addresses that receive a large share of all outputs."""
    return sketches.approx_frequent_addresses(Tables(spark, data_dir).vout)


def approx_donor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct donor addresses for each labelled address."""
    tables = Tables(spark, data_dir)
    labelled_addresses = tables.labels.select("address").distinct()
    return sketches.approx_donor_counts(tables.vout, tables.vin, labelled_addresses)
