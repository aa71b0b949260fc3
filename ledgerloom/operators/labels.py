"""Resolve public address labels, which can contain duplicates and conflicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from ledgerloom.functions.ordering import first_by
from ledgerloom.plans.joins import skew_join, prefilter_join

CHARITY = "charity"


def get_addresses_in_category(labels: DataFrame, category: str) -> DataFrame:
    """Return the distinct addresses with at least one label in ``category``."""
    return labels.filter(col("category") == category).select("address").distinct()


def get_latest_categories(labels: DataFrame) -> DataFrame:
    """Return ``(address, category)`` with the latest non-null category for each address."""
    latest = first_by(["category"], _latest_first_order(), "category").alias("latest")
    categorised = labels.filter(col("category").isNotNull())
    return categorised.groupBy("address").agg(latest).select("address", "latest.*")


def get_unambiguous_categories(labels: DataFrame) -> DataFrame:
    """Return ``(address, category)`` for addresses labelled with exactly one distinct category."""
    return (
        labels.groupBy("address")
        .agg(F.min("category").alias("category"), F.max("category").alias("other"))
        .filter(col("category") == col("other"))
        .drop("other")
    )


def label_wallets(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``owner_name`` and ``category`` from each address's latest label that has an owner.

    Unmatched rows are kept, with nulls in both columns.
    """
    owner_labels, df = prefilter_join(
        labels.filter(col("owner_name").isNotNull()), df, ["address"]
    )
    latest = first_by(
        ["owner_name", "category"], _latest_first_order(), "owner_name", "category"
    )
    owners = owner_labels.groupBy("address").agg(latest.alias("latest"))
    return skew_join(df, owners, ["address"], "left").select(*df.columns, "latest.*")


def _latest_first_order() -> Column:
    return -unix_date("noted_on")
