"""Classify addresses by owner category using behavioural features."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log10,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.functions.addresses import is_coinbase
from ledgerloom.functions.dates import SECONDS_PER_DAY
from ledgerloom.models.price import DEFAULT_SEED
from ledgerloom.operators import ledger
from ledgerloom.operators.labels import get_unambiguous_categories
from ledgerloom.plans.frames import union_by_name
from ledgerloom.plans.joins import skew_join
from ledgerloom.plans.scratch import materialize, scratch_path

_TRAINING_ROWS_PER_PARTITION = 100_000
_MIN_TRAINING_PARTITIONS = 8

# Fill value for missing features, such as the spending features of an address that never spent.
# It lies outside every feature's range, so trees can split on it.
_MISSING_SENTINEL = -1e6


def address_behaviour(
    vout: DataFrame, vin: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute numeric receiving and spending features, with one row per ``address``."""
    outputs = ledger.reusable_outputs(vout, "address", "value_btc")
    movements = union_by_name(
        ledger.key_outputs_by_txid(outputs).withColumn("is_spend", lit(False)),
        ledger.spent_outputs(vin, outputs).withColumn("is_spend", lit(True)),
    )
    tx_stats = _aggregate_transaction_stats(outputs, vin, transactions)
    features = (
        coalesce(feature.cast("double"), lit(_MISSING_SENTINEL)).alias(name)
        for name, feature in _behaviour_features().items()
    )
    return (
        skew_join(ledger.filter_outputs_with_address(movements), tx_stats, ["txid"])
        .groupBy("address")
        .agg(*features)
    )


def classify_addresses(
    vout: DataFrame,
    vin: DataFrame,
    transactions: DataFrame,
    labels: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict every address's category with a random forest on ``address_behaviour``.

    The model trains on addresses with unambiguous labels (``known_category``). A random 20% of
    them (``is_test``) are held out for evaluation.
    """
    known_df = get_unambiguous_categories(labels).withColumnRenamed(
        "category", "known_category"
    )
    is_known = col("known_category").isNotNull()
    is_held_out = pmod(xxhash64(lit(seed), "address"), lit(5)) == 0
    addresses = materialize(
        address_behaviour(vout, vin, transactions)
        .join(known_df, "address", "left")
        .withColumn("is_test", is_known & is_held_out)
    )
    predictions = _predict(
        addresses.filter(is_known & ~col("is_test")), addresses, seed
    )
    return predictions.select(
        "address", "known_category", "is_test", "predicted_category"
    )


def _predict(train: DataFrame, addresses: DataFrame, seed: int) -> DataFrame:
    num_rows = train.count()
    if not num_rows:
        return addresses.withColumn("predicted_category", lit(None).cast("string"))
    # Partitioning and sort order depend only on the data, so training is reproducible on any cluster.
    num_partitions = max(
        _MIN_TRAINING_PARTITIONS, math.ceil(num_rows / _TRAINING_ROWS_PER_PARTITION)
    )
    partitioned_df = train.repartition(num_partitions, "address").sortWithinPartitions(
        "address"
    )
    indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(train)
    assembler = VectorAssembler(
        inputCols=list(_behaviour_features()), outputCol="features"
    )
    forest = RandomForestClassifier(
        numTrees=30, maxDepth=8, seed=seed, probabilityCol="", rawPredictionCol=""
    )
    # Save and reload the model to drop its training summary. The summary references the
    # SparkSession, which cannot always be serialized into tasks.
    path = scratch_path(train.sparkSession, "model")
    Pipeline(stages=[assembler, forest]).fit(indexer.transform(partitioned_df)).save(
        path
    )
    model = PipelineModel.load(path)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return label_converter.transform(model.transform(addresses))


def _aggregate_transaction_stats(
    outputs: DataFrame, vin: DataFrame, transactions: DataFrame
) -> DataFrame:
    combined_df = union_by_name(
        ledger.key_outputs_by_txid(outputs).select("txid", "n", "value_btc"),
        vin.distinct().select("txid", is_coinbase().alias("mints")),
        transactions.select(col("tx_hash").alias("txid"), "tx_time"),
    )
    return combined_df.groupBy("txid").agg(
        count("n").alias("outputs"),
        F.sum("value_btc").cast("double").alias("volume"),
        count("mints").alias("inputs"),
        (count_if("mints") > 0).cast("int").alias("mints"),
        floor(F.min("tx_time") / SECONDS_PER_DAY).alias("day"),
    )


def _behaviour_features() -> dict[str, Column]:
    """Return the feature aggregations over an address's received and spent outputs.

    Only integer values are averaged, so floating-point results do not depend on row order.
    """

    def when_received(value: Column) -> Column:
        return when(~col("is_spend"), value)

    def when_spent(value: Column) -> Column:
        return when(col("is_spend"), value)

    amount, day = col("value_btc"), col("day")
    inputs = col("inputs")
    outputs = col("outputs")
    log_amount = F.round(10 * log10(amount.cast("double") + 1e-8))
    percent_of_volume = F.round(100 * try_divide(amount.cast("double"), "volume"))
    return {
        "receipts": count(when_received(outputs)),
        "share_spent": try_divide(
            count(when_spent(outputs)), count(when_received(outputs))
        ),
        "share_minted": avg(when_received(col("mints"))),
        "mean_size": avg(when_received(log_amount)),
        "least_amount": F.min(amount),
        "greatest_amount": F.max(amount),
        "share_in_hundredths": avg(
            when_received((amount == F.round(amount, 2)).cast("int"))
        ),
        "share_in_ten_thousandths": avg(
            when_received((amount == F.round(amount, 4)).cast("int"))
        ),
        "percent_of_paying_volume": avg(when_received(percent_of_volume)),
        "paying_inputs": avg(when_received(inputs)),
        "paying_outputs": avg(when_received(outputs)),
        "percent_of_spending_volume": avg(when_spent(percent_of_volume)),
        "spending_inputs": avg(when_spent(inputs)),
        "spending_outputs": avg(when_spent(outputs)),
        "first_day": F.min(day),
        "active_days": F.max(day) - F.min(day),
        "days_held": avg(when_spent(day)) - avg(when_received(day)),
    }
