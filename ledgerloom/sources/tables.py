"""Readers for the ledger and market data Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerloom.sources.keyed_table import KeyedTable

TRANSACTION_SCHEMA = "tx_hash string, block_hash string, tx_time bigint, input_count int, output_count int"
OUTPUT_SCHEMA = "hash string, value_btc decimal(16,8), n int, address string"
INPUT_SCHEMA = "txid string, tx_hash string, vout int"
BLOCK_SCHEMA = "height bigint, block_hash string, block_time bigint, difficulty double"
PRICE_SCHEMA = "price_date date, adj_close_usd double, volume_usd bigint"
FX_RATE_SCHEMA = "rate_date date, gbp_per_usd decimal(8,4)"
LABEL_SCHEMA = "address string, owner_name string, category string, noted_on date"
LINE_SCHEMA = "line_no bigint, raw_line string"

# The schema of each ledger table and its unique key after consolidation.
_LEDGER_TABLES = {
    "ledger_tx": (TRANSACTION_SCHEMA, ["tx_hash"]),
    "ledger_vout": (OUTPUT_SCHEMA, ["hash", "n"]),
    "ledger_vin": (INPUT_SCHEMA, ["txid", "tx_hash", "vout"]),
    "ledger_blocks": (BLOCK_SCHEMA, ["block_hash"]),
}

# Values of the ``status`` partition column written by ``jobs.loading``.
LOADED = "loaded"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in a directory, each a file or subdirectory named ``<table>.parquet``.

    Quarantined rows are filtered out of ledger tables written by the loader. If
    ``jobs.consolidation`` maintains a version under ``<table>``, that version takes precedence.
    Schemas are explicit, so opening a table triggers no Spark job unless it had a large backfill.
    """

    spark: SparkSession
    folder: str

    @property
    def transactions(self) -> DataFrame:
        """Transactions. A hash may appear more than once, possibly with different timestamps."""
        return self._read_ledger("ledger_tx")

    @property
    def vout(self) -> DataFrame:
        """Outputs, keyed by transaction ``hash`` and index ``n``. Repeated keys are duplicates."""
        return self._read_ledger("ledger_vout")

    @property
    def vin(self) -> DataFrame:
        """Inputs: transaction ``txid`` spends the output at index ``vout`` of ``tx_hash``."""
        return self._read_ledger("ledger_vin")

    @property
    def blocks(self) -> DataFrame:
        """Blocks. Rows with the same ``block_hash`` are duplicates."""
        return self._read_ledger("ledger_blocks")

    @property
    def prices(self) -> DataFrame:
        """Prices, one row per ``date``: ``value_usd`` (adjusted close), ``market_volume_usd``."""
        return self._read("prices", PRICE_SCHEMA).select(
            col("price_date").alias("date"),
            col("adj_close_usd").alias("value_usd"),
            col("volume_usd").alias("market_volume_usd"),
        )

    @property
    def fx_rates(self) -> DataFrame:
        """Exchange rates (``gbp_per_usd``), one row per ``date``."""
        return self._read("fx_rates", FX_RATE_SCHEMA).withColumnRenamed(
            "rate_date", "date"
        )

    @property
    def labels(self) -> DataFrame:
        """Public address ownership labels, which may contain duplicates and conflicts."""
        return self._read("wallet_labels", LABEL_SCHEMA)

    def lines(self, name: str) -> DataFrame:
        """Read a raw export archived as a table of numbered lines."""
        return self._read(name, LINE_SCHEMA)

    def consolidated(self, name: str) -> KeyedTable:
        """Return the consolidated ledger table that backfills update. It may not exist yet."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", *_LEDGER_TABLES[name], bulk=True
        )

    def _read_ledger(self, name: str) -> DataFrame:
        table = self.consolidated(name)
        return table.read() if table.exists() else self._read(name, table.schema)

    def _read(self, name: str, schema_ddl: str) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
        if "status" in df.columns:
            df = df.filter(col("status") == LOADED)
        return df.selectExpr(*schema.names)
