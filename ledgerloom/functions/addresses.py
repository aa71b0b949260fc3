"""Predicates on output addresses and on the outputs that inputs reference."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

UNKNOWN = "unknown"

# Sentinel output reference used by coinbase inputs, which mint new coins.
COINBASE_HASH = "0" * 64
COINBASE_INDEX = -1


def is_target(target: str) -> Column:
    """Return whether ``address`` contains the target (case-sensitive). Never null."""
    return col("address").isNotNull() & col("address").contains(target)


def coalesce_unknown(col_name: str) -> Column:
    """Replace nulls in a string column with ``unknown``, keeping the column name."""
    return coalesce(col_name, lit(UNKNOWN)).alias(col_name)


def is_coinbase() -> Column:
    """Return whether an input is a coinbase input. Never null."""
    return col("vout").eqNullSafe(COINBASE_INDEX)


def references_output() -> Column:
    """Return whether an input references an output, even one missing from the ledger."""
    return col("tx_hash").isNotNull() & (col("vout") >= 0)
