"""Binary encoding that halves the size of transaction and block hashes for shuffle-heavy joins.

A hash of 64 lowercase hex digits is packed into 32 bytes. Any other string is cast to binary and
padded with one byte if it has 32 or more, so packed values are equal if and only if the original
strings are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    unhex,
    when,
)

# Parquet codec for hashes stored as strings. Spark's default codec cannot compress hex digits.
HASH_COMPRESSION = "zstd"

_HASH_BYTES = 32


def pack_hashes(df: DataFrame, *col_names: str) -> DataFrame:
    """Pack the given string columns as binary, preserving nulls."""

    def pack(text: Column) -> Column:
        return (
            when(text.rlike(r"\A[0-9a-f]{64}\z"), unhex(text))
            .when(octet_length(text) < _HASH_BYTES, text.cast("binary"))
            .otherwise(concat(text.cast("binary"), lit(b"\0")))
        )

    return df.withColumns({name: pack(col(name)) for name in col_names})


def is_hex_hash(packed: Column) -> Column:
    """Return whether a packed value is a hex hash. Packing preserves sort order among these."""
    return length(packed) == _HASH_BYTES


def unpack_hash(packed: Column) -> Column:
    """Decode a packed value to its original string."""
    return (
        when(is_hex_hash(packed), lower(F.hex(packed)))
        .when(length(packed) < _HASH_BYTES, packed.cast("string"))
        .otherwise(packed.substr(lit(1), length(packed) - 1).cast("string"))
    )
