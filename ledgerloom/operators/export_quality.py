"""Report validation outcomes for raw exports and recover rejected records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    lit,
    posexplode,
    regexp_extract,
    size,
    split,
)

from ledgerloom.functions.parsing import parse_amount, parse_int
from ledgerloom.plans.frames import union_by_name
from ledgerloom.sources.exports import Layout, classify_numbered_lines

# Matches three fields, then two or more members in braces, optionally quoted and space-padded.
_JOINT_OUTPUT_PATTERN = (
    r'^(?:[^,]*+,){3} *+("?)\{([0-9A-Za-z]++(?:,[0-9A-Za-z]++)++)\}\1 *+\z'
)
_MEMBERS_GROUP = 2


def reject_report(exports: Mapping[Layout, DataFrame]) -> DataFrame:
    """Return the line count and first line number for each export and validation outcome."""
    outcomes = (
        classify_numbered_lines(lines, layout).select(
            lit(layout.name).alias("source"), "outcome", "line_no"
        )
        for layout, lines in exports.items()
    )
    return (
        union_by_name(*outcomes)
        .groupBy("source", "outcome")
        .agg(count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )


def recover_joint_outputs(numbered_lines: DataFrame) -> DataFrame:
    """Parse outputs to joint addresses such as ``{a,b,c}`` and explode them to one row per member.

    The loader rejects these lines because the commas in the address produce too many fields. Each
    member's row holds the full value of the output.
    """
    fields = col("fields")
    candidates = numbered_lines.filter(
        col("raw_line").rlike(_JOINT_OUTPUT_PATTERN)
    ).select(
        "line_no",
        split("raw_line", ",", 4).alias("fields"),
        split(
            regexp_extract("raw_line", _JOINT_OUTPUT_PATTERN, _MEMBERS_GROUP), ","
        ).alias("members"),
    )
    outputs = candidates.select(
        "line_no",
        "members",
        get(fields, 0).alias("hash"),
        parse_amount(get(fields, 1)).alias("value_btc"),
        parse_int(get(fields, 2)).alias("n"),
    ).filter(col("value_btc").isNotNull() & col("n").isNotNull())
    return outputs.select(
        "*", posexplode("members").alias("member_index", "member")
    ).select(
        "line_no",
        "member_index",
        "hash",
        "n",
        "value_btc",
        concat(lit("{"), "member", lit("}")).alias("member_address"),
        size("members").alias("member_count"),
    )
