"""Read and write text files with one tuple per line, such as ``('2009-01', 186)``.

Each line is a Python literal: strings and dates are quoted, numbers are not, and null is ``None``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from ledgerloom.sources.text import scan_lines

_NONE = "None"
_BACKSLASH = "\\"

# Escape sequences for quoted strings. Backslashes are handled separately.
_ESCAPES = {"'": r"\'", "\n": r"\n", "\r": r"\r", "\t": r"\t", "\0": r"\x00"}

# Matches one tuple item: a single- or double-quoted string, or an unquoted token.
_ITEM_PATTERN = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^\s(),'"]++"""


def write_tuple_text(rows: DataFrame, path: str, mode: str = "error") -> None:
    """Write rows as tuple literals. Sort order is preserved across part files in name order."""
    items = [coalesce(_format_field(field), lit(_NONE)) for field in rows.schema]
    suffix = ",)" if len(items) == 1 else ")"
    line = concat(lit("("), concat_ws(", ", *items), lit(suffix))
    rows.select(line).write.mode(mode).text(path)


def read_tuple_text(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Parse tuple literals using ``schema``. A line that does not match it fails the job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    items = col("items")
    schema_error = raise_error(
        concat(lit(f"not a tuple of {schema.simpleString()}: "), "raw_line")
    )

    def parse_field(index: int, field: StructField) -> Column:
        item = get(items, index)
        is_string = isinstance(field.dataType, StringType)
        unquoted = _unquote(item) if is_string else btrim(item, lit("'\""))
        value = coalesce(unquoted.try_cast(field.dataType), schema_error)
        return when(size(items) != len(schema), schema_error).when(item != _NONE, value)

    return (
        scan_lines(spark, path)
        .filter(col("raw_line") != "")
        .withColumn("items", regexp_extract_all("raw_line", lit(_ITEM_PATTERN), 0))
        .select(
            *(
                parse_field(index, field).alias(field.name)
                for index, field in enumerate(schema)
            )
        )
    )


def _format_field(field: StructField) -> Column:
    text = col(field.name).cast("string")
    if isinstance(field.dataType, DecimalType):
        return regexp_replace(text, r"(\.[0-9]+?)0+\z", "$1")
    if isinstance(field.dataType, NumericType):
        return text
    if isinstance(field.dataType, StringType):
        text = replace(text, lit(_BACKSLASH), lit(_BACKSLASH * 2))
        for character, escape in _ESCAPES.items():
            text = replace(text, lit(character), lit(escape))
    return concat(lit("'"), text, lit("'"))


def _unquote(item: Column) -> Column:
    def unescape(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    unquoted = substring(item, lit(2), length(item) - 2)
    # Split on escaped backslashes first so that they do not escape the next character.
    unescaped = array_join(transform(split(unquoted, r"\\\\"), unescape), _BACKSLASH)
    return (
        when(~item.startswith("'") & ~item.startswith('"'), item)
        .when(item.contains(_BACKSLASH), unescaped)
        .otherwise(unquoted)
    )
