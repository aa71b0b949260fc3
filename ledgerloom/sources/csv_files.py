"""Read and write results as CSV with a header row, for users and downstream tools."""

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import ArrayType, StructField, StructType


def write_csv(rows: DataFrame, path: str, mode: str = "error") -> None:
    """Write a directory of CSV files, serializing vectors and arrays as JSON arrays."""
    rows.select(
        *(_to_csv_column(field).alias(field.name) for field in rows.schema)
    ).write.csv(
        path,
        mode=mode,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read and cast the schema's columns by header name, ignoring order and extra columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # A non-empty nullValue keeps a quoted "" as an empty string instead of null.
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, nullValue="\0"
    )
    return raw_df.select(*(col(field.name).cast(field.dataType) for field in schema))


def _to_csv_column(field: StructField) -> Column:
    column = col(field.name)
    if isinstance(field.dataType, VectorUDT):
        return to_json(vector_to_array(column))
    return to_json(column) if isinstance(field.dataType, ArrayType) else column
