"""Read and write text as DataFrames of lines. A directory is one dataset, in file name order."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, monotonically_increasing_id, when

from ledgerloom.functions.hashes import HASH_COMPRESSION
from ledgerloom.plans.files import escape_glob
from ledgerloom.plans.frames import create_literal_df, union_by_name
from ledgerloom.plans.joins import skew_join
from ledgerloom.plans.scratch import materialize, prepare_shuffle_reuse

_BYTE_ORDER_MARK = "\ufeff"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob pattern into one ``raw_line`` row per line."""
    return spark.read.text(path).toDF("raw_line")


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line in file name order, or None if the input is empty.

    Calling ``first()`` on the whole dataset is unreliable: Spark reads the largest file first.
    """
    for file_uri in sorted(spark.read.text(path).inputFiles()):
        first_split = spark.read.text(escape_glob(unquote(file_uri))).filter(
            "_metadata.file_block_start = 0"
        )
        if line := first_split.first():
            return line.value
    return None


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``(line_no, raw_line)``, numbered from 1, without a global sort.

    Lines are numbered within each file split, then offset by the line count of preceding splits.
    Only the offset calculation, which has one row per split, runs in a single partition.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path).select(
            *(f"_metadata.{name}" for name in split_keys),
            monotonically_increasing_id().alias("position"),
            col("value").alias("raw_line"),
        ),
        compression=HASH_COMPRESSION,
    )
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("size"), F.max("position").alias("end")
    )
    offset = F.sum("size").over(Window.orderBy(*split_keys)) - col("end")
    split_offsets = materialize(split_stats.select(*split_keys, offset.alias("shift")))
    return skew_join(lines, split_offsets, split_keys).select(
        (col("position") + col("shift")).alias("line_no"), "raw_line"
    )


def write_lines(numbered_lines: DataFrame, path: str, order: str = "all") -> None:
    """Write numbered lines back to text files.

    ``order`` controls which lines keep their position: ``all``, only the ``first``, or ``none``.
    Only ``all`` requires a global sort.
    """
    lines = numbered_lines
    if order == "all":
        lines = lines.orderBy("line_no")
    elif order == "first":
        head_rows = lines.orderBy("line_no").take(1)
        remaining_lines = lines.filter(
            ~col("line_no").isin([line.line_no for line in head_rows])
        )
        lines = union_by_name(
            create_literal_df(lines.sparkSession, head_rows, lines.schema.toDDL()),
            remaining_lines,
        )
    elif order != "none":
        raise ValueError("order must be 'all', 'first' or 'none'")
    write_text(lines, path)


def write_text(lines: DataFrame, path: str, mode: str = "error") -> None:
    """Write each ``raw_line`` so that ``scan_lines`` reads it back unchanged.

    The reader strips a byte-order mark (BOM) from the start of a file, so an extra BOM is prepended
    when a file's first line already starts with one.
    """
    # The lower 33 bits of this ID are the row index within a task, and each task writes one file.
    # Without ``prepare_shuffle_reuse``, Spark would assign IDs to literal rows before partitioning.
    is_first_in_file = monotonically_increasing_id() % 2**33 == 0
    needs_bom = is_first_in_file & col("raw_line").startswith(_BYTE_ORDER_MARK)
    escaped_line = concat(when(needs_bom, _BYTE_ORDER_MARK).otherwise(""), "raw_line")
    prepare_shuffle_reuse(lines).select(escaped_line).write.option(
        "maxRecordsPerFile", 0
    ).mode(mode).text(path)
