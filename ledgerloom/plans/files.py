"""Path utilities that use the Hadoop FileSystem API to support any URI scheme."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# How a job handles existing output: fail, overwrite it, or append to it.
SAVE_MODES = ("error", "overwrite", "append")

# Marker file that Spark creates once a directory is completely written.
SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def validate_output_path(spark: SparkSession, path: str, mode: str) -> None:
    """Fail fast if the save mode does not allow writing to the output path.

    ``overwrite`` may replace only previous Spark output, so that a mistyped path cannot delete a
    directory of source data.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {', '.join(SAVE_MODES)}")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if mode == "append" or not file_system.exists(hadoop_path):
        return
    if mode == "error":
        raise FileExistsError(
            f"{path} already exists; use the save mode 'overwrite' to replace it"
        )
    if not glob(spark, f"{escape_glob(path)}/{SUCCESS_MARKER}"):
        if file_system.isFile(hadoop_path) or glob(
            spark, f"{escape_glob(path)}/[^_.]*"
        ):
            raise FileExistsError(
                f"{path} is not the output of a Spark job and is not replaced"
            )
