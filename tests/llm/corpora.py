"""Small test corpora. All words, sites and malformed texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.plans.frames import create_literal_df

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SCHEMAS = {"documents": DOCUMENT_SCHEMA, "labels": "doc_id long, quality int"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "It's 3.14, isn't it?  We'LL see...\n\n\tDone , . ",
    "Ünï cödé é, e\u0301. J\u030c ΟΔΟΣ İ 日本語 🙂🙂 \u00a0 x\u2003 y\u0085 z\x1c w\x00 \ufeff",
    "<|endoftext|> a<|startoftext|>b",
    "x" * 30_000,
]

_SYLLABLES = "ba de ki lo mu na pe ri so tu val wen xor yul zam".split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate a deterministic sequence of synthetic words that differs for each seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def create_text_df(spark: SparkSession, rows) -> DataFrame:
    return create_literal_df(spark, rows, TEXT_SCHEMA)


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names need quoting or may collide with an operator's internal columns."""
    return df.select(
        "*", *(lit("clutter").alias(name) for name in ("a.b", "_digest", *column_names))
    )


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        schema = StructType.fromDDL(_SCHEMAS[name])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def find_connected_components(nodes, edges) -> dict[int, int]:
    """Find connected components by propagating the minimum label along edges until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
