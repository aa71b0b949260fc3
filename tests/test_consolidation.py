"""Tests for merging backfills into a stored ledger. The ledger and exports are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from ledgerloom.cli import main
from ledgerloom.jobs.consolidation import consolidate_ledger, quarantine_table
from ledgerloom.operators.ledger import coin_histories
from ledgerloom.queries.activity import count_by_month
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import Tables
from tests.comparison import assert_same_rows
from tests.ledgers import write_tables

# "b" has its timestamp updated twice and conflicts with "c", which spends the same output earlier.
FIRST_BACKFILL = {
    "transactions": [
        "header",
        "b,B1,500,1,1",
        "b,B2,300,1,1",
        "c,B2,250,1,1",
        "c,B2,soon,1,1",
    ],
    "vout": ["b,1,0,{old}", "b,4,0,{B}", "c,2,0,", "c,2"],
    "vin": ["b,a,0", "c,a,0", "c,a,0"],
    "blocks": ["header", "7,B2,300,1", "2,B2,300,1"],
}
EXPECTED_AFTER_FIRST = [
    ("a", 0, "{A}", 5, 100, 1, 3, "c", 250),
    ("a", 1, None, None, 100, 1, 0, None, None),
    ("b", 0, "{B}", 4, 300, 2, 0, None, None),
    ("c", 0, "", 2, 250, 2, 0, None, None),
]
EXPECTED_REJECTS = [
    ("tx_lines", 5, "c,B2,soon,1,1", "bad_value"),
    ("vout_lines", 4, "c,2", "field_count"),
]
SECOND_BACKFILL = {
    "transactions": [],
    "vout": ["c,3,0,{C}"],
    "vin": ["d,b,0"],
    "blocks": [],
}
EXPECTED_AFTER_SECOND = [
    *EXPECTED_AFTER_FIRST[:2],
    ("b", 0, "{B}", 4, 300, 2, 1, "d", None),
    ("c", 0, "{C}", 3, 250, 2, 0, None, None),
]


@pytest.fixture
def loaded(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        ledger_tx=[
            ("a", "B1", 100, 1, 2),
            ("a", "B0", None, 1, 2),
            ("b", "B1", 200, 1, 1),
        ],
        ledger_vout=[*[("a", Decimal(5), 0, "{A}")] * 2, ("a", None, 1, None)],
        ledger_vin=[
            ("b", "a", 0),
            ("b", "a", 0),
            ("b", None, None),
            ("absent", "a", 0),
        ],
        ledger_blocks=[(1, "B1", 100, 1.0)] * 2,
    )
    return Tables(spark, data_dir)


def write_exports(export_dir, backfill):
    export_dir.mkdir()
    for name, lines in backfill.items():
        (export_dir / name).write_text("".join(f"{line}\n" for line in lines))
    return {name: str(export_dir / name) for name in backfill}


def build_coin_histories(tables):
    return coin_histories(tables.transactions, tables.vout, tables.vin, tables.blocks)


def test_backfills_accumulate_and_are_visible_to_downstream_jobs(
    spark, loaded, tmp_path, capsys
):
    for name, backfill in {"first": FIRST_BACKFILL, "second": SECOND_BACKFILL}.items():
        paths = write_exports(tmp_path / name, backfill)
        options = {**paths, "data": loaded.folder, "store": loaded.folder}
        main(
            [
                "consolidate-ledger",
                *(f"--{key}={value}" for key, value in options.items()),
            ]
        )
        summary = json.loads(capsys.readouterr().out)
        assert summary["quarantined"] == {"tx_lines": 1, "vout_lines": 1}
    assert_same_rows(build_coin_histories(loaded), EXPECTED_AFTER_SECOND)
    assert ("b", None, None) in loaded.vin.collect()
    assert_same_rows(count_by_month(spark, loaded.folder), [("1970-01", 3)])


def test_rerun_recovers_from_failure_between_table_upserts(
    spark, loaded, tmp_path, monkeypatch
):
    paths = write_exports(tmp_path / "first", FIRST_BACKFILL)
    store_dir = str(tmp_path / "store")
    original_upsert = KeyedTable.upsert

    def fail_on_vout_upsert(table, df):
        if table.path.endswith("ledger_vout") and table.exists():
            raise InterruptedError
        original_upsert(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_vout_upsert)
        consolidate_ledger(loaded, store_dir, **paths)
    assert_same_rows(
        build_coin_histories(consolidate_ledger(loaded, store_dir, **paths)),
        EXPECTED_AFTER_FIRST,
    )
    assert_same_rows(quarantine_table(spark, store_dir).read(), EXPECTED_REJECTS)


def test_missing_export_fails_before_any_write(loaded, tmp_path):
    paths = write_exports(tmp_path / "first", FIRST_BACKFILL) | {
        "blocks": str(tmp_path / "mistyped")
    }
    with pytest.raises(AnalysisException):
        consolidate_ledger(loaded, str(tmp_path / "store"), **paths)
    assert not (tmp_path / "store").exists()
