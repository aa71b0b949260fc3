"""End-to-end tests for the batch jobs, using synthetic exports small enough to verify by hand."""

import json
import os
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from ledgerloom.cli import main
from ledgerloom.jobs import maintenance
from ledgerloom.models.price import LINEAR_FEATURES
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import Tables
from tests.comparison import assert_same_rows, read_part_file_lines
from tests.ledgers import to_epoch_seconds, write_tables

EXPORTS = {
    # Timestamps on both sides of each boundary, a duplicate header and a line missing a field.
    "transactions": """tx_hash,block,time,inputs,outputs
t0,b0,1230767999,1,1
t1,b1,1230768000,1,2
t2,b2,1230854399,,
tx_hash,block,time,inputs,outputs
t3,b3,1233446400,2,3
t4,b4,1420070399,2,1
t5,b5,1420070400,1,1
t6,b3,1233446401,1
""",
    # t3 pays {W} twice and has a change output, t5 pays a joint address, and t9 has no transaction.
    "vout": """hash,value,n,address
t0,1.0,0,{Z}
t1,10.0,0,{A}
t1,4.0,1,{B}
t2,6.0,0,{C}
t3,2.0,0,{W}
t3,3.0,1,{W}
t3,11.0,2,{A}
t4,4.0,0,{W}
t5,1.0,0,{W,X}
t9,7.0,0,{Q}
""",
    # No header, a zero-padded index, an unknown output and a line missing a field.
    "vin": "t3,t1,0\nt3,t2,0\nt4,t1,01\nt4,t8,0\nt5,t0,0\nt5,t0\n",
    # Two blocks on one day, none on 2014-12-31, and a line missing a field.
    "blocks": """height,hash,time,difficulty
0,b0,1230767999,1.0
1,b1,1230768000,1.0
2,b2,1230854399,2.0
3,b3,1233446400,4.0
5,b5,1420070400,8.0
6,b6,1420070401
""",
    "prices": """Date,Open,High,Low,Close,Adj Close,Volume
2009-01-01,1,2,0.5,1.5,1.25,100
2009-02-01,2,3,1.5,2.5,2.25,200
2009-03-01,null,null,null,null,null,null
""",
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns the summary."""
    for name, content in EXPORTS.items():
        (tmp_path / name).write_text(content)

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_monthly_activity(run, tmp_path):
    counts = run("monthly-activity --transactions @transactions --output @out")
    assert read_part_file_lines(tmp_path / "out") == [
        "('2009-01', 2)",
        "('2009-02', 1)",
        "('2014-12', 1)",
    ]
    assert counts == {
        "tx_lines": {"ok": 6, "header": 2, "field_count": 1, "bad_value": 0}
    }


def test_replacing_existing_output_requires_overwrite_mode(run, tmp_path):
    command = (
        "monthly-activity --transactions @transactions --output @out --first-month"
    )
    run(f"{command} 2014-12")
    with pytest.raises(SystemExit, match="already exists"):
        run(f"{command} 2009-01")
    assert read_part_file_lines(tmp_path / "out") == ["('2014-12', 1)"]
    run(f"{command} 2008-12 --last-month 2008-12 --mode overwrite")
    assert read_part_file_lines(tmp_path / "out") == ["('2008-12', 1)"]


@pytest.mark.parametrize("output", ["@", "@vout"])
def test_source_files_are_never_overwritten(run, tmp_path, output):
    with pytest.raises(SystemExit, match="not the output of a Spark job"):
        run(
            f"monthly-activity --transactions @transactions --output {output} --mode overwrite"
        )
    assert (tmp_path / "vout").read_text() == EXPORTS["vout"]


def test_top_donors_count_inputs_once_per_target_output(run, tmp_path):
    counts = run("top-donors --vout @vout --vin @vin --target {W} --output @all")
    assert read_part_file_lines(tmp_path / "all") == [
        "('{A}', 20.0)",
        "('{C}', 12.0)",
        "('{B}', 4.0)",
    ]
    assert counts == {
        "vout_lines": {"ok": 9, "header": 0, "field_count": 1, "bad_value": 1},
        "vin_lines": {"ok": 5, "header": 0, "field_count": 1, "bad_value": 0},
    }
    run("top-donors --vout @vout --vin @vin --target {W} --top 1 --output @one")
    assert read_part_file_lines(tmp_path / "one") == ["('{A}', 20.0)"]


def test_line_counts_are_reported_when_target_has_no_donors(run, tmp_path):
    counts = run("top-donors --vout @vout --vin @vin --target {w} --output @out")
    assert read_part_file_lines(tmp_path / "out") == []
    assert (counts["vout_lines"]["ok"], counts["vin_lines"]["ok"]) == (9, 5)


def test_daily_features_feed_model_table_and_price_models(run, tmp_path):
    source_args = "--transactions @transactions --blocks @blocks --vout @vout"
    counts = run(f"daily-features {source_args} --output @features")
    assert [export["ok"] for export in counts.values()] == [6, 5, 9]
    assert read_part_file_lines(tmp_path / "features") == [
        "('2008-12-31', 1, 1.0, 1.0, 1, 1.0)",
        "('2009-01-01', 2, 20.0, 1.5, 2, 3.0)",
        "('2009-02-01', 1, 16.0, 4.0, 1, 4.0)",
    ]
    run(
        f"daily-features {source_args} --first-day 2009-01-01 --last-day 2009-01-01 --output @day"
    )
    assert read_part_file_lines(tmp_path / "day") == [
        "('2009-01-01', 2, 20.0, 1.5, 2, 3.0)"
    ]

    assert run("model-table --features @features --prices @prices --output @table") == {
        "rows": 2
    }
    header, *rows = read_part_file_lines(tmp_path / "table")
    assert header.startswith("date,number_transactions,") and header.endswith(
        ",value_usd"
    )
    assert rows == [
        "2009-01-01,2,20.0,1.5,2,3.0,1.25",
        "2009-02-01,1,16.0,4.0,1,4.0,2.25",
    ]

    report = run(
        "price-models --features @features --prices @prices --seed 7 --output @models"
    )
    assert len(report["linear_weights"]) == 6
    assert [errors["model"] for errors in report["test_errors"]] == ["linear", "forest"]


def test_dated_output_values_can_be_appended(run, tmp_path):
    command = (
        "dated-output-values --transactions @transactions --vout @vout --output @out"
    )
    run(command)
    run(f"{command} --mode append")
    lines = read_part_file_lines(tmp_path / "out")
    assert len(lines) == 16 and lines.count("('2014-12-31', 4.0)") == 2


def test_reports_rejected_line_numbers_and_recovers_joint_outputs(run, tmp_path):
    assert run("reject-report --kind vout --source @vout") == {
        "bad_value": {"lines": 1, "first_line": 1},
        "ok": {"lines": 9, "first_line": 2},
        "field_count": {"lines": 1, "first_line": 10},
    }
    run("recover-joint-outputs --vout @vout --format tuples --output @out")
    assert read_part_file_lines(tmp_path / "out") == [
        "(10, 0, 't5', 0, 1.0, '{W}', 2)",
        "(10, 1, 't5', 0, 1.0, '{X}', 2)",
    ]


def test_load_quarantines_malformed_lines_with_reason(run, spark, tmp_path):
    run("load --kind vout --source @vout --output @data/ledger_vout.parquet")
    loaded_rows = Tables(spark, f"{tmp_path}/data").vout.collect()
    assert len(loaded_rows) == 9 and ("t3", 11, 2, "{A}") in loaded_rows
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/data/ledger_vout.parquet/status=quarantined"
    )
    assert_same_rows(
        quarantine_df.select("raw_line", "reason"),
        [("hash,value,n,address", "bad_value"), ("t5,1.0,0,{W,X}", "field_count")],
    )


def test_strict_load_commits_nothing_on_malformed_line(run, tmp_path):
    with pytest.raises(PySparkException, match="6,b6,1420070401"):
        run("load --kind blocks --source @blocks --output @failed --strict")
    assert not list(tmp_path.glob("failed/status=*"))
    (tmp_path / "clean").write_text("header\n0,b0,5,1.0\nheader\n")
    counts = run("load --kind blocks --source @clean --output @loaded --strict")
    assert counts["block_lines"] == {
        "ok": 1,
        "header": 2,
        "field_count": 0,
        "bad_value": 0,
    }


@pytest.fixture
def loaded_ledger(tmp_path):
    """Write a ledger where the export changes t1's date, emptying its old day, and matches t2."""
    write_tables(
        tmp_path / "data",
        ledger_tx=[
            ("t1", "old", to_epoch_seconds("2010-05-05"), 1, 1),
            ("t2", "b2", 1230854399, 1, 1),
            ("t7", "b7", to_epoch_seconds("2011-07-07"), 1, 1),
        ],
        ledger_vout=[
            ("t1", Decimal(500), 0, "{A}"),
            ("t1", Decimal(100), 5, "{A}"),
            ("t7", Decimal(3), 0, "{A}"),
        ],
    )


def test_merge_transactions_is_idempotent(run, spark, tmp_path, loaded_ledger):
    command = (
        "merge-transactions --data @data --transactions @transactions --table @stored"
    )
    table = maintenance.transaction_table(spark, f"{tmp_path}/stored")
    assert run(command) == {"inserted": 4, "updated": 1, "unchanged": 1}
    merged_rows = table.read().collect()
    assert len(merged_rows) == 7 and ("t1", "b1", 1230768000, 1, 2) in merged_rows
    assert run(command) == {"unchanged": 6}
    assert_same_rows(table.read(), merged_rows)


def test_backfill_rewrites_only_affected_dates(run, spark, tmp_path, loaded_ledger):
    expected = [
        (date(2008, 12, 31), 1, 1),
        (date(2009, 1, 1), 2, 10 + 4 + 100 + 6),
        (date(2009, 2, 1), 1, 16),
        (date(2011, 7, 7), 1, 3),
        (date(2014, 12, 31), 1, 4),
        (date(2015, 1, 1), 1, 0),
    ]
    backfill_args = "--transactions @transactions --vout @vout"
    for _ in range(2):
        run(f"refresh-daily-volume --data @data {backfill_args} --table @v")
        assert_same_rows(
            maintenance.daily_volume_table(spark, f"{tmp_path}/v").read(), expected
        )
    rewritten_dates = {
        row.date for row in spark.read.parquet(f"{tmp_path}/v/*changes*").collect()
    }
    assert (
        date(2010, 5, 5) in rewritten_dates and date(2011, 7, 7) not in rewritten_dates
    )


@pytest.mark.parametrize(
    "stop_before", ["backfilled-transactions", "backfilled-outputs"]
)
def test_backfills_accumulate_after_interrupted_run(
    run, spark, tmp_path, monkeypatch, stop_before
):
    day = date(2012, 3, 4)
    other_day = date(2012, 9, 9)
    write_tables(
        tmp_path / "data",
        ledger_tx=[
            ("old", "b", to_epoch_seconds(day), 1, 1),
            ("moved", "b", to_epoch_seconds(day), 1, 1),
        ],
        ledger_vout=[("old", Decimal(1), 0, "{A}"), ("moved", Decimal(5), 0, "{A}")],
    )

    def run_backfill(tx_dates, tx_values):
        tx_lines = "".join(
            f"{txid},b,{to_epoch_seconds(tx_date)},1,1\n"
            for txid, tx_date in tx_dates.items()
        )
        (tmp_path / "tx").write_text(f"header\n{tx_lines}")
        vout_lines = "".join(f"{txid},{btc},0,x\n" for txid, btc in tx_values.items())
        (tmp_path / "out").write_text(vout_lines)
        run(
            "refresh-daily-volume --data @data --transactions @tx --vout @out --table @v"
        )
        return maintenance.daily_volume_table(spark, f"{tmp_path}/v").read()

    def upsert_or_fail(table, *args, original_upsert=KeyedTable.upsert, **kwargs):
        if table.path.endswith(stop_before):
            raise RuntimeError("power cut")
        original_upsert(table, *args, **kwargs)

    assert_same_rows(
        run_backfill({"a": day, "moved": other_day}, {"a": 10}),
        [(day, 2, 11), (other_day, 1, 5)],
    )
    second_backfill = {"b": day}, {"b": 100, "moved": 7}
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(KeyedTable, "upsert", upsert_or_fail)
        run_backfill(*second_backfill)
    assert_same_rows(run_backfill(*second_backfill), [(day, 3, 111), (other_day, 1, 7)])


def test_unspent_outputs_are_written_as_of_cutoff(run, spark, tmp_path, loaded_ledger):
    run("unspent-outputs --data @data --cutoff 2010-05-06 --output @out")
    snapshot_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(snapshot_df, [("t1", 0, "{A}", 500, 1), ("t1", 5, "{A}", 100, 1)])


def test_named_query_accepts_address_only_if_supported(run, tmp_path, loaded_ledger):
    run(
        "query --name outputs_to_address --data @data --address {A} --format tuples --output @out"
    )
    assert "('t7', 3.0, 0, '{A}')" in read_part_file_lines(tmp_path / "out")
    with pytest.raises(SystemExit, match="takes no --address"):
        run("query --name usage_trend --data @data --address {A} --output @other")


def test_named_query_accepts_settings_and_requires_explicit_address(
    run, tmp_path, sample_dir
):
    query = f"query --name labelled_top_donors --data {sample_dir} --format tuples --output @out"
    with pytest.raises(SystemExit, match="needs --address"):
        run(query)
    with pytest.raises(SystemExit, match="cannot set depth=3; settings: k"):
        run(f"{query} --address Give --set depth=3")
    run(f"{query} --address Give --set k=3")
    assert len(read_part_file_lines(tmp_path / "out")) == 3


def test_both_models_train_on_extra_feature_column(run, tmp_path):
    rows = [
        ["date", *LINEAR_FEATURES, "mood", "value_usd"],
        [date(2012, 1, 1), *[1] * 5, "", 5],
    ]
    rows += [
        [date(2013, 1, 1) + timedelta(n), *[1] * 5, n % 9, n % 9 * 7] for n in range(90)
    ]
    (tmp_path / "table.csv").write_text(
        "".join(",".join(map(str, row)) + "\n" for row in rows)
    )
    model_args = "--feature mood --linear penalty=0 --forest trees=10"
    report = run(f"table-models --examples @table.csv {model_args} --output @models")
    assert report["linear_weights"]["mood"] == pytest.approx(7)
    assert all(errors["r2"] > 0.9 for errors in report["test_errors"])


def test_saved_models_can_be_reloaded_for_scoring(run, tmp_path, sample_dir):
    run(f"train-models --data {sample_dir} --models @models")
    assert (
        run(f"score-models --data {sample_dir} --models @models --output @out")["rows"]
        > 0
    )
    assert (
        read_part_file_lines(tmp_path / "out")[0]
        == "date,value_usd,linear_prediction,forest_prediction"
    )


def test_stream_ingests_new_files_regardless_of_modification_time(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    for day in ("2015-01-01", "2009-01-01"):
        (tmp_path / "inbox" / day).write_text(EXPORTS["transactions"])
        os.utime(
            tmp_path / "inbox" / day, (to_epoch_seconds(day), to_epoch_seconds(day))
        )
        run("stream-monthly-activity --transactions @inbox --table @live")
    run("export-table --table @live/table --format tuples --output @out")
    months = sorted(read_part_file_lines(tmp_path / "out"))
    assert months == ["('2009-01', 4)", "('2009-02', 2)", "('2014-12', 2)"]
