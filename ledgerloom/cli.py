"""Command-line interface. Each command runs one job and prints a summary as JSON."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import SparkSession

from ledgerloom.jobs import consolidation, maintenance, modelling, reports
from ledgerloom.jobs.loading import load_export
from ledgerloom.models.forecasts import CUTOFF
from ledgerloom.models.price import (
    DEFAULT_SEED,
    PriceModels,
    forest_pipeline,
    linear_pipeline,
)
from ledgerloom.operators import activity, balances, export_quality
from ledgerloom.operators.labels import CHARITY, get_addresses_in_category
from ledgerloom.plans.files import SAVE_MODES, validate_output_path
from ledgerloom.plans.scratch import temporary_scratch
from ledgerloom.queries.catalog import QUERIES
from ledgerloom.queries.common import build_ledger_features
from ledgerloom.session import build_session
from ledgerloom.sources import exports
from ledgerloom.sources.csv_files import write_csv
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import (
    BLOCK_SCHEMA,
    INPUT_SCHEMA,
    OUTPUT_SCHEMA,
    TRANSACTION_SCHEMA,
    Tables,
)
from ledgerloom.sources.text import scan_numbered_lines
from ledgerloom.sources.tuple_text import write_tuple_text
from ledgerloom.streaming import tables as live
from ledgerloom.streaming.arrivals import FileStreamSource
from ledgerloom.streaming.live_table import LiveTable

_Handler = Callable[[SparkSession, Namespace], dict]

_LAYOUTS = {
    "transactions": exports.TRANSACTIONS,
    "vout": exports.OUTPUTS,
    "vin": exports.INPUTS,
    "blocks": exports.BLOCKS,
}
_OUTPUT_WRITERS = {
    "parquet": lambda df, path, mode: df.write.parquet(path, mode),
    "csv": write_csv,
    "tuples": write_tuple_text,
}

# Option definitions for all commands. Options without a default are required.
_OPTIONS = {
    "transactions": dict(help="path of the transactions"),
    "vout": dict(help="path of the outputs"),
    "vin": dict(help="path of the inputs"),
    "blocks": dict(help="path of the blocks"),
    "prices": dict(help="path of the daily price file"),
    "features": dict(help="path written by daily-features"),
    "source": dict(help="path of the raw export"),
    "data": dict(help="folder of Parquet tables"),
    "models": dict(help="folder of the saved models"),
    "table": dict(help="folder of the table to keep up to date"),
    "store": dict(
        help="folder of the consolidated ledger; may be the data folder itself"
    ),
    "output": dict(help="folder to write"),
    "target": dict(help="the receiving address, with its braces"),
    "kind": dict(choices=[*_LAYOUTS, "prices"], help="what the export holds"),
    "name": dict(choices=QUERIES, metavar="NAME", help=f"one of: {', '.join(QUERIES)}"),
    "address": dict(default=None, help="the target, for queries that trace one"),
    "set": dict(
        default=[],
        action="append",
        metavar="NAME=VALUE",
        help="a parameter of the query",
    ),
    "examples": dict(help="CSV written by model-table, perhaps with further columns"),
    "feature": dict(default=[], action="append", help="a further column to learn from"),
    "linear-features": dict(
        default=None, nargs="+", help="the linear model's only columns"
    ),
    "forest-features": dict(default=None, nargs="+", help="the forest's only columns"),
    "linear": dict(
        default=[], action="append", metavar="NAME=VALUE", help="such as penalty=0.1"
    ),
    "forest": dict(
        default=[], action="append", metavar="NAME=VALUE", help="such as trees=50"
    ),
    "format": dict(
        default="parquet", choices=_OUTPUT_WRITERS, help="form of the output"
    ),
    "mode": dict(
        default="error", choices=SAVE_MODES, help="what to do if the output exists"
    ),
    "strict": dict(
        default=False, action="store_true", help="fail on the first bad line"
    ),
    "top": dict(default=10, type=int, help="number of donors"),
    "seed": dict(
        default=DEFAULT_SEED, type=int, help="seed of the split and the forest"
    ),
    "price-index": dict(
        default=exports.ADJUSTED_CLOSE_INDEX, type=int, help="price field, from 0"
    ),
    "first-month": dict(default=activity.FIRST_MONTH, help="yyyy-MM, inclusive"),
    "last-month": dict(default=activity.LAST_MONTH, help="yyyy-MM, inclusive"),
    "first-day": dict(
        default=None, type=date.fromisoformat, help="yyyy-MM-dd, inclusive"
    ),
    "last-day": dict(
        default=None, type=date.fromisoformat, help="yyyy-MM-dd, inclusive"
    ),
    "cutoff": dict(
        default=CUTOFF, type=date.fromisoformat, help="last day taken as known"
    ),
    "interval": dict(
        default=None, help="keep running and look for files this often: '1 minute'"
    ),
}

_MODEL_OPTIONS = "seed", "linear", "forest"
_FEATURE_OPTIONS = "feature", "linear-features", "forest-features"

# Parsers for the value in ``NAME=VALUE``, keyed by the type of the parameter's default.
_TYPE_PARSERS = {int: int, float: float, date: date.fromisoformat}

_COMMANDS: dict[str, tuple[_Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command and print its summary."""
    args = _build_parser().parse_args(argv)
    spark = build_session(f"ledgerloom {args.command}")
    handler, _ = _COMMANDS[args.command]
    try:
        with temporary_scratch(spark):
            print(json.dumps(handler(spark, args), default=asdict))
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"ledgerloom: {error}") from None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ledgerloom", description="Analytics for coin ledgers on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            settings = dict(_OPTIONS[option])
            if settings.get("default"):
                settings["help"] += " (default: %(default)s)"
            subparser.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )
    return parser


def _register_command(name: str, *options: str) -> Callable[[_Handler], _Handler]:
    def register(handler: _Handler) -> _Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_register_command("load", "kind", "source", "output", "strict", "price-index", "mode")
def _load(spark: SparkSession, args: Namespace) -> dict:
    """Load a raw export into a typed table and quarantine its bad lines."""
    layout = _resolve_layout(args)
    result = load_export(
        spark, args.source, args.output, layout, args.strict, args.mode
    )
    return {layout.name: result.line_counts}


@_register_command("reject-report", "kind", "source", "price-index")
def _reject_report(spark: SparkSession, args: Namespace) -> dict:
    """Report the line count and first line number for each parse outcome in a raw export."""
    report = export_quality.reject_report(
        {_resolve_layout(args): scan_numbered_lines(spark, args.source)}
    )
    return {
        row.outcome: {"lines": row.line_count, "first_line": row.first_line_no}
        for row in report.collect()
    }


@_register_command("recover-joint-outputs", "vout", "output", "format", "mode")
def _recover_joint_outputs(spark: SparkSession, args: Namespace) -> dict:
    """List the members of the joint addresses in a raw output export."""
    validate_output_path(spark, args.output, args.mode)
    members = export_quality.recover_joint_outputs(
        scan_numbered_lines(spark, args.vout)
    )
    _OUTPUT_WRITERS[args.format](members, args.output, args.mode)
    return {"output": args.output}


@_register_command(
    "monthly-activity", "transactions", "output", "first-month", "last-month", "mode"
)
def _monthly_activity(spark: SparkSession, args: Namespace) -> dict:
    """Count the transactions of a raw export by UTC month."""
    return reports.save_monthly_activity(
        spark,
        args.transactions,
        args.output,
        args.first_month,
        args.last_month,
        args.mode,
    ).line_counts


@_register_command("top-donors", "vout", "vin", "target", "output", "top", "mode")
def _top_donors(spark: SparkSession, args: Namespace) -> dict:
    """Rank addresses by their total input to transactions paying a target, from raw exports."""
    return reports.save_top_donors(
        spark, args.vout, args.vin, args.output, args.target, args.top, args.mode
    ).line_counts


@_register_command(
    "daily-features",
    "transactions",
    "blocks",
    "vout",
    "output",
    "first-day",
    "last-day",
    "mode",
)
def _daily_features(spark: SparkSession, args: Namespace) -> dict:
    """Build the five daily network features from raw exports."""
    sources = args.transactions, args.blocks, args.vout
    return reports.save_daily_features(
        spark, *sources, args.output, args.first_day, args.last_day, args.mode
    ).line_counts


@_register_command("dated-output-values", "transactions", "vout", "output", "mode")
def _dated_output_values(spark: SparkSession, args: Namespace) -> dict:
    """Add the transaction date to every output in a raw export."""
    return reports.save_dated_output_values(
        spark, args.transactions, args.vout, args.output, args.mode
    ).line_counts


@_register_command("model-table", "features", "prices", "output", "price-index", "mode")
def _model_table(spark: SparkSession, args: Namespace) -> dict:
    """Label saved daily features with the price and export them as CSV."""
    table = modelling.save_model_table(
        spark, args.features, args.prices, args.output, args.price_index, args.mode
    )
    return {"rows": table.count()}


@_register_command(
    "price-models",
    "features",
    "prices",
    "output",
    *_MODEL_OPTIONS,
    "price-index",
    "mode",
)
def _price_models(spark: SparkSession, args: Namespace) -> dict:
    """Fit the linear and random forest price models and evaluate them on held-out days."""
    paths = args.features, args.prices, args.output
    report = modelling.evaluate_price_models(
        spark,
        *paths,
        args.seed,
        args.price_index,
        args.mode,
        **_parse_model_settings(args),
    )
    return {"linear_weights": report.linear_weights, "test_errors": report.test_errors}


@_register_command(
    "table-models", "examples", "output", *_FEATURE_OPTIONS, *_MODEL_OPTIONS, "mode"
)
def _table_models(spark: SparkSession, args: Namespace) -> dict:
    """Like price-models, but from a saved model table that may have extra feature columns."""
    settings = _parse_model_settings(args)
    settings["linear"]["features"] = args.linear_features
    settings["forest"]["features"] = args.forest_features
    report = modelling.evaluate_model_table(
        spark,
        args.examples,
        args.output,
        args.seed,
        args.mode,
        args.feature,
        **settings,
    )
    return {"linear_weights": report.linear_weights, "test_errors": report.test_errors}


@_register_command("train-models", "data", "models", "cutoff", "seed")
def _train_models(spark: SparkSession, args: Namespace) -> dict:
    """Fit both price models on the days up to a cutoff and save them."""
    tables = Tables(spark, args.data)
    features = build_ledger_features(tables)
    if not modelling.train_models(
        features, tables.prices, args.models, args.cutoff, args.seed
    ):
        raise SystemExit(
            f"ledgerloom: no day up to {args.cutoff} has both features and a price"
        )
    return {"models": args.models}


@_register_command("score-models", "data", "models", "output", "cutoff", "mode")
def _score_models(spark: SparkSession, args: Namespace) -> dict:
    """Predict prices for the days after a cutoff using saved models."""
    tables = Tables(spark, args.data)
    models = PriceModels.load(spark, args.models)
    scored = modelling.score_after_cutoff(
        models,
        build_ledger_features(tables),
        tables.prices,
        args.output,
        args.cutoff,
        args.mode,
    )
    return {"rows": scored.count()}


@_register_command("merge-transactions", "data", "transactions", "table")
def _merge_transactions(spark: SparkSession, args: Namespace) -> dict:
    """Upsert a raw transaction export into the stored transactions."""
    actions = maintenance.merge_transaction_export(
        maintenance.transaction_table(spark, args.table),
        Tables(spark, args.data).transactions,
        scan_numbered_lines(spark, args.transactions),
    )
    return dict(actions.groupBy("action").count().collect())


@_register_command("refresh-daily-volume", "data", "transactions", "vout", "table")
def _refresh_daily_volume(spark: SparkSession, args: Namespace) -> dict:
    """Update the stored daily volume for the days affected by raw backfill exports."""
    tables = Tables(spark, args.data)
    table = maintenance.daily_volume_table(spark, args.table)
    backfill = (
        scan_numbered_lines(spark, path) for path in (args.transactions, args.vout)
    )
    maintenance.refresh_daily_volume(table, tables.transactions, tables.vout, *backfill)
    return {"days": table.read().count()}


@_register_command(
    "consolidate-ledger", "data", "transactions", "vout", "vin", "blocks", "store"
)
def _consolidate_ledger(spark: SparkSession, args: Namespace) -> dict:
    """Apply four raw backfill exports to a stored ledger, which other commands read as --data."""
    sources = args.transactions, args.vout, args.vin, args.blocks
    consolidation.consolidate_ledger(Tables(spark, args.data), args.store, *sources)
    rejects = consolidation.quarantine_table(spark, args.store).read()
    return {
        "store": args.store,
        "quarantined": dict(rejects.groupBy("export").count().collect()),
    }


@_register_command("unspent-outputs", "data", "output", "cutoff", "mode")
def _unspent_outputs(spark: SparkSession, args: Namespace) -> dict:
    """Write a snapshot of the unspent outputs (UTXOs) as of the end of the cutoff day."""
    validate_output_path(spark, args.output, args.mode)
    tables = Tables(spark, args.data)
    snapshot = balances.unspent_outputs(
        tables.vout, tables.vin, tables.transactions, args.cutoff
    )
    snapshot.write.parquet(args.output, args.mode)
    return {"output": args.output}


@_register_command(
    "query", "name", "data", "output", "address", "set", "format", "mode"
)
def _query(spark: SparkSession, args: Namespace) -> dict:
    """Run any named query on a folder of tables and write its result."""
    validate_output_path(spark, args.output, args.mode)
    query = QUERIES[args.name]
    settings = _parse_settings(query, args.set)
    if "target" in inspect.signature(query).parameters:
        if not args.address:
            raise SystemExit(f"ledgerloom: {args.name} needs --address")
        settings["target"] = args.address
    elif args.address:
        raise SystemExit(f"ledgerloom: {args.name} takes no --address")
    _OUTPUT_WRITERS[args.format](
        query(spark, args.data, **settings), args.output, args.mode
    )
    return {"output": args.output}


@_register_command("export-table", "table", "output", "format", "mode")
def _export_table(spark: SparkSession, args: Namespace) -> dict:
    """Write out the current rows of a maintained table, and list its superseded versions."""
    validate_output_path(spark, args.output, args.mode)
    table = KeyedTable.open(spark, args.table)
    _OUTPUT_WRITERS[args.format](table.read(), args.output, args.mode)
    return {"output": args.output, "superseded": table.superseded()}


@_register_command("stream-monthly-activity", "transactions", "table", "interval")
def _stream_monthly_activity(spark: SparkSession, args: Namespace) -> dict:
    """Update monthly transaction counts from a stream of raw exports."""
    return _run_stream(
        live.monthly_activity(
            FileStreamSource(args.transactions).read(spark), args.table
        ),
        args,
    )


@_register_command("stream-load-outputs", "vout", "table", "interval")
def _stream_load_outputs(spark: SparkSession, args: Namespace) -> dict:
    """Load a stream of raw output exports, deduplicating redelivered outputs."""
    return _run_stream(
        live.load_outputs(FileStreamSource(args.vout).read(spark), args.table), args
    )


@_register_command("stream-weekly-activity", "transactions", "table", "interval")
def _stream_weekly_activity(spark: SparkSession, args: Namespace) -> dict:
    """Update seven-day transaction counts from a stream of Parquet files."""
    transactions = FileStreamSource(args.transactions, TRANSACTION_SCHEMA).read(spark)
    return _run_stream(live.weekly_activity(transactions, args.table), args)


@_register_command("stream-daily-block-stats", "blocks", "table", "interval")
def _stream_daily_block_stats(spark: SparkSession, args: Namespace) -> dict:
    """Update daily block counts and difficulty from a stream of Parquet files."""
    blocks = FileStreamSource(args.blocks, BLOCK_SCHEMA).read(spark)
    return _run_stream(live.daily_block_stats(blocks, args.table), args)


@_register_command("stream-daily-volume", "transactions", "vout", "table", "interval")
def _stream_daily_volume(spark: SparkSession, args: Namespace) -> dict:
    """Update daily volume from a stream of Parquet files."""
    transactions = FileStreamSource(args.transactions, TRANSACTION_SCHEMA).read(spark)
    vout = FileStreamSource(args.vout, OUTPUT_SCHEMA).read(spark)
    return _run_stream(live.daily_volume(transactions, vout, args.table), args)


@_register_command("stream-unspent-balances", "vout", "vin", "table", "interval")
def _stream_unspent_balances(spark: SparkSession, args: Namespace) -> dict:
    """Update each address's unspent balance from a stream of Parquet files."""
    vout = FileStreamSource(args.vout, OUTPUT_SCHEMA).read(spark)
    vin = FileStreamSource(args.vin, INPUT_SCHEMA).read(spark)
    return _run_stream(live.unspent_balances(vout, vin, args.table), args)


@_register_command("stream-donor-totals", "vin", "data", "target", "table", "interval")
def _stream_donor_totals(spark: SparkSession, args: Namespace) -> dict:
    """Update a target's donor totals from a stream of Parquet files."""
    vin = FileStreamSource(args.vin, INPUT_SCHEMA).read(spark)
    tables = Tables(spark, args.data)
    return _run_stream(
        live.donor_totals(vin, args.table, tables.vout, args.target), args
    )


@_register_command("stream-donation-alerts", "vout", "data", "table", "interval")
def _stream_donation_alerts(spark: SparkSession, args: Namespace) -> dict:
    """Record large payments to known charities from a stream of Parquet files."""
    vout = FileStreamSource(args.vout, OUTPUT_SCHEMA).read(spark)
    tables = Tables(spark, args.data)
    charities = get_addresses_in_category(tables.labels, CHARITY)
    alerts = live.donation_alerts(
        vout, args.table, charities, tables.transactions, tables.prices
    )
    return _run_stream(alerts, args)


def _parse_settings(function: Callable, assignments: Sequence[str]) -> dict:
    """Parse ``NAME=VALUE`` options into kwargs for a function's numeric and date parameters."""
    parameters = inspect.signature(function).parameters.values()
    parsers = {
        p.name: _TYPE_PARSERS[type(p.default)]
        for p in parameters
        if type(p.default) in _TYPE_PARSERS
    }
    settings = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        try:
            settings[name] = parsers[name](value)
        except (KeyError, ValueError):
            valid_names = ", ".join(parsers) or "none"
            raise SystemExit(
                f"ledgerloom: cannot set {name}={value}; settings: {valid_names}"
            ) from None
    return settings


def _parse_model_settings(args: Namespace) -> dict:
    return {
        "linear": _parse_settings(linear_pipeline, args.linear),
        "forest": _parse_settings(forest_pipeline, args.forest),
    }


def _resolve_layout(args: Namespace) -> exports.Layout:
    return _LAYOUTS.get(args.kind) or exports.price_layout(args.price_index)


def _run_stream(table: LiveTable, args: Namespace) -> dict:
    table.run(args.interval)
    return {"table": args.table}
