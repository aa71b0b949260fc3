"""Small test ledgers. All hashes, addresses, names and malformed lines are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from ledgerloom.functions.addresses import COINBASE_HASH
from ledgerloom.queries.common import TARGET_ADDRESS

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_DATE = pa.date32()
_LINE_COLUMNS = {"line_no": _LONG, "raw_line": _TEXT}
_TABLE_COLUMNS = {
    "ledger_tx": {
        "tx_hash": _TEXT,
        "block_hash": _TEXT,
        "tx_time": _LONG,
        "input_count": _INT,
        "output_count": _INT,
    },
    "ledger_vout": {
        "hash": _TEXT,
        "value_btc": pa.decimal128(16, 8),
        "n": _INT,
        "address": _TEXT,
    },
    "ledger_vin": {"txid": _TEXT, "tx_hash": _TEXT, "vout": _INT},
    "ledger_blocks": {
        "height": _LONG,
        "block_hash": _TEXT,
        "block_time": _LONG,
        "difficulty": _DOUBLE,
    },
    "prices": {"price_date": _DATE, "adj_close_usd": _DOUBLE, "volume_usd": _LONG},
    "fx_rates": {"rate_date": _DATE, "gbp_per_usd": pa.decimal128(8, 4)},
    "wallet_labels": {
        "address": _TEXT,
        "owner_name": _TEXT,
        "category": _TEXT,
        "noted_on": _DATE,
    },
    **{
        f"{export}_lines": _LINE_COLUMNS
        for export in ("tx", "vout", "vin", "block", "price")
    },
}

_FIRST_DAY = date(2013, 8, 20)
_NUM_DAYS = 80
_ADDRESSES = [
    *[TARGET_ADDRESS] * 8,
    *(
        f"{TARGET_ADDRESS} ",
        TARGET_ADDRESS.lower(),
        "{a,b}",
        "unknown",
        "",
        "{～}",
        "{\U0001f4b0}",
        None,
    ),
    *(f"{{a{index}}}" for index in range(60)),
]
_AMOUNTS = [
    None,
    *map(Decimal, ("0", "0.00000001", "1", "1", "2.5", "2.5", "7.12345678")),
]
_EDGE_CASE_FIELDS = [
    "",
    "null",
    "NaN",
    "1e400",
    "-5",
    " 7 ",
    "01",
    ".5",
    "1.5e1",
    '"3"',
    "1 ",
    "a,b",
]


def to_epoch_seconds(day: date | str, seconds: int = 0) -> int:
    """Return the Unix timestamp of midnight UTC on ``day``, offset by ``seconds``."""
    return (date.fromisoformat(str(day)) - date(1970, 1, 1)).days * 86_400 + seconds


def configure_large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled and a minimal skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1b"
    )
    return session


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in _TABLE_COLUMNS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate a random ledger with nulls, ties, duplicates, double spends, cycles and orphans."""
    rng = random.Random(seed)
    hashes = [f"t{index}" for index in range(300)]
    tables = {
        "ledger_tx": _generate_transactions(rng, hashes),
        "ledger_vout": _generate_outputs(rng, hashes),
        "ledger_vin": _generate_inputs(rng, hashes),
        "ledger_blocks": _generate_blocks(rng),
        "wallet_labels": _generate_labels(rng),
    }
    _add_peel_chain(tables)
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)

    days = [
        _FIRST_DAY + timedelta(n) for n in range(3, _NUM_DAYS) if rng.random() < 0.9
    ]
    tables["prices"] = [
        (
            day,
            _sample_with_outliers(rng, rng.uniform(90, 200), None, 0.0),
            _sample_with_outliers(rng, rng.randrange(999), None),
        )
        for day in days
    ]
    tables["fx_rates"] = [
        (
            day,
            _sample_with_outliers(
                rng, Decimal(rng.randrange(6000, 7000)) / 10_000, None
            ),
        )
        for day in days[4:]
    ]

    backfill_hashes = [*hashes[200:], *(f"new{index}" for index in range(100)), ""]
    quotes = [
        (day, 1, 2, 3, 4, price, volume) for day, price, volume in tables["prices"]
    ]
    tables["tx_lines"] = _lines(
        rng, _generate_transactions(rng, backfill_hashes), header=None
    )
    tables["vout_lines"] = _lines(
        rng, _generate_outputs(rng, backfill_hashes * 2), "hash,value,n,address"
    )
    tables["vin_lines"] = _lines(
        rng, _generate_inputs(rng, backfill_hashes), header=None
    )
    tables["block_lines"] = _lines(
        rng, _generate_blocks(rng), "height,hash,time,difficulty"
    )
    tables["price_lines"] = _lines(
        rng, quotes, "Date,Open,High,Low,Close,Adj Close,Volume"
    )
    return tables


def _sample_with_outliers(rng: random.Random, typical_value, *outliers):
    return typical_value if rng.random() < 0.88 else rng.choice(outliers)


def _random_timestamp(rng: random.Random) -> int | None:
    typical_value = to_epoch_seconds(
        _FIRST_DAY + timedelta(rng.randrange(_NUM_DAYS)),
        rng.choice([0, 40_000, 86_399]),
    )
    boundary_values = (
        0,
        2**32 - 1,
        to_epoch_seconds("2009-01-01"),
        to_epoch_seconds("2009-01-01", -1),
        to_epoch_seconds("2015-01-01"),
    )
    return _sample_with_outliers(
        rng,
        typical_value,
        None,
        None,
        to_epoch_seconds("2015-01-01", -1),
        *boundary_values,
    )


def _generate_transactions(rng: random.Random, hashes: list[str]) -> list[tuple]:
    return [
        (
            tx_hash,
            _sample_with_outliers(rng, f"b{rng.randrange(220)}", None),
            _random_timestamp(rng),
            1,
            None,
        )
        for tx_hash in hashes
        for _ in range(_sample_with_outliers(rng, 1, 0, 2, 3))
    ]


def _generate_outputs(rng: random.Random, hashes: list[str]) -> list[tuple]:
    return [
        (
            tx_hash,
            _sample_with_outliers(
                rng, rng.choice(_AMOUNTS), Decimal(rng.randrange(10**16)).scaleb(-8)
            ),
            n,
            rng.choice(_ADDRESSES) if rng.random() < 0.6 else f"{{fresh{tx_hash}n{n}}}",
        )
        for tx_hash in hashes
        for n in range(rng.choice([0, 1, 2, 2, 2, 2, 3, 6]))
    ]


def _generate_inputs(rng: random.Random, hashes: list[str]) -> list[tuple]:
    edge_cases = [(COINBASE_HASH, -1)] * 3 + [
        (None, 0),
        (hashes[0], None),
        (None, -1),
        ("gone", -2),
    ]
    return [
        (
            txid,
            *_sample_with_outliers(
                rng, (rng.choice(hashes), rng.randrange(2)), *edge_cases
            ),
        )
        for txid in hashes
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 4]))
    ]


def _generate_blocks(rng: random.Random) -> list[tuple]:
    return [
        (
            _sample_with_outliers(rng, rng.randrange(200), 2**63 - 1, -(2**63)),
            f"b{index}",
            _random_timestamp(rng),
            _sample_with_outliers(rng, rng.uniform(1, 1e9), None, 0.0),
        )
        for index in range(200)
    ]


def _generate_labels(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.choice([*_ADDRESSES, "{absent}"]) or "{absent}",
            rng.choice([None, "", "  ", "Ann", " ANN ", "Émile", "ÉMILE", 'Bo, "B"']),
            rng.choice([None, "charity", "charity", "Charity", "exchange", "unknown"]),
            rng.choice([None, date(2013, 1, 1), date(2013, 1, 1), date(2014, 1, 1)]),
        )
        for _ in range(90)
    ]


def _add_peel_chain(tables: dict[str, list[tuple]]) -> None:
    """Add a 40-step peel chain that ends in a donation and has a double spend halfway."""
    for step in range(40):
        tables["ledger_vin"].append((f"p{step}", f"p{step - 1}", 1))
        tables["ledger_vout"].append(
            (f"p{step}", Decimal(1), 0, TARGET_ADDRESS if step == 39 else "{a1}")
        )
        tables["ledger_vout"].append(
            (f"p{step}", Decimal(99 - step), 1, f"{{peel{step}}}")
        )
    tables["ledger_vin"].append(("a-rival", "p20", 1))
    tables["ledger_vout"] += [("a-rival", Decimal(2), n, "{a2}") for n in (0, 1)]


def _lines(rng: random.Random, rows: list[tuple], header: str | None) -> list[tuple]:
    """Return shuffled, numbered CSV lines with numbering gaps, duplicates and malformed fields."""
    lines = [header] if header else []
    for row in rows:
        fields = ["" if value is None else str(value) for value in row]
        if rng.random() < 0.15:
            fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_FIELDS)
        lines.append(
            _sample_with_outliers(
                rng, ",".join(fields), "", ",".join(fields[1:]), *lines[:1]
            )
        )
    lines += rng.choices(lines, k=len(lines) // 5)
    numbered_lines = [(3 * index - 5, line) for index, line in enumerate(lines)]
    return rng.sample(numbered_lines, len(numbered_lines))
