"""Exports made up for the tests. Every key, value and fault here is invented."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from mirrorproof.model import DAY_MS, HOUR_MS
from mirrorproof.queries.migration import EXPORT_MS, FIRST_WRITE_MS
from mirrorproof.sources.exports import SCHEMAS
from tests.support import arrow_table

ORDERS_SCHEMA = (
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,"
    " o_orderdate timestamp_ntz, o_orderpriority string"
)

HOT_KEY = "queue"

# The last two keys sort differently by UTF-8 bytes than by UTF-16 code units.
EDGE_CASE_KEYS = ["", "a", "A", "a ", "a\t", "é", "é", "it's", "ｚ", "\U0001f4e6"]
KEYS = [
    *EDGE_CASE_KEYS,
    *("p" * length for length in range(1, 25)),
    *("\U0001f4e6" * 150 + str(n) for n in range(25)),
    *(f"{n:03x}:parcel" for n in range(0, 4096, 32)),
]
FAMILIES = ["info", "info", "money", "money", "track", "tmp", "legacy", "Info"]
VALUES = [b"", b"\x00", b"\x7f", b"\x80\xff", b"ok", b"x" * 40 + b"1", b"x" * 40 + b"2"]

# Timestamps at and near the query boundaries, plus some in the wrong unit.
TIMESTAMPS = [
    *(
        EXPORT_MS - days * DAY_MS + offset
        for days in (0, 2, 5, 7, 14, 21)
        for offset in (-1, 0)
    ),
    *(
        EXPORT_MS - days * DAY_MS + hours * HOUR_MS
        for days in (1, 10)
        for hours in range(4)
    ),
    *(0, -5, EXPORT_MS // 1000, EXPORT_MS * 1000, FIRST_WRITE_MS),
]

KEY_RANGES = [
    (5, "0a", "north"),
    (3, "8", None),
    (9, "a", "south"),
    (1, "a ", "north"),
    (7, "pppp", "south"),
    (2, "zy", "east"),
    (4, "zz", "east"),
    (8, "ｚ", "north"),
]

COLUMN_FAMILIES = [
    ("info", 2, None, True),
    ("money", 1000, None, True),
    ("track", 1, 21 * DAY_MS, True),
    ("tmp", 0, 2 * DAY_MS, False),
    ("spare", 3, None, True),
]

WEEK_AGO_MS = EXPORT_MS - 7 * DAY_MS
REQUESTS = [
    ("1", None, None, None),
    ("1", 0, 0, ""),
    ("2", None, WEEK_AGO_MS, "money,info,money,,"),
    ("1", WEEK_AGO_MS, WEEK_AGO_MS, None),
    ("2", -9, WEEK_AGO_MS, ",,"),
    ("1", WEEK_AGO_MS, 0, "spare"),
    ("1", WEEK_AGO_MS, WEEK_AGO_MS - 1, "nonesuch"),
    ("1", None, None, ",info"),
    ("2", None, None, "info, money"),
    ("1 ", None, None, None),
    (None, WEEK_AGO_MS, 1, "nonesuch"),
]

PRICES = [
    0.005,
    -0.005,
    0.015,
    1.005,
    -0.0,
    1e16,
    2.0**63 / 100,
    1e300,
    float("nan"),
    None,
]
DATES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    None,
]


def random_cells(rng: random.Random, keys=KEYS) -> list[tuple]:
    """Generate cells with duplicates, conflicts, and a hot key holding a third of the records."""

    def make_cell(key, qualifiers, timestamps):
        column = (key, rng.choice(FAMILIES), rng.choice(qualifiers))
        return (*column, rng.choice(timestamps), rng.choice(VALUES))

    rows = []
    for key in keys:
        timestamps = [
            ts + rng.choice([0, rng.randrange(30)]) for ts in rng.sample(TIMESTAMPS, 3)
        ]
        qualifiers = rng.sample(EDGE_CASE_KEYS, rng.choice([1, 1, 3]))
        rows += [
            make_cell(key, qualifiers, timestamps) for _ in range(rng.randint(1, 8))
        ]
    hot_key_qualifiers = [f"slot{n}" for n in range(50)]
    rows += [
        make_cell(HOT_KEY, hot_key_qualifiers, TIMESTAMPS) for _ in range(2 * len(keys))
    ]
    rows += [
        (HOT_KEY, "money", "sum", WEEK_AGO_MS + n * HOUR_MS, b"%d" % n)
        for n in range(80)
    ]
    rows += [(*record[:4], rng.choice(VALUES)) for record in rng.sample(rows, 60)]
    return rng.sample(rows + rng.sample(rows, 40), len(rows) + 40)


def damaged(rng: random.Random, source: list[tuple]) -> list[tuple]:
    """Return a copy of ``source`` with faults injected into about half of the rows."""
    draws = {key: rng.random() for key in sorted({record[0] for record in source})}
    draws[HOT_KEY] = 1
    replica = []
    for key, family, qualifier, ts, value in source:
        cell = (key, family, qualifier, ts, value)
        faults = [
            [],
            [(key, family, qualifier, ts + rng.choice([-1, -DAY_MS, 1]), value)],
            [(key, family, qualifier, ts, rng.choice(VALUES))],
            [(key, family, qualifier + "+", ts, value)],
            [cell, (key, family, qualifier + "+", ts, value)],
            [cell, (key + "?", family, qualifier, ts, value)],
        ]
        if draws[key] > 0.1:
            replica += (
                rng.choice(faults)
                if draws[key] > 0.45 and rng.random() < 0.5
                else [cell]
            )
    return replica


def random_edits(
    rng: random.Random, source: list[tuple], peer: list[tuple]
) -> list[tuple]:
    """Generate an edit log that repairs many faults, adds some, and has unreplayable records."""
    missing = sorted(set(source) - set(peer))
    extra = sorted(set(peer) - set(source))
    edits = [("PUT", *record) for record in missing + rng.sample(source, 200)]
    for key, family, qualifier, ts, value in extra + rng.sample(source, 30):
        candidates = [
            *[("DELETE_COLUMN", key, family, qualifier, ts, None)] * 6,
            ("DELETE_COLUMN", key, family, None, ts, None),
            ("DELETE_FAMILY", key, family, None, ts - rng.randrange(2), None),
            ("DELETE_FAMILY", key, family, "ignored", ts, value),
            ("PUT", key, family, None, ts + 1, value),
            ("PUT", key, family, qualifier, ts, None),
            ("put", key, family, qualifier, ts + 1, value),
        ]
        edits.append(rng.choice(candidates))
    edit_log = []
    for edit_id, edit in enumerate(edits):
        early_arrivals = [
            edit[4] + lag for lag in (-3, 40, 60_000, 60_001, 3 * HOUR_MS)
        ]
        late_arrivals = [
            EXPORT_MS + n * 6 * HOUR_MS - rng.randrange(2) for n in range(10)
        ]
        for arrived_ms in rng.sample(
            sorted({*early_arrivals, *late_arrivals}), rng.choice([1, 1, 3])
        ):
            server = rng.choice(["north", "North", "south", None])
            edit_log.append((edit_id, *edit, server, arrived_ms))
    return rng.sample(edit_log + edit_log[:20], len(edit_log) + 20)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the records of every export table, keyed by table name."""
    rng = random.Random(seed)
    source = random_cells(rng)
    peer = damaged(rng, source)
    review_times = [
        datetime(2025, 4, 4) + timedelta(days=rng.randrange(5)) for _ in range(150)
    ]
    return {
        "source_cells": source,
        "peer_cells": peer,
        "standby_cells": damaged(rng, source),
        "peer_edits": random_edits(rng, source, peer),
        "key_ranges": KEY_RANGES,
        "column_families": COLUMN_FAMILIES,
        "verify_requests": [(n, *request) for n, request in enumerate(REQUESTS)],
        "row_reviews": [
            (n, rng.choice(KEYS), reviewed_at, rng.choice([True, False, None]))
            for n, reviewed_at in enumerate(review_times)
        ],
        "orders": [
            (
                n - 3,
                rng.choice([7, None]),
                rng.choice(["", "O", None]),
                price,
                DATES[n % 3],
                " low",
            )
            for n, price in enumerate(PRICES * 3)
        ],
    }


def write_exports(export_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to a Parquet file in ``export_dir`` and return the directory path."""
    for name, rows in tables.items():
        table = arrow_table(rows, ORDERS_SCHEMA if name == "orders" else SCHEMAS[name])
        pq.write_table(table, export_dir / f"{name}.parquet")
    return str(export_dir)
