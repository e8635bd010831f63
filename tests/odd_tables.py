"""A small data folder full of awkward rows. Everything in it is made up for the tests.

A third of the payments are copies of one, a third of the rest belong to one user, gaps and cutoffs
are met to the microsecond, and the times cross a change to daylight saving.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

from ledgerhound.sources import tables
from tests.building import write_table

# Includes two characters that sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    "",
    " web",
    "web ",
    "NA",
    "null",
    'a,"b"\\',
    "two\r\nlines\n",
    "Ａ",
    "\U0001f4b3",
]

_LAST_TS = datetime(2024, 4, 20, 12, 0, 0, 500)
_MICROSECOND = timedelta(microseconds=1)
_HALF_HOUR = timedelta(minutes=30)


def _maybe_missing(rng: random.Random, value, *missing_values):
    return rng.choice([None, *missing_values]) if rng.random() < 0.05 else value


def _generate_payments(rng: random.Random) -> list[dict]:
    cutoff = _LAST_TS - timedelta(days=30)
    timestamps = [
        _LAST_TS,
        cutoff,
        cutoff - _MICROSECOND,
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 3, 2),
    ]
    while len(timestamps) < 900:
        if rng.random() < 0.1:
            timestamps.append(
                _LAST_TS - timedelta(days=rng.randint(2, 34), hours=rng.randrange(24))
            )
        gap = rng.choice(
            [
                timedelta(0),
                _MICROSECOND,
                timedelta(minutes=7),
                _HALF_HOUR,
                _HALF_HOUR + _MICROSECOND,
            ]
        )
        timestamps.append(timestamps[-1] + gap)
    countries = ["DE", ""] * 20 + EDGE_CASE_TEXTS
    rows = [
        {
            "tx_id": tx_id,
            "ts": ts if index < 5 else _maybe_missing(rng, ts),
            "user_id": _maybe_missing(rng, rng.choice([7, -3, rng.randrange(40)])),
            "amount": _maybe_missing(
                rng, rng.choice([0.0, round(rng.expovariate(0.02), 2)]), math.nan
            ),
            "device": _maybe_missing(rng, rng.choice(["ios"] * 20 + EDGE_CASE_TEXTS)),
            "country": (
                "DE" if index < 5 else _maybe_missing(rng, rng.choice(countries))
            ),
            "is_fraud": _maybe_missing(rng, int(rng.random() < 0.1)),
            **{
                name: _maybe_missing(rng, rng.gauss(0, 1), math.nan)
                for name in tables.RISK_SIGNALS
            },
            "received_at": _LAST_TS + timedelta(days=rng.randrange(16)),
        }
        for index, (tx_id, ts) in enumerate(
            zip(rng.sample(range(2**33, 2**34), 900), timestamps)
        )
    ]
    hot_key_row = {
        **rows[50],
        "tx_id": -1,
        "ts": _LAST_TS - timedelta(days=13),
        "user_id": 7,
    }
    hot_key_row |= {"amount": 12.5, "device": "ios", "is_fraud": 0}
    return rows + rng.sample(rows, 30) + [hot_key_row] * 465


def _generate_scores(rng: random.Random, payments: list[dict]) -> list[dict]:
    models = {
        "lr": lambda label: min(1.0, rng.random() * 0.7 + 0.4 * label),
        "crowded": lambda label: 0.5 + (rng.random() + label) * 1e-9,
        "ties": lambda label: rng.choice([-0.0, 0.0, 0.5, 0.5, 1.0]),
        "backwards": lambda label: rng.random() * 0.5 + 0.5 * (1 - label),
        "no frauds": lambda label: rng.random(),
        "only frauds": lambda label: rng.random(),
        "": lambda label: 0.25,
    }
    tx_ids = sorted({row["tx_id"] for row in payments}) + [1, 2, 3]
    rows = []
    for name, score_fn in models.items():
        for tx_id in rng.sample(tx_ids[1:], 120) + [-1]:
            label = {"no frauds": 0, "only frauds": 1}.get(
                name, int(rng.random() < 0.2)
            )
            rows.append(
                {
                    "tx_id": tx_id,
                    "model_name": name,
                    "holdout": _maybe_missing(
                        rng, rng.choice(["val", "test"]) if name else "val", "Val"
                    ),
                    "is_fraud": _maybe_missing(rng, label),
                    "score": _maybe_missing(rng, score_fn(label), math.nan),
                    "scored_at": _LAST_TS + timedelta(hours=rng.randrange(100)),
                }
            )
    hot_key_row = {
        **rows[0],
        "tx_id": 4,
        "holdout": "test",
        "is_fraud": 0,
        "score": 0.3,
    }
    return rows + rng.sample(rows, 30) + [hot_key_row] * 400


def _generate_card_payments(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(300):
        label = int(rng.random() < 0.1)
        row = {name: round(rng.gauss(label, 1), 2) for name in tables.CARD_COMPONENTS}
        row |= {
            "v2": 0.1,
            "v3": -row["v1"],
            "v4": 1e5 + row["v4"],
            "is_fraud": _maybe_missing(rng, label),
        }
        row["v5"] = _maybe_missing(rng, row["v5"], math.nan)
        row["v6"] = 9.0 if row["v5"] is None else 0.7
        row["amount"] = _maybe_missing(
            rng, rng.choice([0.0, 2.675, 0.125, round(rng.paretovariate(1), 2)])
        )
        row["elapsed_s"] = _maybe_missing(
            rng, rng.choice([5.0, -0.5, rng.uniform(0, 9e6)]), math.nan, 1e12
        )
        rows.append(row)
    rows += rows[:10]
    return [
        {**row, "row_id": row_id}
        for row, row_id in zip(rows, rng.sample(range(10**4), 310))
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    default_header = list(tables.CARD_CSV_NAMES.values())
    headers = [
        default_header,
        [f'"{name}"' for name in default_header],
        rng.sample(default_header, len(default_header)),
        ['"a ""note"", long"', *default_header, "V1"],
        default_header[1:-1],
        [name.replace("Amount", "amount") for name in default_header],
        [*default_header[:-1], " Class"],
        [""],
    ]
    edge_case_fields = [
        "",
        "NA",
        "NaN",
        "nan",
        " 1 ",
        '" 2.5"',
        '"1,5"',
        "1e3",
        "1e999",
        "+.5",
        "7.",
        "1d",
    ]
    edge_case_fields += [
        "0x10",
        "Infinity",
        "-",
        "9223372036854775808",
        "1\t",
        '""',
        "٣",
    ]
    lines = [
        (len(headers), 2, "1,2"),
        (len(headers) + 1, 1, ",".join(default_header)),
        (-1, 1, None),
    ]
    for file_id, header in enumerate(headers):
        lines.append((file_id, 1, ",".join(header)))
        for line_no in range(2, 150 if file_id == 0 else 25):
            fields = [
                rng.choice(["0", "1", '"1"'] if "Class" in n else ["3", "-0.25"])
                for n in header
            ]
            fields[0] = str(line_no)
            if rng.random() < 0.5:
                fields[rng.choice([-1, rng.randrange(len(fields))])] = rng.choice(
                    edge_case_fields
                )
            text = ",".join(fields)
            lines.append(
                (
                    file_id,
                    line_no,
                    _maybe_missing(rng, text, "", " ", text + ",", ",".join(header)),
                )
            )
    return lines + rng.sample(lines, 40)


def _generate_bundles(rng: random.Random) -> list[dict]:
    def make_bundle(
        name: str, features: list[str], hidden_sizes: list[int], threshold: float | None
    ) -> dict:
        layers = [
            {
                "weights": [
                    [rng.gauss(0, 0.3) for _ in range(num_inputs)]
                    for _ in range(num_units)
                ],
                "biases": [rng.gauss(0, 0.3) for _ in range(num_units)],
            }
            for num_inputs, num_units in pairwise([len(features), *hidden_sizes, 1])
        ]
        return {
            "bundle_name": name,
            "features": features,
            "means": [
                1e5 if feature == "V4" else rng.gauss(0, 1) for feature in features
            ],
            "scales": [rng.uniform(1, 9) for _ in features],
            "layers": layers,
            "threshold": threshold,
        }

    default_features = [tables.CARD_CSV_NAMES[name] for name in tables.CARD_FEATURES]
    return [
        make_bundle("best_model", default_features, [], 0.6),
        make_bundle("network", default_features[::-1], [6, 4], 0.4),
        make_bundle("compact", ["AMOUNT", "v1", "V1"], [3], None),
        make_bundle("unfit", ["V1", "Time", "Fee"], [], math.nan),
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Write all five tables, with their rows in random order."""
    rng = random.Random(seed)
    payments = _generate_payments(rng)
    rows_by_table = {
        tables.PAYMENTS: payments,
        tables.MODEL_SCORES: _generate_scores(rng, payments),
        tables.CARD_PAYMENTS: _generate_card_payments(rng),
        tables.CARD_CSV_LINES: _generate_csv_lines(rng),
        tables.MODEL_BUNDLES: _generate_bundles(rng),
    }
    for table, rows in rows_by_table.items():
        write_table(
            table.path(str(data_dir)), rng.sample(rows, len(rows)), table.schema
        )
