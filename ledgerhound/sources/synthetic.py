"""Synthetic payments with rare but learnable fraud, for trying out jobs and load testing.

Every value is derived from the row ID and the seed, so a table of any size can be generated in
parallel and is deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    col,
    cos,
    floor,
    get,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from ledgerhound.functions.times import add_seconds
from ledgerhound.functions.values import category_at, round_to_cents
from ledgerhound.sources.tables import LABEL

# Device and country values sampled for generated payments.
DEVICES = ("android", "ios", "web")
COUNTRIES = ("CZ", "DE", "ES", "FI", "FR", "IT", "NL", "PL", "SE")

_CLUSTERS_PER_CLASS = 2
_RANDOM_BITS = 52


@dataclass(frozen=True)
class SignalConfig:
    """Configuration for how risk signals relate to the label.

    Each class consists of two unit-variance Gaussian clusters centered on vertices of a hypercube
    over the informative signals, ``separation`` from the origin along each axis. Redundant signals
    are linear combinations of the informative ones, and the remaining signals are noise. A
    ``label_noise`` fraction of the rows is assigned a random label.
    """

    count: int
    informative: int
    redundant: int
    separation: float
    label_noise: float

    def __post_init__(self):
        if self.informative < 2 or self.informative + self.redundant > self.count:
            raise ValueError(
                "Needs at least 2 informative signals, and no more kinds than signals"
            )


@dataclass(frozen=True)
class PopulationConfig:
    """Configuration for the signals, user count, amounts and frequency of generated payments."""

    signals: SignalConfig
    users: int
    mean_amount: float
    seconds_apart: float
    start: datetime = datetime(2024, 1, 1)


# A low-frequency feed for reporting, and a higher-frequency one with all ten signals for training.
POPULATIONS = {
    "reporting": PopulationConfig(
        SignalConfig(8, 5, 2, 1.2, 0.01), 11_999, 70, seconds_apart=60
    ),
    "training": PopulationConfig(
        SignalConfig(10, 6, 2, 1.0, 0.001), 7_999, 80, seconds_apart=10
    ),
}


def _random_uniform(seed: int, salt: str) -> Column:
    """Return a uniform value in (0, 1) for each row. Different salts give independent values."""
    bits = shiftrightunsigned(
        xxhash64(lit(f"{seed} {salt}"), "tx_id"), 64 - _RANDOM_BITS
    )
    return (bits + 0.5) / 2.0**_RANDOM_BITS


def _random_int(upper_bound: int, seed: int, salt: str) -> Column:
    return floor(upper_bound * _random_uniform(seed, salt))


def _random_normal(seed: int, salt: str) -> Column:
    radius = sqrt(-2 * log(_random_uniform(seed, f"{salt} radius")))
    return radius * cos(math.tau * _random_uniform(seed, f"{salt} angle"))


def generate_labelled_signals(
    spark: SparkSession,
    num_rows: int,
    signals: SignalConfig,
    fraud_rate: float = 0.005,
    seed: int = 42,
) -> DataFrame:
    """Generate rows with ``tx_id``, ``is_fraud`` and signal columns ``f0``, ``f1`` and so on.

    ``fraud_rate`` is the rate before label noise, which raises it by about ``label_noise / 2``.
    """
    rng = random.Random(seed)
    vertices = rng.sample(range(2**signals.informative), 2 * _CLUSTERS_PER_CLASS)
    true_class = (_random_uniform(seed, "class") < fraud_rate).cast("int")
    cluster_id = true_class * _CLUSTERS_PER_CLASS + _random_int(
        _CLUSTERS_PER_CLASS, seed, "cloud"
    )
    has_random_label = _random_uniform(seed, "noise") < signals.label_noise
    label = (
        when(has_random_label, _random_int(2, seed, "coin"))
        .otherwise(true_class)
        .cast("int")
    )

    signal_cols = [f"f{i}" for i in range(signals.count)]
    informative_cols = signal_cols[: signals.informative]
    other_cols = signal_cols[signals.informative :]
    informative_exprs = {
        name: signals.separation * (2 * bit_get("corner", lit(axis)) - 1)
        + _random_normal(seed, name)
        for axis, name in enumerate(informative_cols)
    }
    redundant_exprs = {
        name: sum(rng.uniform(-1, 1) * col(source) for source in informative_cols)
        for name in other_cols[: signals.redundant]
    }
    noise_exprs = {
        name: _random_normal(seed, name) for name in other_cols[signals.redundant :]
    }
    return (
        spark.range(num_rows)
        .toDF("tx_id")
        .withColumns(
            {LABEL: label, "corner": get(lit(vertices), cluster_id.cast("int"))}
        )
        .withColumns(informative_exprs)
        .withColumns(redundant_exprs | noise_exprs)
        .drop("corner")
    )


def generate_payments(
    spark: SparkSession,
    num_rows: int,
    population: PopulationConfig = POPULATIONS["training"],
    fraud_rate: float = 0.005,
    seed: int = 42,
) -> DataFrame:
    """Generate evenly spaced payments with exponentially distributed amounts.

    Users, devices and countries are sampled uniformly.
    """
    labelled_df = generate_labelled_signals(
        spark, num_rows, population.signals, fraud_rate, seed
    )
    ts = add_seconds(population.start, col("tx_id") * population.seconds_apart)

    def sample_category(categories: tuple[str, ...], name: str) -> Column:
        return category_at(
            categories, _random_int(len(categories), seed, name).cast("int")
        ).alias(name)

    return labelled_df.select(
        "tx_id",
        ts.alias("ts"),
        (1 + _random_int(population.users, seed, "user")).alias("user_id"),
        round_to_cents(
            -population.mean_amount * log(_random_uniform(seed, "amount"))
        ).alias("amount"),
        sample_category(DEVICES, "device"),
        sample_category(COUNTRIES, "country"),
        *labelled_df.columns[1:],
        ts.alias("received_at"),
    )
