"""Skew-aware joins between a large table and a lookup table of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgerhound.functions.values import literal, quote_identifier

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Keys above this fraction of rows are hot and skip the shuffle; at most 1 / HOT_KEY_SHARE qualify.
HOT_KEY_SHARE = 0.001
ROWS_PER_SALT = 256
MAX_SALTS = 16_384

_HASH_ENTRY_BYTES = 48


def _fits_broadcast(lookup: DataFrame) -> bool:
    row_bytes = octet_length(to_json(struct("*"))) + _HASH_ENTRY_BYTES
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with unique join keys; ``how`` is inner or a left join type.

    The lookup is broadcast if its estimated size is small enough. Otherwise only its entries for
    the hot keys of ``rows`` are broadcast, and the remaining, unskewed rows use a shuffle join.
    The lookup is evaluated more than once, so materialize it first if it is expensive.
    """
    on = list(on)
    if _fits_broadcast(lookup):
        return rows.join(broadcast(lookup), on, how)
    key_hash = xxhash64(*on)
    hot_keys_df = rows.select(key_hash.alias("key")).stat.freqItems(
        ["key"], HOT_KEY_SHARE
    )
    is_hot = key_hash.isin(hot_keys_df.first()[0])
    hot_joined_df = rows.filter(is_hot).join(broadcast(lookup.filter(is_hot)), on, how)
    return hot_joined_df.unionByName(rows.filter(~is_hot).join(lookup, on, how))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join ``rows`` to a ``lookup`` with few rows per key, salting hot keys.

    Nothing is broadcast, so lookup rows may be of any size. Rows with a hot key are salted by a
    hash of ``salt_cols``, and the matching lookup rows are replicated once per salt. Passing
    ``sizes`` (the join key and a ``count``) avoids counting ``rows``; it only affects load balance.
    """
    on = list(on)
    key_hash = xxhash64(*on)
    if sizes is None:
        sizes = rows.groupBy(*on).count()
    hot_keys_df = sizes.filter(col("count") > ROWS_PER_SALT).select(key_hash, "count")
    hot_key_counts = dict(
        hot_keys_df.orderBy(desc("count")).take(round(1 / HOT_KEY_SHARE))
    )
    if not hot_key_counts:
        return rows.join(lookup, on, how)

    salt_counts = [
        min(math.ceil(count / ROWS_PER_SALT), MAX_SALTS)
        for count in hot_key_counts.values()
    ]
    salts_by_key = map_from_arrays(
        literal(list(hot_key_counts), "array<bigint>"),
        literal(salt_counts, "array<int>"),
    )
    is_hot = expr(
        f"xxhash64({', '.join(map(quote_identifier, on))}) IN ({', '.join(map(str, hot_key_counts))})"
    )
    n_salts = when(is_hot, salts_by_key[key_hash]).otherwise(1)
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), n_salts).cast("int")
    )
    replicated_df = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
