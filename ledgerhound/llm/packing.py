"""Pack document pieces into as few fixed-size training sequences as possible.

Only the histogram of piece lengths is collected to the driver. It is turned into a bin-packing plan
that specifies how many sequences use each pattern of lengths. Pieces are then numbered within each
length, and that row number alone determines a piece's slot in the plan.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerhound.functions.values import create_literal_df
from ledgerhound.llm.bin_packing import Pattern, plan_bins
from ledgerhound.llm.expressions import row_as_struct
from ledgerhound.operators.running import group_row_number, with_running_measures
from ledgerhound.sources.scratch import materialize

_SLOT_SCHEMA = (
    "slot_length: bigint, first_number: bigint, last_number: bigint, first_sequence: bigint, "
    "per_sequence: bigint, first_offset: bigint"
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a dense, zero-based ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Input columns are preserved, except that existing ``sequence_id``
    and ``offset`` columns are replaced. Pieces are packed without gaps. Duplicate rows and rows
    with null ids each get their own position. Heavily skewed lengths are supported, and empty input
    returns no rows.
    """
    payload = row_as_struct(pieces.drop("sequence_id", "offset")).alias("row")
    materialized = materialize(pieces.select("doc_id", "piece", "length", payload))

    length_bucket = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in materialized.groupBy(length_bucket).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    slots = create_literal_df(
        pieces.sparkSession, _build_slots(plan_bins(histogram)), _SLOT_SCHEMA
    )

    numbered = with_running_measures(
        materialized,
        {"number": group_row_number()},
        by=["length"],
        order=["doc_id", "piece"],
    )
    join_condition = (col("length") == col("slot_length")) & col("number").between(
        col("first_number"), col("last_number")
    )
    return numbered.join(broadcast(slots), join_condition).selectExpr(
        "row.*",
        "first_sequence + (number - first_number) div per_sequence AS sequence_id",
        "first_offset + (number - first_number) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and source ``pieces``, in order."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"])).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _build_slots(plan: Counter[Pattern]) -> list[dict]:
    """Assign a range of piece row numbers to each (pattern, length) combination in the plan."""
    slots = []
    assigned_counts = Counter()
    next_sequence_id = 0
    for pattern, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            slots.append(
                {
                    "slot_length": length,
                    "first_number": assigned_counts[length] + 1,
                    "last_number": assigned_counts[length] + per_sequence * count,
                    "first_sequence": next_sequence_id,
                    "per_sequence": per_sequence,
                    "first_offset": offset,
                }
            )
            assigned_counts[length] += per_sequence * count
            offset += per_sequence * length
        next_sequence_id += count
    return slots
