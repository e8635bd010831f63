"""Shuffle a corpus into training shards with a two-pass external shuffle.

The first pass assigns records to buckets by a seeded hash. The second applies a Fisher-Yates
shuffle to each bucket, which fits in memory, and writes it. The concatenated buckets form a uniform
random permutation of the corpus, which is split into equal-sized contiguous shards. Each record
crosses the network only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ledgerhound.llm.expressions import doubling_strides, text_or_empty, row_as_struct
from ledgerhound.operators.running import (
    exclusive_cumulative_sum,
    with_running_measures,
)
from ledgerhound.sources.scratch import materialize

BUCKET_BYTES = 16 * 1024 * 1024
BUCKET_ROWS = 50_000
# Enough buckets to distribute a small corpus evenly across tasks.
MIN_BUCKETS = 512

_SPARE_ROWS = 100


def record_size() -> Column:
    """Return the size of a row's text in UTF-8 bytes, plus one for the separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = 16,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the rows in random order to a new Parquet table partitioned by shard.

    Returns the written table: all input columns, then ``slot`` (the contiguous, zero-based position
    within the shard) and ``shard``. Input columns with those names are overwritten. Shard row
    counts differ by at most one. The order depends on the data and arguments, not on partitioning
    or the cluster, so a retried task writes the same records.

    Records are bucketed by ``key`` only, so duplicate texts and large sources do not cause skew.
    Rows with duplicate or null keys each get their own slot; if they would overflow a bucket, all
    rows are salted with their input position. Null text is treated as empty, a very long text only
    enlarges its own bucket, and empty input produces no shards.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    docs = docs.drop("shard", "slot")
    total_rows, total_bytes = docs.agg(count("*"), F.sum(record_size())).first()
    target_buckets = max(
        MIN_BUCKETS, (total_bytes or 0) / bucket_bytes, total_rows / BUCKET_ROWS
    )

    hashed = docs.select(
        xxhash64(lit(seed), *key).alias("draw"), row_as_struct(docs).alias("row")
    )
    bucketed, bucket_counts = _assign_buckets(hashed, math.ceil(target_buckets))
    bucket_window = Window.partitionBy("bucket").orderBy("draw", "row.text")
    indexed = bucketed.withColumn("index", row_number().over(bucket_window) - 1)

    buckets = with_running_measures(
        bucket_counts, {"first": exclusive_cumulative_sum("count")}, order=["bucket"]
    )
    permutations = fisher_yates(buckets, seed).hint("merge")
    global_position = col("first") + col("places")[col("index")]
    positioned = indexed.join(permutations, "bucket").select(
        "row", global_position.alias("place")
    )

    shard = expr(f"int(place * {shards} div {max(total_rows, 1)}L)")
    shard_start = expr(f"(shard * {total_rows}L + {shards - 1}) div {shards}")
    sharded = positioned.withColumn("shard", shard).select(
        "row.*", (col("place") - shard_start).alias("slot"), "shard"
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _assign_buckets(hashed: DataFrame, num_buckets: int) -> tuple[DataFrame, DataFrame]:
    """Assign each row a ``bucket`` from its ``draw`` hash, and count the rows per bucket."""
    bucketed = hashed.withColumn("bucket", pmod("draw", lit(num_buckets)))
    bucket_counts = materialize(bucketed.groupBy("bucket").count())
    max_bucket_rows, total_rows = bucket_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    if not total_rows or max_bucket_rows <= 2 * total_rows / num_buckets + _SPARE_ROWS:
        return bucketed, bucket_counts
    # Only duplicate keys can overflow a bucket. Materialize the salted hashes to keep them stable.
    salted = hashed.withColumn("draw", xxhash64("draw", monotonically_increasing_id()))
    return _assign_buckets(materialize(salted), num_buckets)


def swap_index(seed: int) -> Column:
    """Return the swap index for a ``bucket`` and ``step``, from 0 to ``step`` inclusive."""
    return pmod(xxhash64(lit(seed), "bucket", "step"), col("step") + 1).cast("int")


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Add ``places``, the shuffled positions of the ``count`` records in each ``bucket``.

    Step i of the shuffle swaps index i with `swap_index`. SQL arrays are immutable, so the swaps
    are traced rather than applied. Each step has two moves: move 2i puts record i at the swap
    index, and move 2i + 1 puts the displaced record at index i. A record stays in place until the
    next move to its index, when the second move of that step relocates it. Resolving these links
    by pointer doubling exactly reproduces the sequential shuffle in O(n log n) time.
    """
    step = col("step")
    steps = buckets.repartition("bucket").withColumn(
        "step", explode(sequence(lit(0), col("count").cast("int") - 1))
    )
    first_move = struct((2 * step).alias("move"), swap_index(seed).alias("target"))
    second_move = struct((2 * step + 1).alias("move"), step.alias("target"))
    moves = steps.select("*", inline(array(first_move, second_move)))

    displacing_step = lead("step").over(
        Window.partitionBy("bucket", "target").orderBy("move")
    )
    linked_moves = moves.withColumn("onward", coalesce(2 * displacing_step + 1, "move"))
    moves_by_bucket = linked_moves.groupBy(*buckets.columns).agg(
        sort_array(collect_list(struct("move", "target", "onward"))).alias("moves")
    )

    sorted_moves = col("moves")
    final_moves = aggregate(
        doubling_strides(sorted_moves),
        sorted_moves["onward"],
        lambda links, _: transform(links, lambda link: links[link]),
    )
    record_final_moves = F.filter(final_moves, lambda _, move: move % 2 == 0)
    positions = transform(record_final_moves, lambda move: sorted_moves[move]["target"])
    return moves_by_bucket.select(*buckets.columns, positions.alias("places"))
