"""Daily review queues of the highest-risk accounts for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, pmod, row_number

from ledgerhound.functions.times import day_of
from ledgerhound.functions.values import all_not_null
from ledgerhound.sources.tables import LABEL

QUEUE_LENGTH = 100

# Take the top K within each hash bucket first, so no single task ranks all of a day's accounts.
_TOP_K_BUCKETS = 256


def build_review_queues(
    scores_df: DataFrame, payments_df: DataFrame, length: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the top ``length`` accounts by score for each model and payment day.

    Ties go to the lower ``user_id``, and duplicates count once. ``precision_so_far`` is the fraud
    rate among labelled accounts up to each rank (``place``). Labels never affect the ranking.
    """
    valid_scores_df = scores_df.filter(col("score").isNotNull()).select(
        "tx_id", "model_name", LABEL, "score"
    )
    valid_payments_df = payments_df.filter(all_not_null(["user_id", "ts"])).withColumn(
        "day", day_of("ts")
    )
    accounts_df = (
        valid_scores_df.distinct()
        .join(valid_payments_df.select("tx_id", "user_id", "day").distinct(), "tx_id")
        .groupBy("model_name", "day", "user_id")
        .agg(
            F.max("score").alias("top_score"),
            count("*").alias("n_payments"),
            F.max(LABEL).alias(LABEL),
        )
    )
    score_order = Window.orderBy(desc("top_score"), "user_id")
    bucket_window = score_order.partitionBy(
        "model_name", "day", pmod(F.hash("user_id"), lit(_TOP_K_BUCKETS))
    )
    queue_window = score_order.partitionBy("model_name", "day")
    for window in (bucket_window, queue_window):
        ranked_df = accounts_df.withColumn("place", row_number().over(window))
        accounts_df = ranked_df.filter(col("place") <= length)
    precision_at_k = avg(LABEL).over(queue_window).alias("precision_so_far")
    return accounts_df.select(
        "model_name",
        "day",
        "place",
        "user_id",
        "top_score",
        "n_payments",
        LABEL,
        precision_at_k,
    )
