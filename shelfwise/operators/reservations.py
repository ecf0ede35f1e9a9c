"""Reservations: desk requests replayed as a hold system would serve them.

A copy's level is 1 while it is available, 0 while it is on loan, and -n while
n requests wait for it. An issue request lowers the level by one; a return
raises it by one, but never above 1. Such a walk with a ceiling is its free sum
less what the sum ever had above the ceiling, so sums and maxima over a copy's
earlier requests give every level without a replay, bucket by bucket.

While someone waits, every return serves the queue. So the request that joined at
place p gets the copy with the p-th return after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.scans import DEFAULT_WIDTH
from shelfwise.operators.lending import AVAILABLE, ISSUE, ON_LOAN, RETURN


def reservation_queue(events: DataFrame, books: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Each request that had to wait: its place in the queue, and the return that gave it the copy.

    Requests are taken in ``seq`` order. Other kinds than 'issue' and 'return',
    unknown copies and copies of another status than 'yes' or 'no' don't count.
    ``served_seq`` is null while the request still waits.
    """
    stocked = (books.filter(F.col("status").isin(AVAILABLE, ON_LOAN))
               .select("isbn", (F.col("status") == AVAILABLE).cast("long").alias("start")))
    requests = (events.filter(F.col("kind").isin(ISSUE, RETURN))
                .select("seq", "kind", "request_id", "isbn", "member_id").distinct().join(stocked, "isbn")
                .withColumn("step", F.when(F.col("kind") == RETURN, 1).otherwise(-1).cast("long"))
                .withColumn("bucket", F.floor(F.col("seq") / width)))

    within = Window.partitionBy("isbn", "bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    local = (requests.withColumn("total", F.sum("step").over(within))
             .withColumn("returned", F.count_if(F.col("kind") == RETURN).over(within))
             .withColumn("peak", F.max("total").over(within)))
    earlier = Window.partitionBy("isbn").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (local.groupBy("isbn", "bucket")
             .agg(F.sum("step").alias("step"), F.max("total").alias("peak"),
                  F.count_if(F.col("kind") == RETURN).alias("returned"))
             .withColumn("total_in", F.coalesce(F.sum("step").over(earlier), F.lit(0)))
             .withColumn("returned_in", F.coalesce(F.sum("returned").over(earlier), F.lit(0)))
             .withColumn("peak", F.col("total_in") + F.col("peak"))
             .select("isbn", "bucket", "total_in", "returned_in", F.max("peak").over(earlier).alias("peak_in")))

    total = F.col("start") + F.col("total_in") + F.col("total")
    peak = F.col("start") + F.greatest(F.col("peak_in"), F.col("total_in") + F.col("peak"))
    replayed = (local.join(carry, ["isbn", "bucket"])
                .withColumn("level", total - F.greatest(F.lit(0), peak - 1))
                .withColumn("return_no", F.col("returned_in") + F.col("returned")))
    waiting = (replayed.filter((F.col("kind") == ISSUE) & (F.col("level") < 0))
               .select("seq", "request_id", "isbn", "member_id", (-F.col("level")).alias("position"),
                       (F.col("return_no") - F.col("level")).alias("return_no")))
    returns = replayed.filter(F.col("kind") == RETURN).select("isbn", "return_no", F.col("seq").alias("served_seq"))
    return (waiting.join(returns, ["isbn", "return_no"], "left")
            .select("seq", "request_id", "isbn", "member_id", "position", "served_seq"))
