"""Prefix computations over ordered logs, without a single-task window.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one
task; one popular copy can hold a large share of all desk requests, and a
window without ``partitionBy`` sends the whole log to one task. These helpers
split the order column into fixed-width buckets instead. Rows are ordered
within each (key, bucket), which holds at most ``width`` rows when the order
column is unique; a small per-bucket summary then carries values across
bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default bucket width in units of the order column.
DEFAULT_WIDTH = 1 << 16


def _bucket(order_col: str, width: int):
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def previous_value(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                   out_col: str, width: int = DEFAULT_WIDTH, where: Column | None = None,
                   about: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the nearest preceding row (by ``order_col``) with the same keys.

    Only rows where ``where`` holds count as preceding rows; every row gets
    a result. The first row of a key gets null, and so do rows with a null key.
    Rows with the same keys and ``order_col`` are copies: one of them is returned.
    ``about`` has one row per key, whose other columns are added to the key's rows.

    Rows move once, by key and bucket. What else is known of a key, its value at
    the end of each bucket and ``about``, comes together in one row per key and
    bucket first, so a key with very many rows is never gathered in one task.
    """
    keys = list(keys)
    b = "_bucket"
    counts = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    for key in keys:
        counts = counts & F.col(key).isNotNull()
    rows = df.withColumn(b, _bucket(order_col, width)).withColumn(
        "_contrib", F.when(counts, F.struct(F.col(value_col).alias("v"))))
    in_bucket = Window.partitionBy(*keys, b).orderBy(order_col)
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    # copies lie side by side in this order, so the first of them is told apart without another exchange
    tagged = (rows.withColumn("_prev_in_bucket", F.last("_contrib", ignorenulls=True).over(before))
              .withColumn("_is_copy", F.coalesce(F.lag(order_col).over(in_bucket) == F.col(order_col), F.lit(False)))
              .filter(~F.col("_is_copy")))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = (rows.groupBy(*keys, b)
             .agg(F.max_by("_contrib", F.when(F.col("_contrib").isNotNull(), F.col(order_col))).alias("_last"))
             .select(*keys, b, F.last("_last", ignorenulls=True).over(earlier).alias("_carry_in")))
    if about is not None:
        carry = carry.join(about, keys, "left")
    prev = F.coalesce(F.col("_prev_in_bucket"), F.col("_carry_in"))
    return (tagged.join(carry, [*keys, b], "left").withColumn(out_col, prev["v"])
            .drop(b, "_contrib", "_prev_in_bucket", "_is_copy", "_carry_in"))


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over all rows with a smaller ``order_col``.

    The cross-bucket step runs over one summary row per bucket, not over rows.
    """
    b = "_bucket"
    tagged = df.withColumn(b, _bucket(order_col, width))
    within = (Window.partitionBy(b).orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    tagged = tagged.withColumn("_max_in_bucket", F.max(value_col).over(within))
    per_bucket = tagged.groupBy(b).agg(F.max(value_col).alias("_bucket_max"))
    # one row per bucket: small whatever the size of the log
    earlier = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(b, F.max("_bucket_max").over(earlier).alias("_carry_in"))
    joined = tagged.join(carry, on=b, how="inner")
    return (joined.withColumn(out_col, F.greatest("_max_in_bucket", "_carry_in"))
                  .drop(b, "_max_in_bucket", "_carry_in"))


def sum_before(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str], value_col: str,
               out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over the preceding rows (by ``order``) with the same keys; 0 at first.

    ``bucket`` must not fall as ``order`` rises. Keys must not be null. A key's
    rows are summed bucket by bucket, so a key with very many rows is spread
    over as many tasks as it has buckets.
    """
    b = "_bucket"
    tagged = df.withColumn(b, bucket)
    before = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = (tagged.groupBy(*keys, b).agg(F.sum(value_col).alias("_sum"))
             .select(*keys, b, F.sum("_sum").over(earlier).alias("_carry_in")))
    total = F.coalesce(F.sum(value_col).over(before), F.lit(0))
    return (tagged.withColumn("_in_bucket", total).join(carry, [*keys, b])
            .withColumn(out_col, F.col("_in_bucket") + F.coalesce("_carry_in", F.lit(0)))
            .drop(b, "_in_bucket", "_carry_in"))
