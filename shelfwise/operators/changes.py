"""Row changes on immutable tables.

Spark tables are snapshots: a change yields a new DataFrame, which a job then
writes as a new version (see ``shelfwise.sources.sinks``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows, matching columns by name."""
    return df.unionByName(rows.select(*df.columns))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on the rows where ``condition`` is true; a null condition changes nothing."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is true; rows where it is null are kept."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def update_from(df: DataFrame, source: DataFrame, on: Sequence[str], assignments: Mapping[str, str]) -> DataFrame:
    """Set ``df`` columns from a source matched on ``on``; unmatched rows keep their values.

    ``assignments`` maps a target column to a source column. The source must
    hold each key once (a row is never multiplied); a matched null overwrites.
    """
    src = source.select(*on, *[F.col(s).alias(f"_src_{t}") for t, s in assignments.items()],
                        F.lit(True).alias("_matched"))
    joined = df.join(src, list(on), "left")
    hit = F.col("_matched").isNotNull()
    out = joined.withColumns({t: F.when(hit, F.col(f"_src_{t}")).otherwise(F.col(t)) for t in assignments})
    return out.select(*df.columns)


def preview_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows a change would remove and add, tagged 'removed' and 'added'; repeats kept.

    Each table is read once: a row value counts -1 where it was and +1 where it
    will be, and what is left over says how many copies go or come.
    """
    n, columns = "copies", before.columns
    while n in columns:
        n += "_"
    counts = before.withColumn(n, F.lit(-1)).unionByName(after.withColumn(n, F.lit(1))).groupBy(*columns).agg(F.sum(n).alias(n))
    change = F.when(F.col(n) < 0, "removed").otherwise("added")
    return (counts.filter(F.col(n) != 0).withColumn(n, F.explode(F.array_repeat(change, F.abs(n).cast("int"))))
            .select(F.col(n).alias("change"), *columns))


def upsert(df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Replace rows whose key is in ``rows`` and insert the new keys."""
    kept = df.join(rows.select(key), key, "left_anti")
    return kept.unionByName(rows.select(*df.columns))
