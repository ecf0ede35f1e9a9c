"""Referential actions: deleting and renaming keys, and delete guards.

The declared references (``shelfwise.contracts.FOREIGN_KEYS``) decide what
a key change does to other tables: a set-null reference is cleared when its
parent is deleted and follows the parent's new key when it is renamed; a
refusing reference blocks both. Staff ids, for instance, are referenced by
branch managers and loans. The keys to change are a list given by the
caller, so the key tables built from them are broadcast; the large tables
are only filtered and rewritten, never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.contracts import FOREIGN_KEYS, LENDING_TABLES


class ReferentialError(ValueError):
    """A key change that the declared rules refuse; ``keys`` holds every key in the way, if rows are."""

    def __init__(self, message: str, keys: DataFrame | None = None):
        super().__init__(message)
        self.keys = keys


def _id_table(spark: SparkSession, ids: Sequence[str], name: str) -> DataFrame:
    return spark.createDataFrame([(i,) for i in ids], f"{name} string")


def _refuse_if_restricted(tables: Mapping[str, DataFrame], parent: str, keys: DataFrame, action: str) -> None:
    """Raise when a refusing child still refers to one of ``keys`` (column ``_k``)."""
    for child, col, p, _, rule in FOREIGN_KEYS:
        if p != parent or rule != "restrict":
            continue
        blocked = (tables[child].join(keys, F.col(col) == F.col("_k"), "left_semi")
                   .select(col).distinct())
        if not blocked.isEmpty():
            raise ReferentialError(f"cannot {action} {parent} keys still named by {child}.{col}", blocked)


def _set_null_children(parent: str) -> list[tuple[str, str]]:
    return [(child, col) for child, col, p, _, rule in FOREIGN_KEYS if p == parent and rule == "set_null"]


def delete_keys(tables: Mapping[str, DataFrame], parent: str,
                keys: Sequence[str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete parent rows by key and clear every set-null reference to them.

    Refused (:class:`ReferentialError`, nothing changed) when a refusing
    child still names a deleted key. Returns the change log (table_name,
    row_key, change, column_name, old_value; identical loan copies give one
    row) and the rewritten tables. Keys that match no row change nothing.
    """
    pk = LENDING_TABLES[parent].key
    spark = tables[parent].sparkSession
    wanted = F.broadcast(_id_table(spark, keys, "_id"))
    # bounded by the caller's list of keys
    deleted = F.broadcast(tables[parent].select(F.col(pk).alias("_k"))
                          .join(wanted, F.col("_k") == F.col("_id"), "left_semi").distinct())
    _refuse_if_restricted(tables, parent, deleted, "delete")
    logs = [tables[parent].join(deleted, F.col(pk) == F.col("_k"), "left_semi").select(
        F.lit(parent).alias("table_name"), F.col(pk).alias("row_key"), F.lit("deleted").alias("change"),
        F.lit(None).cast("string").alias("column_name"), F.col(pk).alias("old_value"))]
    new = {parent: tables[parent].join(deleted, F.col(pk) == F.col("_k"), "left_anti")}
    for child, col in _set_null_children(parent):
        df = new.get(child, tables[child])
        key = LENDING_TABLES[child].columns[0]
        logs.append(df.join(deleted, F.col(col) == F.col("_k"), "left_semi")
                    .select(F.lit(child), F.col(key), F.lit("set_null"), F.lit(col), F.col(col))
                    .toDF(*logs[0].columns).distinct())
        gone = deleted.select(F.col("_k").alias("_gone"))
        new[child] = _clear(df, col, gone)
    log = logs[0]
    for part in logs[1:]:
        log = log.unionByName(part)
    return log, new


def delete_employees_set_null(employees: DataFrame, branch: DataFrame, issued: DataFrame,
                              emp_ids: Sequence[str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete staff accounts; branches lose the manager and loans the account (set null)."""
    return delete_keys({"employees": employees, "branch": branch, "issued_status": issued}, "employees", emp_ids)


def _clear(df: DataFrame, col: str, gone: DataFrame) -> DataFrame:
    marked = df.join(gone, F.col(col) == F.col("_gone"), "left")
    return marked.withColumn(col, F.when(F.col("_gone").isNotNull(), F.lit(None).cast("string"))
                             .otherwise(F.col(col))).select(*df.columns)


def rename_keys(tables: Mapping[str, DataFrame], parent: str,
                key_map: Mapping[str, str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Change parent keys by a one-to-one map and carry the new keys to every cascading reference.

    Refused (:class:`ReferentialError`, nothing changed) when the map is not
    one-to-one, a new key is already in use, or a refusing child names an
    old key. Returns the change log (table_name, row_key, column_name,
    old_value, new_value; ``row_key`` is the row's first column before the
    change, identical loan copies give one row) and the rewritten tables.
    """
    olds, news = list(key_map), list(key_map.values())
    if len(set(news)) != len(news) or len(set(olds)) != len(olds):
        raise ReferentialError("the key map is not one-to-one")
    pk = LENDING_TABLES[parent].key
    spark = tables[parent].sparkSession
    new_ids = F.broadcast(_id_table(spark, news, "_new"))
    taken = [r[0] for r in tables[parent].join(new_ids, F.col(pk) == F.col("_new"), "left_semi")
             .select(pk).distinct().limit(len(news)).collect()]
    if taken:
        raise ReferentialError(f"new keys already in use: {sorted(taken)}")
    # bounded by the caller's map
    m = F.broadcast(spark.createDataFrame(list(key_map.items()), "_k string, _newid string"))
    _refuse_if_restricted(tables, parent, m.select("_k"), "rename")

    def changes(df: DataFrame, table: str, col: str) -> DataFrame:
        key = LENDING_TABLES[table].columns[0]
        out = df.join(m, F.col(col) == F.col("_k"), "inner").select(
            F.lit(table).alias("table_name"), F.col(key).alias("row_key"), F.lit(col).alias("column_name"),
            F.col("_k").alias("old_value"), F.col("_newid").alias("new_value"))
        # identical loan copies give one change
        return out.distinct() if table == "issued_status" else out

    def carry(df: DataFrame, col: str) -> DataFrame:
        j = df.join(m, F.col(col) == F.col("_k"), "left")
        return j.withColumn(col, F.coalesce("_newid", col)).select(*df.columns)

    log = changes(tables[parent], parent, pk)
    new = {parent: carry(tables[parent], pk)}
    for child, col in _set_null_children(parent):
        df = new.get(child, tables[child])
        log = log.unionByName(changes(tables[child], child, col))
        new[child] = carry(df, col)
    return log, new


def rename_employee_ids(employees: DataFrame, branch: DataFrame, issued: DataFrame,
                        key_map: Mapping[str, str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rename staff accounts and carry the new ids to branch managers and loans."""
    return rename_keys({"employees": employees, "branch": branch, "issued_status": issued}, "employees", key_map)


def restricted_loan_deletes(candidates: DataFrame, returns: DataFrame) -> DataFrame:
    """Loans of a deletion request that returns still refer to, with the number of such returns.

    ``candidates`` has an ``issued_id`` column.
    """
    c = candidates.select("issued_id").distinct()
    return returns.select("issued_id").join(c, "issued_id").groupBy("issued_id").agg(F.count(F.lit(1)).alias("returns"))
