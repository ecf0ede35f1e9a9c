"""Integrity checks over the lending tables.

The tables arrive with nothing enforced: keys may repeat, ids may break their
pattern, text may exceed its declared width and references may dangle. Each
check is a set-based job returning the violating rows; ``integrity_audit``
runs them all and counts violations per column and rule. Null passes every
check except the key check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.contracts import FOREIGN_KEYS, ID_PATTERNS, LENDING_TABLES, STATUS_VALUES
from shelfwise.functions.text import id_pattern

Tables = Mapping[str, DataFrame]


def _row_key_column(table: str) -> str:
    return LENDING_TABLES[table].columns[0]


def _one_row_per_key(table: str, df: DataFrame) -> DataFrame:
    """Loan rows may be delivered twice as identical copies; report each loan once.

    Applied to the (few) violation rows rather than the table: copies are
    identical, so their violations are too.
    """
    if table == "issued_status":
        return df.distinct()
    return df


#: Keys are dealt into this many parts to be counted. Spark sorts rows on their way to more than 200 parts, which takes memory.
KEY_PARTS = 200


def duplicate_keys(tables: Tables) -> DataFrame:
    """Primary-key values stored in more than one row, and missing keys, with their row counts.

    Nearly every key is its own group, so grouping keys before they move would
    hold all keys of a file in memory and save nothing. The keys of all tables
    are dealt into small parts first, and each part is counted by itself.
    """
    keys = _union([tables[name].select(F.lit(i).alias("table"), F.col(contract.key).alias("key_value"))
                   for i, (name, contract) in enumerate(LENDING_TABLES.items())])
    names = F.array(*[F.lit(name) for name in LENDING_TABLES])
    return (keys.repartition(KEY_PARTS, "table", "key_value").groupBy("table", "key_value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter((F.col("occurrences") > 1) | F.col("key_value").isNull())
            .select(names[F.col("table")].alias("table_name"), "key_value", "occurrences"))


def id_pattern_violations(tables: Tables) -> DataFrame:
    """Identifiers that are not their prefix plus the declared number of digits.

    All pattern checks of a table run in one scan: failing values become an
    array that is exploded and counted.
    """
    by_table: dict[str, list[tuple[str, str, int]]] = {}
    for table, col, prefix, digits in ID_PATTERNS:
        by_table.setdefault(table, []).append((col, prefix, digits))
    parts = []
    for table, checks in by_table.items():
        failing = F.array_compact(F.array(*[
            F.when(F.col(c).isNotNull() & ~F.col(c).rlike(id_pattern(p, d)),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value")))
            for c, p, d in checks]))
        parts.append(tables[table].select(F.explode(failing).alias("v"))
                     .groupBy(F.col("v.column_name").alias("column_name"), F.col("v.bad_value").alias("bad_value"))
                     .agg(F.count(F.lit(1)).alias("occurrences"))
                     .select(F.lit(table).alias("table_name"), "column_name", "bad_value", "occurrences"))
    return _union(parts)


def status_domain_violations(books: DataFrame, allowed: list[str] = STATUS_VALUES) -> DataFrame:
    """Books whose status is set but is not exactly one of ``allowed``."""
    s = F.col("status")
    return books.filter(s.isNotNull() & ~s.isin(allowed)).select("isbn", "status")


def width_violations(tables: Tables) -> DataFrame:
    """Text longer than its declared width, in characters; nothing is truncated.

    Each table is scanned once: all of its width checks become one array that
    is filtered and exploded.
    """
    parts = []
    for name, contract in LENDING_TABLES.items():
        if not contract.widths:
            continue
        key = _row_key_column(name)
        df = tables[name]
        checks = F.array(*[F.struct(F.lit(col).alias("column_name"),
                                    F.length(F.col(col)).alias("value_length"),
                                    F.lit(width).alias("width"))
                           for col, width in contract.widths.items()])
        long_ = F.filter(checks, lambda x: x["value_length"] > x["width"])
        found = (df.select(F.col(key).alias("row_key"), F.explode(long_).alias("v"))
                 .select(F.lit(name).alias("table_name"), F.col("v.column_name").alias("column_name"),
                         "row_key", F.col("v.value_length").cast("int").alias("value_length")))
        parts.append(_one_row_per_key(name, found))
    return _union(parts)


def _named_values(table: str, with_key: bool) -> Column:
    """A row's references as an array of (column_name, parent, value, stored); with its own key, which is stored, if asked."""
    found = [(col, parent, False) for child, col, parent, _, _ in FOREIGN_KEYS if child == table]
    if with_key:
        found.append((LENDING_TABLES[table].key, table, True))
    return F.array(*[F.struct(F.lit(col).alias("column_name"), F.lit(parent).alias("parent"), F.col(col).alias("value"),
                              F.lit(stored).alias("stored")) for col, parent, stored in found])


def orphan_references(tables: Tables) -> DataFrame:
    """Non-null references whose value matches no parent key (exact text).

    Keys and references of all tables are reduced to distinct values in one
    aggregation, which tells the values without a parent; a second scan finds
    the rows that hold them. So each table is read twice, however many
    references it has, and rows without a violation are never shuffled.
    """
    parents = {parent for _, _, parent, _, _ in FOREIGN_KEYS}
    values = _union([tables[name].select(F.explode(_named_values(name, name in parents)).alias("v")).select("v.*")
                     for name in LENDING_TABLES if name in parents or any(name == fk[0] for fk in FOREIGN_KEYS)])
    missing = (values.filter("value IS NOT NULL").groupBy("parent", "value").agg(F.max("stored").alias("stored"))
               .filter(~F.col("stored")).select("parent", "value"))
    references = _union([tables[child].select(F.lit(child).alias("table_name"), F.col(_row_key_column(child)).alias("row_key"),
                                              F.explode(_named_values(child, False)).alias("v"))
                         for child in dict.fromkeys(fk[0] for fk in FOREIGN_KEYS)]).select("table_name", "row_key", "v.*")
    return (references.join(missing, ["parent", "value"])
            .select("table_name", "column_name", "row_key", F.col("value").alias("missing_value")).distinct())


def check_foreign_key(child: DataFrame, col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null ``col`` names no parent."""
    p = parent.select(F.col(parent_key).alias("_pk"))
    return child.filter(F.col(col).isNotNull()).join(p, F.col(col) == p["_pk"], "left_anti")


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are null or stored more than once, with their counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col(key).isNull() | (F.col("occurrences") > 1))


def integrity_details(tables: Tables) -> dict[str, DataFrame]:
    """Every check's detail rows, by rule name."""
    return {
        "primary_key": duplicate_keys(tables),
        "pattern": id_pattern_violations(tables),
        "domain": status_domain_violations(tables["books"]),
        "width": width_violations(tables),
        "foreign_key": orphan_references(tables),
    }


def integrity_summary(details: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per (table, column, rule) from the detail rows."""
    keyed = {
        "primary_key": lambda d: d.select("table_name",
                                          F.when(F.col("table_name") == "books", "isbn")
                                          .when(F.col("table_name") == "employees", "emp_id")
                                          .when(F.col("table_name") == "branch", "branch_id")
                                          .when(F.col("table_name") == "members", "member_id")
                                          .when(F.col("table_name") == "issued_status", "issued_id")
                                          .otherwise("return_id").alias("column_name")),
        "pattern": lambda d: d.select("table_name", "column_name"),
        "domain": lambda d: d.select(F.lit("books").alias("table_name"), F.lit("status").alias("column_name")),
        "width": lambda d: d.select("table_name", "column_name"),
        "foreign_key": lambda d: d.select("table_name", "column_name"),
    }
    parts = [keyed[rule](df).withColumn("rule", F.lit(rule)) for rule, df in details.items()]
    return (_union(parts).groupBy("table_name", "column_name", "rule")
            .agg(F.count(F.lit(1)).alias("violations")))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_KEYS_SQL = """
SELECT 'books' AS table_name, isbn AS key_value, count(*) AS occurrences FROM books GROUP BY isbn HAVING count(*) > 1 OR isbn IS NULL
UNION ALL SELECT 'employees', emp_id, count(*) FROM employees GROUP BY emp_id HAVING count(*) > 1 OR emp_id IS NULL
UNION ALL SELECT 'branch', branch_id, count(*) FROM branch GROUP BY branch_id HAVING count(*) > 1 OR branch_id IS NULL
UNION ALL SELECT 'members', member_id, count(*) FROM members GROUP BY member_id HAVING count(*) > 1 OR member_id IS NULL
UNION ALL SELECT 'issued_status', issued_id, count(*) FROM issued_status GROUP BY issued_id HAVING count(*) > 1 OR issued_id IS NULL
UNION ALL SELECT 'return_status', return_id, count(*) FROM return_status GROUP BY return_id HAVING count(*) > 1 OR return_id IS NULL
"""

_PATTERN_SQL_PARTS = [
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS bad_value, count(*) AS occurrences FROM {t} "
    f"WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '{p}[0-9]{{{n}}}') GROUP BY {c}"
    for t, c, p, n in ID_PATTERNS
]
ID_PATTERN_VIOLATIONS_SQL = "\nUNION ALL ".join(_PATTERN_SQL_PARTS)

STATUS_DOMAIN_VIOLATIONS_SQL = "SELECT isbn, status FROM books WHERE status IS NOT NULL AND status NOT IN ('yes', 'no')"


def _width_sql() -> str:
    parts = []
    for name, contract in LENDING_TABLES.items():
        key = contract.columns[0]
        for col, width in contract.widths.items():
            parts.append(f"SELECT DISTINCT '{name}' AS table_name, '{col}' AS column_name, {key} AS row_key, "
                         f"length({col})::INTEGER AS value_length FROM {name} WHERE length({col}) > {width}")
    return "\nUNION ALL ".join(parts)


WIDTH_VIOLATIONS_SQL = _width_sql()


def _orphan_sql() -> str:
    parts = []
    for child, col, parent, pk, _ in FOREIGN_KEYS:
        key = LENDING_TABLES[child].columns[0]
        parts.append(f"SELECT DISTINCT '{child}' AS table_name, '{col}' AS column_name, {key} AS row_key, "
                     f"{col} AS missing_value FROM {child} c WHERE {col} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{col})")
    return "\nUNION ALL ".join(parts)


ORPHAN_REFERENCES_SQL = _orphan_sql()

INTEGRITY_AUDIT_SQL = f"""
WITH d AS (
  SELECT table_name, CASE table_name WHEN 'books' THEN 'isbn' WHEN 'employees' THEN 'emp_id'
         WHEN 'branch' THEN 'branch_id' WHEN 'members' THEN 'member_id' WHEN 'issued_status' THEN 'issued_id'
         ELSE 'return_id' END AS column_name, 'primary_key' AS rule FROM ({DUPLICATE_KEYS_SQL})
  UNION ALL SELECT table_name, column_name, 'pattern' FROM ({ID_PATTERN_VIOLATIONS_SQL})
  UNION ALL SELECT 'books', 'status', 'domain' FROM ({STATUS_DOMAIN_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, column_name, 'width' FROM ({WIDTH_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, column_name, 'foreign_key' FROM ({ORPHAN_REFERENCES_SQL}))
SELECT table_name, column_name, rule, count(*) AS violations FROM d GROUP BY ALL
"""


def null_profile(tables: Tables, names: list[str] | None = None) -> DataFrame:
    """Null count of every column of every table, zeros included.

    Each table is scanned once: one aggregate counts the nulls of all its
    columns, then ``unpivot`` turns the single row into one row per column.
    """
    parts = []
    for name in names or list(LENDING_TABLES):
        df = tables[name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        parts.append(counts.unpivot([], df.columns, "column_name", "null_count")
                     .select(F.lit(name).alias("table_name"), F.lower("column_name").alias("column_name"),
                             F.col("null_count").cast("long")))
    return _union(parts)


def _null_profile_sql() -> str:
    parts = []
    for name, contract in LENDING_TABLES.items():
        for col in contract.columns:
            parts.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, "
                         f"count(*) FILTER (WHERE {col} IS NULL) AS null_count FROM {name}")
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def check_loaded_rows(stored: Tables, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """Key and reference checks for rows about to be added to stored tables.

    A loaded key that is already stored breaks the key; a loaded reference
    must name a parent that is stored or loaded in the same batch. Only the
    loaded rows are checked, and the stored side contributes key columns only.
    Returns (table_name, column_name, row_key, rule, value).
    """
    parts = []
    for name, rows in loaded.items():
        key = LENDING_TABLES[name].key
        clash = rows.join(stored[name].select(key).distinct(), key, "left_semi")
        parts.append(clash.select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"),
                                  F.col(key).alias("row_key"), F.lit("primary_key").alias("rule"),
                                  F.col(key).alias("value")))
    for child, col, parent, parent_key, _ in FOREIGN_KEYS:
        if child not in loaded:
            continue
        parents = stored[parent].select(F.col(parent_key).alias("_pk"))
        if parent in loaded:
            parents = parents.unionByName(loaded[parent].select(F.col(parent_key).alias("_pk")))
        rows = loaded[child].filter(F.col(col).isNotNull())
        key = LENDING_TABLES[child].key
        parts.append(rows.join(parents.distinct(), F.col(col) == F.col("_pk"), "left_anti")
                     .select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                             F.col(key).alias("row_key"), F.lit("foreign_key").alias("rule"),
                             F.col(col).alias("value")))
    return _union(parts)


def check_pattern(df: DataFrame, col: str, prefix: str, digits: int) -> DataFrame:
    """Rows whose non-null ``col`` is not ``prefix`` followed by exactly ``digits`` digits."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~c.rlike(id_pattern(prefix, digits)))


def check_domain(df: DataFrame, col: str, allowed: list[str]) -> DataFrame:
    """Rows whose non-null ``col`` is not exactly one of ``allowed``."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~c.isin(allowed))


def check_width(df: DataFrame, widths: Mapping[str, int], decimals: Mapping[str, str] | None = None) -> DataFrame:
    """Rows with text longer than its width, or a number that overflows its decimal type.

    ``decimals`` maps a column to a type such as ``decimal(6,2)``; a non-null
    value whose cast to it fails is an overflow. Nothing is truncated.
    """
    bad = [F.length(F.col(c)) > w for c, w in widths.items()]
    bad += [F.col(c).isNotNull() & F.col(c).try_cast(t).isNull() for c, t in (decimals or {}).items()]
    cond = bad[0]
    for b in bad[1:]:
        cond = cond | b
    return df.filter(F.coalesce(cond, F.lit(False)))
