"""Loading the waiting CSV extracts into typed lending rows.

The extracts arrive as text lines (one row per line of a file, with the file
name and line number), so a load is an ordinary distributed job: lines are
split and typed with built-in expressions on the executors, and files of any
number and size are handled the same way.

Rules of the extract format:

* line 1 of every file is the header and is skipped; one trailing carriage
  return is dropped; empty lines are skipped;
* a value is either double-quoted text, taken exactly (spaces kept, commas
  allowed), or the bare token ``NULL``, which is null;
* dates are ``yyyy-MM-dd`` or ``dd/MM/yyyy`` and must be real calendar dates.

A line is bad when it has the wrong number of values or a value that does
not fit its declared type. Identical good rows load once; different good
rows that share a key are all bad, since neither can be trusted. Bad lines
are kept with their file, line number and reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.contracts import BOOKS, ISSUED_STATUS, MEMBERS, RETURN_STATUS, TableContract

_TOKEN = r'"[^"]*"|NULL'
_LINE = rf"\A(?:{_TOKEN})(?:,(?:{_TOKEN}))*\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DMY_DATE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


@dataclass(frozen=True)
class ExtractKind:
    """One kind of extract file: its name prefix, contract, and typed columns."""
    prefix: str
    contract: TableContract
    #: columns parsed as dates, and as decimals with their type
    dates: tuple[str, ...] = ()
    decimals: tuple[tuple[str, str], ...] = ()
    #: text columns in which ';' stands for a masked ','
    masked_commas: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return self.contract.name

    @property
    def file_columns(self) -> list[str]:
        return self.contract.columns

    @property
    def columns(self) -> list[str]:
        return self.contract.table_columns


BOOK_FILES = ExtractKind("books_", BOOKS, decimals=(("rental_price", "decimal(6,2)"),), masked_commas=("book_title",))
MEMBER_FILES = ExtractKind("members_", MEMBERS, dates=("reg_date",))
LOAN_FILES = ExtractKind("issued_status_", ISSUED_STATUS, dates=("issued_date",))
RETURN_FILES = ExtractKind("return_status_", RETURN_STATUS, dates=("return_date",))
KINDS = (BOOK_FILES, MEMBER_FILES, LOAN_FILES, RETURN_FILES)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's header, one trailing CR dropped, empty lines removed."""
    text = F.regexp_replace("line", r"\r\z", "")
    return (lines.filter(F.col("line_no") > 1)
                 .select("file_name", "line_no", text.alias("text"))
                 .filter(F.col("text") != ""))


def parse_date(value: Column) -> Column:
    """A real calendar date in either accepted layout, else null."""
    return (F.when(value.rlike(_ISO_DATE), F.try_to_date(value, "yyyy-MM-dd"))
             .when(value.rlike(_DMY_DATE), F.try_to_date(value, "dd/MM/yyyy")))


def split_values(text: Column) -> Column:
    """The line's values as an array (null for ``NULL``), or null if the line is not well formed."""
    tokens = F.regexp_extract_all(text, F.lit(f"({_TOKEN})"), 1)
    values = F.transform(tokens, lambda t: F.when(t == "NULL", F.lit(None).cast("string"))
                         .otherwise(F.substring(t, 2, F.length(t) - 2)))
    return F.when(text.rlike(_LINE), values)


def parse_lines(lines: DataFrame, kind: ExtractKind) -> tuple[DataFrame, DataFrame]:
    """Split and type the lines of one kind of file.

    Returns ``(parsed, bad)``: parsed lines with typed columns plus
    ``file_name`` and ``line_no``, and bad lines with ``reason``. Duplicate
    handling is left to :func:`load_rows`.
    """
    mine = data_lines(lines.filter(F.col("file_name").startswith(kind.prefix)))
    n = len(kind.file_columns)
    split = mine.withColumn("_v", split_values(F.col("text")))
    typed = {c: F.col("_v")[i] for i, c in enumerate(kind.file_columns)}
    problems = []
    for c in kind.dates:
        typed[c] = parse_date(F.col("_v")[kind.file_columns.index(c)])
        problems.append(F.when(F.col("_v")[kind.file_columns.index(c)].isNotNull() & typed[c].isNull(),
                               F.lit(f"bad {c}")))
    for c, dtype in kind.decimals:
        raw = F.col("_v")[kind.file_columns.index(c)]
        typed[c] = raw.try_cast(dtype)
        # a value that the column could hold only rounded doesn't fit either
        fits = F.coalesce(typed[c] == raw.try_cast("decimal(38,18)"), F.lit(False))
        problems.append(F.when(raw.isNotNull() & ~fits, F.lit(f"bad {c}")))
    for c in kind.masked_commas:
        typed[c] = F.replace(typed[c], F.lit(";"), F.lit(","))
    reason = (F.when(F.col("_v").isNull(), F.lit("malformed line"))
               .when(F.size("_v") != n, F.concat(F.lit(f"expected {n} values, found "), F.size("_v").cast("string")))
               .otherwise(F.coalesce(*problems, F.lit(None).cast("string")) if problems
                          else F.lit(None).cast("string")))
    judged = split.withColumn("reason", reason)
    bad = judged.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason",
                                                            F.col("text").alias("line"))
    good = judged.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", F.col("text").alias("_line"), *[typed[c].cast(f.dataType).alias(c)
                                  for c, f in zip(kind.columns, [kind.contract.schema[c] for c in kind.columns])])
    return good, bad


def typed_lines(lines: DataFrame, kind: ExtractKind) -> DataFrame:
    """Every data line of one kind of file with its typed values and ``reason`` (null when it reads well)."""
    parsed, bad = parse_lines(lines, kind)
    typed_nulls = [F.lit(None).cast(kind.contract.schema[c].dataType).alias(c) for c in kind.columns]
    return (parsed.select("file_name", "line_no", F.col("_line").alias("line"), F.lit(None).cast("string").alias("reason"),
                          *kind.columns)
            .unionByName(bad.select("file_name", "line_no", "line", "reason", *typed_nulls)))


def mark_conflicts(typed: DataFrame, kind: ExtractKind) -> DataFrame:
    """``typed`` lines with a ``reason`` also on good ones whose key a different good row shares."""
    parsed = typed.filter(F.col("reason").isNull())
    key = kind.contract.key
    row = F.struct(*[F.col(c) for c in kind.columns])
    conflicts = (parsed.groupBy(key).agg(F.count_distinct(row).alias("_variants"))
                 .filter(F.col("_variants") > 1).select(key, F.lit(f"{key} shared by different rows").alias("_c")))
    good = (parsed.join(conflicts, key, "left")
            .select("file_name", "line_no", "line", F.col("_c").alias("reason"), *kind.columns))
    return good.unionByName(typed.filter(F.col("reason").isNotNull()))


def judge_lines(lines: DataFrame, kind: ExtractKind) -> DataFrame:
    """Every data line of one kind of file with its typed values and ``reason`` (null when it loads)."""
    return mark_conflicts(typed_lines(lines, kind), kind)


def loaded_rows(judged: DataFrame, kind: ExtractKind) -> DataFrame:
    """Distinct rows of the lines that load."""
    return judged.filter(F.col("reason").isNull()).select(*kind.columns).dropDuplicates(kind.columns)


def bad_lines(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def load_rows(lines: DataFrame, kind: ExtractKind) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed rows of one kind of file, with key conflicts set aside.

    Returns ``(rows, bad, good_lines)``: one row per distinct good row whose
    key no different good row shares; every bad line with its reason
    (including both sides of a key conflict); and the lines that load.
    """
    judged = judge_lines(lines, kind)
    return loaded_rows(judged, kind), bad_lines(judged), judged.filter(F.col("reason").isNull())


def kind_report(lines: DataFrame, judged: DataFrame, kind: ExtractKind) -> DataFrame:
    """Per file of one kind: data lines, distinct rows loaded and bad lines."""
    files = lines.filter(F.col("file_name").startswith(kind.prefix)).select("file_name").distinct()
    per_file = judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"))
    loaded = (judged.filter(F.col("reason").isNull()).select("file_name", *kind.columns).dropDuplicates()
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded")))
    zero = F.lit(0).cast("long")
    return (files.join(per_file, "file_name", "left").join(loaded, "file_name", "left")
            .select("file_name", F.lit(kind.table).alias("target_table"),
                    F.coalesce("data_lines", zero).alias("data_lines"),
                    F.coalesce("rows_loaded", zero).alias("rows_loaded"),
                    F.coalesce("bad_lines", zero).alias("bad_lines")))


def file_report(lines: DataFrame) -> DataFrame:
    """Per file of every kind: target table, data lines, rows loaded and bad lines."""
    parts = [kind_report(lines, judge_lines(lines, kind), kind) for kind in KINDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _load_sql(kind: ExtractKind, with_file: bool = False) -> str:
    """DuckDB SQL for the lines of one kind: judged, typed, with key conflicts marked."""
    n = len(kind.file_columns)
    typed = []
    checks = []
    for i, c in enumerate(kind.file_columns, start=1):
        v = f"vals[{i}]"
        if c in kind.dates:
            iso = f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(TRY_STRPTIME({v}, '%Y-%m-%d') AS DATE) END"
            dmy = f"CASE WHEN regexp_full_match({v}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN TRY_CAST(TRY_STRPTIME({v}, '%d/%m/%Y') AS DATE) END"
            typed.append(f"coalesce({iso}, {dmy}) AS {c}")
            checks.append(f"({v} IS NULL OR coalesce({iso}, {dmy}) IS NOT NULL)")
        elif any(c == d for d, _ in kind.decimals):
            dtype = dict(kind.decimals)[c]
            typed.append(f"TRY_CAST({v} AS {dtype.upper()}) AS {c}")
            checks.append(f"({v} IS NULL OR coalesce(TRY_CAST({v} AS {dtype.upper()}) = TRY_CAST({v} AS DECIMAL(38,18)), false))")
        elif c in kind.masked_commas:
            typed.append(f"replace({v}, ';', ',') AS {c}")
        else:
            typed.append(f"{v} AS {c}")
    cols = ", ".join(kind.columns)
    key = kind.contract.key
    file_cols = "file_name, line_no, " if with_file else ""
    return f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM extract_lines
           WHERE starts_with(file_name, '{kind.prefix}') AND line_no > 1),
d AS (SELECT * FROM l WHERE t <> ''),
p AS (SELECT file_name, line_no, regexp_full_match(t, '(?:"[^"]*"|NULL)(?:,(?:"[^"]*"|NULL))*') AS ok,
             list_transform(regexp_extract_all(t, '("[^"]*"|NULL)', 1),
                            lambda x: CASE WHEN x = 'NULL' THEN NULL ELSE x[2:-2] END) AS vals FROM d),
v AS (SELECT file_name, line_no, {", ".join(typed)}, ({" AND ".join(checks) or "true"}) AS fits
      FROM p WHERE ok AND len(vals) = {n}),
good AS (SELECT file_name, line_no, {cols} FROM v WHERE fits),
conf AS (SELECT {key} FROM (SELECT DISTINCT {cols} FROM good) GROUP BY {key} HAVING count(*) > 1),
loaded AS (SELECT * FROM good g WHERE NOT EXISTS (SELECT 1 FROM conf c WHERE c.{key} IS NOT DISTINCT FROM g.{key}))
SELECT DISTINCT {file_cols}{cols} FROM loaded"""


LOAD_BOOK_FILES_SQL = _load_sql(BOOK_FILES)
LOAD_MEMBER_FILES_SQL = _load_sql(MEMBER_FILES)
LOAD_LOAN_FILES_SQL = _load_sql(LOAN_FILES)
LOAD_RETURN_FILES_SQL = _load_sql(RETURN_FILES)


def _report_sql(kind: ExtractKind) -> str:
    cols = ", ".join(kind.columns)
    return f"""SELECT f.file_name, '{kind.table}' AS target_table,
       (SELECT count(*) FROM extract_lines e WHERE e.file_name = f.file_name AND e.line_no > 1
        AND regexp_replace(e.line, '\\r$', '') <> '')::BIGINT AS data_lines,
       (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM ({_load_sql(kind, with_file=True)}) x
                              WHERE x.file_name = f.file_name))::BIGINT AS rows_loaded,
       ((SELECT count(*) FROM extract_lines e WHERE e.file_name = f.file_name AND e.line_no > 1
         AND regexp_replace(e.line, '\\r$', '') <> '')
        - (SELECT count(*) FROM ({_load_sql(kind, with_file=True)}) x WHERE x.file_name = f.file_name))::BIGINT
        AS bad_lines
FROM (SELECT DISTINCT file_name FROM extract_lines WHERE starts_with(file_name, '{kind.prefix}')) f"""


LOAD_EXTRACT_FILES_SQL = "\nUNION ALL\n".join(_report_sql(k) for k in KINDS)

MERGE_MEMBER_FILES_SQL = f"""
WITH loaded AS ({_load_sql(MEMBER_FILES)})
SELECT * FROM members m WHERE NOT EXISTS (SELECT 1 FROM loaded x WHERE x.member_id = m.member_id)
UNION ALL SELECT * FROM loaded
"""

POST_EXTRACT_FILES_SQL = f"""
WITH nb AS ({LOAD_BOOK_FILES_SQL}), nl AS ({LOAD_LOAN_FILES_SQL}), nr AS ({LOAD_RETURN_FILES_SQL}),
b AS (SELECT isbn, status FROM books UNION ALL SELECT isbn, status FROM nb WHERE isbn IS NULL OR isbn NOT IN (SELECT isbn FROM books)),
i AS (SELECT issued_id, issued_book_isbn, issued_date FROM issued_status UNION
      SELECT issued_id, issued_book_isbn, issued_date FROM nl WHERE issued_id NOT IN (SELECT issued_id FROM issued_status)),
r AS (SELECT issued_id FROM return_status UNION
      SELECT issued_id FROM nr WHERE return_id IS NULL OR return_id NOT IN (SELECT return_id FROM return_status)),
s AS (SELECT issued_book_isbn AS isbn, count(*) AS loans, max(issued_date) AS last_issued,
             count(*) FILTER (NOT EXISTS (SELECT 1 FROM r WHERE r.issued_id = i.issued_id)) AS open_loans FROM i GROUP BY 1)
SELECT b.isbn, CASE WHEN s.open_loans > 0 THEN 'no' WHEN s.loans > 0 THEN 'yes' ELSE b.status END AS status,
       coalesce(s.loans, 0) AS loans, coalesce(s.open_loans, 0) AS open_loans, s.last_issued
FROM b LEFT JOIN s ON s.isbn = b.isbn
"""
