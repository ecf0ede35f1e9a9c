"""CSV extract loading compared with a plain-Python reading of the same rules."""

import datetime as dt
import decimal
import re
from collections import defaultdict

import pytest

from shelfwise.plans import jobs
from shelfwise.sources import extract

TOKEN = re.compile(r'"[^"]*"|NULL')
LINE = re.compile(r'(?:"[^"]*"|NULL)(?:,(?:"[^"]*"|NULL))*')


def _date(v):
    for fmt, shape in (("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%d/%m/%Y", r"\d{2}/\d{2}/\d{4}")):
        if re.fullmatch(shape, v, re.ASCII):
            try:
                return dt.datetime.strptime(v, fmt).date()
            except ValueError:
                return None
    return None


def _price(v):
    try:
        d = decimal.Decimal(v.strip())
    except decimal.InvalidOperation:
        return None
    q = d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return q if q == d and abs(q) < 10000 else None


def brute_force(lines, kind):
    """Good rows and bad line count of one kind, by the extract rules, one line at a time."""
    good, bad = [], 0
    for file_name, line_no, line in lines:
        if not file_name.startswith(kind.prefix) or line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        if not LINE.fullmatch(text):
            bad += 1
            continue
        values = [None if t == "NULL" else t[1:-1] for t in TOKEN.findall(text)]
        if len(values) != len(kind.file_columns):
            bad += 1
            continue
        row = dict(zip(kind.file_columns, values))
        ok = True
        for c in kind.dates:
            if row[c] is not None:
                row[c] = _date(row[c])
                ok = ok and row[c] is not None
        for c, _ in kind.decimals:
            if row[c] is not None:
                row[c] = _price(row[c])
                ok = ok and row[c] is not None
        for c in kind.masked_commas:
            if row[c] is not None:
                row[c] = row[c].replace(";", ",")
        if not ok:
            bad += 1
            continue
        good.append(tuple(row[c] for c in kind.columns))
    variants = defaultdict(set)
    key_index = kind.columns.index(kind.contract.key)
    for r in good:
        variants[r[key_index]].add(r)
    rows = {r for r in good if len(variants[r[key_index]]) == 1}
    conflicted = sum(1 for r in good if len(variants[r[key_index]]) > 1)
    return rows, bad + conflicted


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("kind", extract.KINDS, ids=lambda k: k.table)
def test_load_rows_match_brute_force(spark, data_dir, sf, kind):
    lines_df = spark.read.parquet(f"{data_dir}/{sf}/extract_lines.parquet")
    lines = [(r.file_name, r.line_no, r.line) for r in lines_df.collect()]
    rows, bad, _ = extract.load_rows(lines_df, kind)
    expected_rows, expected_bad = brute_force(lines, kind)
    assert set(tuple(r) for r in rows.collect()) == expected_rows
    assert bad.count() == expected_bad


def test_odd_lines(spark):
    # made-up extract lines covering every rule
    lines = [
        (1, "books_x.csv", 1, '"isbn","book_title","category","rental_price","status","author","publisher"\r'),
        (2, "books_x.csv", 2, '"A","One; Two","C","1.50","yes","au","Pub, Ltd"\r'),
        (3, "books_x.csv", 3, '"A","One; Two","C","1.50","yes","au","Pub, Ltd"\r'),
        (4, "books_x.csv", 4, '"B","T",NULL,"n/a","yes","au","p"\r'),
        (5, "books_x.csv", 5, "\r"),
        (6, "books_x.csv", 6, '"C","T","c","2.00","yes","au"'),
        (7, "books_x.csv", 7, '"D","  padded ","c",NULL,"NULL","au","p"'),
        (8, "books_x.csv", 8, '"E","x","c","1.00","yes","au","p"'),
        (9, "books_y.csv", 1, '"isbn","book_title","category","rental_price","status","author","publisher"'),
        (10, "books_y.csv", 2, '"E","y","c","1.00","yes","au","p"'),
        (11, "members_z.csv", 1, '"member_id","member_name","member_address","reg_date"'),
        (12, "members_z.csv", 2, '"M1","n","a","31/02/2025"'),
        (13, "members_z.csv", 3, '"M2","n","a","28/02/2025"'),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, file_name string, line_no int, line string")
    rows, bad, _ = extract.load_rows(df, extract.BOOK_FILES)
    got = {r.isbn: r for r in rows.collect()}
    assert set(got) == {"A", "D"}
    assert got["A"].book_title == "One, Two" and got["A"].publisher == "Pub, Ltd"
    assert got["D"].book_title == "  padded " and got["D"].status == "NULL" and got["D"].rental_price is None
    reasons = {(r.file_name, r.line_no): r.reason for r in bad.collect()}
    assert set(reasons) == {("books_x.csv", 4), ("books_x.csv", 6), ("books_x.csv", 8), ("books_y.csv", 2)}
    members, mbad, _ = extract.load_rows(df, extract.MEMBER_FILES)
    assert [r.member_id for r in members.collect()] == ["M2"]
    assert [r.line_no for r in mbad.collect()] == [2]
    report = {r.file_name: r for r in extract.file_report(df).collect()}
    assert (report["books_x.csv"].data_lines, report["books_x.csv"].rows_loaded, report["books_x.csv"].bad_lines) \
        == (6, 2, 3)


def test_load_job_loads_each_file_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = sorted(map(tuple, jobs.load_book_files(spark, folder).collect()))
    again = sorted(map(tuple, jobs.load_book_files(spark, folder).collect()))
    assert first == again and first
    report = jobs.load_extract_files(spark, folder)
    assert report.count() == report.select("file_name").distinct().count()
    assert jobs.load_extract_files(spark, folder).count() == report.count()


SQL_CASES = {
    "load_book_files": (jobs.load_book_files, extract.LOAD_BOOK_FILES_SQL),
    "load_member_files": (jobs.load_member_files, extract.LOAD_MEMBER_FILES_SQL),
    "load_loan_files": (jobs.load_loan_files, extract.LOAD_LOAN_FILES_SQL),
    "load_return_files": (jobs.load_return_files, extract.LOAD_RETURN_FILES_SQL),
    "load_extract_files": (jobs.load_extract_files, extract.LOAD_EXTRACT_FILES_SQL),
    "merge_member_files": (jobs.merge_member_files, extract.MERGE_MEMBER_FILES_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_loads_match_reference_sql(spark, data_dir, name, sf):
    from .oracle import duck_rows, same_rows
    job, sql = SQL_CASES[name]
    folder = f"{data_dir}/{sf}"
    df = job(spark, folder)
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols
    assert same_rows([tuple(r) for r in df.collect()], expected) is None
