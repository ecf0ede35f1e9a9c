"""The end-to-end lending database build.

Steps, in order: typed tables exist before anything is loaded; the waiting
CSV files are loaded (new members merged, other rows appended); books are
repaired (title commas, return ISBNs, availability by the two ISBN-matched
updates); every integrity check runs on the result; the standard reports
are produced. All tables, check details and reports are committed together,
and the job returns one row per written table with its row count.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.contracts import LENDING_TABLES
from shelfwise.functions.dates import EXTRACT_DATE
from shelfwise.operators import changes, integrity, lending
from shelfwise.plans import reports
from shelfwise.sources import extract
from shelfwise.sources.sinks import StagedCommit
from shelfwise.sources.tables import Tables


def build_lending_database(spark: SparkSession, tables: Tables, root: str,
                           as_of: dt.date | str | None = EXTRACT_DATE) -> DataFrame:
    commit = StagedCommit(spark, root)
    stored = {name: tables[name] for name in LENDING_TABLES}

    # load the waiting files: each kind is parsed once, its judged lines written, rows and bad lines derived
    lines = tables["extract_lines"]
    with ThreadPoolExecutor(max_workers=len(extract.KINDS)) as pool:
        judged = dict(zip([k.table for k in extract.KINDS], pool.map(
            lambda k: commit.write(f"{k.table}_lines", extract.judge_lines(lines, k)), extract.KINDS)))
    loaded = {k.table: extract.loaded_rows(judged[k.table], k) for k in extract.KINDS}
    bad = [extract.bad_lines(judged[k.table]).withColumn("target_table", F.lit(k.table)) for k in extract.KINDS]
    bad_all = bad[0]
    for b in bad[1:]:
        bad_all = bad_all.unionByName(b)
    commit.write("bad_lines", bad_all)

    db = dict(stored)
    db["members"] = changes.upsert(stored["members"], loaded["members"], "member_id")
    for name in ("books", "issued_status", "return_status"):
        db[name] = stored[name].unionByName(loaded[name], allowMissingColumns=True)

    # repair, then write the database tables
    db["books"], db["return_status"] = lending.post_load_repair(db["books"], db["issued_status"],
                                                                db["return_status"])
    with ThreadPoolExecutor(max_workers=4) as pool:
        written = dict(zip(db, pool.map(lambda name: commit.write(name, db[name].select(*stored[name].columns)), db)))

    # validate the written tables (staff and branches are both written before either is checked),
    # and produce the saved reports; these writes are independent and run as concurrent jobs
    w = written
    derived = {f"violations_{rule}": df for rule, df in integrity.integrity_details(w).items()}
    derived.update({
        "branch_performance": reports.branch_performance(
            w["issued_status"], w["return_status"], w["employees"], w["branch"], w["books"]),
        "active_members": reports.active_members(w["issued_status"], as_of),
        "high_rental_books": reports.high_rental_books(w["books"]),
        "book_issues_summary": reports.book_issues_summary(w["issued_status"], w["books"]),
    })
    with ThreadPoolExecutor(max_workers=4) as pool:
        stored_back = dict(zip(derived, pool.map(lambda item: commit.write(*item), derived.items())))
    commit.write("integrity_audit", integrity.integrity_summary(
        {name.removeprefix("violations_"): df for name, df in stored_back.items() if name.startswith("violations_")}))
    commit_id = commit.finish()

    counts = [spark.read.parquet(f"{commit.root}/{name}/commit={commit_id}")
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count", F.lit(commit_id).alias("commit_id"))
              for name in commit.tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
