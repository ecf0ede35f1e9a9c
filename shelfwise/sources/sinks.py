"""Writing result tables, alone or several together.

Plain Parquet has no transactions, so a change to several tables is written
as new versions under a fresh commit id, and a commit record is written only
after every table is complete. Readers take the newest committed version, so
they see all of a change or none of it. Nothing is ever overwritten in place,
and no path that is being read is written.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir

#: Spark deletes a query's shuffle files when it ends if this is on, else when the driver collects its garbage.
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, *by: str, codec: str = "snappy") -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder, in one folder per value of ``by``, and read back.

    This cuts the lineage: later jobs, retries after a lost executor included,
    read the table instead of computing it again. So the shuffle files behind it
    are released at once, and a job of many steps needs the disk of one step.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_RELEASE_SHUFFLES, None)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.partitionBy(*by).option("compression", codec).parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(_RELEASE_SHUFFLES)
        else:
            spark.conf.set(_RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)


def save_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Materialise ``df`` as a Parquet table at ``path`` and return it read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def _new_commit_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], parallelism: int = 4) -> str:
    """Write every table of ``tables`` under ``root`` as one change.

    Each table lands in ``<root>/<name>/commit=<id>``; the commit record
    ``<root>/_commits/<id>`` is written last. If any write fails, no record
    is written and readers keep seeing the previous versions.
    """
    commit_id = _new_commit_id()
    # independent tables are written as concurrent Spark jobs; the record waits for all of them
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        futures = [pool.submit(df.write.mode("errorifexists").parquet, f"{root}/{name}/commit={commit_id}")
                   for name, df in tables.items()]
        for f in futures:
            f.result()
    record = spark.createDataFrame([(commit_id, sorted(tables))], "commit_id string, tables array<string>")
    record.coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/{commit_id}")
    return commit_id


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log, or None before the first commit; any other failure to read it is raised."""
    try:
        return spark.read.schema("commit_id string, tables array<string>").json(f"{root}/_commits/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_commit(spark: SparkSession, root: str, table: str) -> str | None:
    """Newest commit id that contains ``table``, or None."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    row = commits.filter(F.array_contains("tables", table)).agg(F.max("commit_id")).first()
    return row[0] if row else None


def read_committed(spark: SparkSession, root: str, table: str) -> DataFrame:
    commit_id = latest_commit(spark, root, table)
    if commit_id is None:
        raise FileNotFoundError(f"no committed version of {table} under {root}")
    return spark.read.parquet(f"{root}/{table}/commit={commit_id}")


def committed_ids(spark: SparkSession, root: str, table: str) -> list[str]:
    """Ids of every commit that wrote ``table`` (the commit log has one small row per commit)."""
    commits = _commits(spark, root)
    if commits is None:
        return []
    return [r[0] for r in commits.filter(F.array_contains("tables", table)).select("commit_id").collect()]


def read_all_committed(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """Rows of every committed version of an append-only table; uncommitted writes are ignored."""
    ids = committed_ids(spark, root, table)
    if not ids:
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", f"{root}/{table}").parquet(*[f"{root}/{table}/commit={i}" for i in ids])
    return df.drop("commit")


class StagedCommit:
    """Several table writes that become visible together.

    ``write`` stores a table under the pending commit id and returns it read
    back, so later steps build on the written rows instead of recomputing
    them; independent writes may run from several threads. ``finish``
    writes the commit record. A run that stops before
    ``finish`` leaves nothing that readers would see.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commit_id = _new_commit_id()
        self.tables: list[str] = []
        self._lock = threading.Lock()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}/commit={self.commit_id}"
        df.write.mode("errorifexists").parquet(path)
        with self._lock:
            self.tables.append(name)
        return self.spark.read.parquet(path)

    def finish(self) -> str:
        record = self.spark.createDataFrame([(self.commit_id, sorted(self.tables))],
                                            "commit_id string, tables array<string>")
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{self.commit_id}")
        return self.commit_id
