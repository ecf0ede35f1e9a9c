"""Reading the lending tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("books", "employees", "branch", "members", "issued_status", "return_status",
               "loan_events", "extract_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as ``<folder>/<name>.parquet``.

    The read is lazy: only the columns and row groups a query needs are
    scanned, because projections and filters are pushed into the scan.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables(Mapping):
    """Lazily opened tables of one folder, looked up by name."""

    def __init__(self, spark: SparkSession, folder: str, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __iter__(self):
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A view of the same folder with some tables swapped for new DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)


def read_tables(spark: SparkSession, folder: str, names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}
