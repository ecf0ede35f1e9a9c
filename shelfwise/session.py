"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

#: Settings every lending job expects. Adaptive execution re-plans joins and
#: partition counts from runtime sizes and splits skewed join partitions (the
#: self-service kiosk handles about a tenth of all loans, and one popular copy
#: draws a large share of desk requests). Dates are calendar dates in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # streaming dedup state holds one entry per desk request: keep it in RocksDB, off the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

#: Session setting naming the folder that written tables go to. When it is
#: unset, jobs write under ``spark.sql.warehouse.dir``.
OUTPUT_DIR_CONF = "spark.shelfwise.output.dir"


def build_session(app_name: str = "shelfwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`DEFAULT_CONF` plus ``conf`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    It is also registered as the context's checkpoint directory so that
    ``DataFrame.checkpoint()`` can cut lineage in iterative jobs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        # unset: use a folder under the output root, which the cluster shares
        configured = f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder that jobs write their tables under.

    The warehouse serves on clusters too: a ``file:`` path there may be a folder that every machine mounts.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shelfwise"


def dataset_dir(spark: SparkSession, source: str, job: str) -> str:
    """Output folder of ``job`` for the tables read from ``source``.

    Runs over different inputs never share an output folder; reruns over the
    same input resume from it.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{digest}/{job}"
