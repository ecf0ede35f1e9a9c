"""The lending rules and desk counters as Structured Streaming jobs.

``LendingRulesStream`` applies the issue and return rules to desk requests
as they arrive:

* redelivered requests are dropped by their ``seq``; the numbers decided so far
  are kept as bitmaps, in which a full stretch of the log is one small row;
* every micro-batch is decided by the same vectorised replay as the batch
  job (:func:`shelfwise.operators.lending.replay_loan_events`), starting
  from each copy's availability after the earlier micro-batches;
* that availability is kept in generations of ``snapshot_every`` batches:
  a full snapshot when a generation opens, then small per-batch deltas (only
  the copies a batch touched), so reading the state before a batch costs one
  snapshot and a few deltas, and no folder grows with the stream's age.

Decisions, rejection messages and availability are written under the
micro-batch id with dynamic partition overwrite, so a micro-batch that is
retried after a failure replaces its own output. Nothing is decided twice or
skipped, whatever the split into micro-batches and however often the job is
stopped and restarted. Order is ``seq`` within a micro-batch and arrival
between micro-batches: a request that comes after a later one was decided is
judged by the copy's state at that time, since no decision is taken back.

``DailyDeskActivity`` counts distinct requests per UTC day and kind. A
48-hour event-time watermark bounds the dedup and count state: a day is
final once the latest request seen is 48 hours past its end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.contracts import LOAN_EVENTS_SCHEMA
from shelfwise.functions.dates import utc_date
from shelfwise.functions.scans import DEFAULT_WIDTH
from shelfwise.operators.lending import (apply_statuses, final_availability, issue_message, replay_loan_events,
                                         return_message)

#: Numbers in one bucket of Spark's bitmap functions.
BUCKET = 32_768
REQUEST_COLUMNS = ["seq", "request_id", "isbn", "kind"]
DECISION_COLUMNS = [*REQUEST_COLUMNS, "decision", "reason"]


def request_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Desk requests read as a stream of the Parquet files arriving in ``folder``, which may be a pattern."""
    reader = spark.readStream.schema(LOAN_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def rejection_alerts(decisions: DataFrame) -> DataFrame:
    """Messages for requests rejected because the copy was on loan or not on loan."""
    msg = (F.when(F.col("reason") == "not_available", issue_message(F.col("isbn")))
            .otherwise(return_message(F.col("isbn"))))
    return (decisions.filter(F.col("reason").isin("not_available", "not_borrowed"))
            .select("seq", "request_id", "isbn", msg.alias("message")))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has written to ``path``; no rows if it hasn't written any."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*empty.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


def _merged_bits(state: DataFrame) -> DataFrame:
    """One row per ``bucket`` with all its ``bits``; null stands for a full one."""
    merged = state.groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"), F.bool_or(F.col("bits").isNull()).alias("full"))
    full = F.col("full") | (F.bitmap_count("bits") == BUCKET)
    return merged.select("bucket", F.when(~full, F.col("bits")).alias("bits"))


def _unseen(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Rows of ``batch`` whose ``seq`` isn't set in ``seen``."""
    if seen is None:
        return batch
    placed = batch.withColumn("_bucket", F.bitmap_bucket_number("seq"))
    state = seen.join(placed.select(F.col("_bucket").alias("bucket")).distinct(), "bucket", "left_semi")
    state = state.select(F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits"), F.lit(True).alias("_known"))
    place = F.bitmap_bit_position("seq")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    old = F.col("_known") & (F.col("_bits").isNull() | (F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1))
    return placed.join(state, "_bucket", "left").filter(~F.coalesce(old, F.lit(False))).select(*batch.columns)


class LendingRulesStream:
    """Continuous lending rules: decisions, rejection messages and availability under ``output``."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str, snapshot_every: int = 20,
                 width: int = DEFAULT_WIDTH):
        self.spark = spark
        self.output = output.rstrip("/")
        self.checkpoint = checkpoint
        self.snapshot_every = snapshot_every
        self.width = width

    @property
    def decisions_path(self) -> str:
        return f"{self.output}/decisions"

    @property
    def alerts_path(self) -> str:
        return f"{self.output}/alerts"

    def _generation(self, batch_id: int) -> str:
        return f"{self.output}/state/gen={batch_id // self.snapshot_every}"

    def _read(self, path: str) -> DataFrame | None:
        """What was written to ``path``; None only if nothing was. An unreadable state must stop the stream."""
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _before(self, batch_id: int, snapshot: str, deltas: str) -> DataFrame | None:
        """State rows as of the start of a micro-batch, with the ``batch_id`` that wrote them (-1: the snapshot).

        State is kept in generations of ``snapshot_every`` batches: the batch
        that opens a generation writes a full snapshot, the others write only
        what they changed. Reading it costs one snapshot and fewer than
        ``snapshot_every`` small deltas, however long the stream has run.
        """
        if batch_id == 0:
            return None
        gen = self._generation(batch_id - 1)
        full, changed = self._read(f"{gen}/{snapshot}"), self._read(f"{gen}/{deltas}")
        parts = [full.withColumn("batch_id", F.lit(-1).cast("long"))] if full is not None else []
        if changed is not None:
            parts.append(changed.withColumn("batch_id", F.col("batch_id").cast("long")).filter(F.col("batch_id") < batch_id))
        return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None

    def availability_before(self, batch_id: int) -> DataFrame | None:
        """(isbn, status) of every copy a micro-batch before ``batch_id`` touched."""
        state = self._before(batch_id, "snapshot", "deltas")
        return state.groupBy("isbn").agg(F.max_by("status", "batch_id").alias("status")) if state is not None else None

    def seen_before(self, batch_id: int) -> DataFrame | None:
        """The ``seq`` numbers decided before ``batch_id``: ``bits`` of each ``bucket`` of 32,768, null where all are set.

        So a log without gaps costs one small row per bucket, and any other one bit per number.
        """
        state = self._before(batch_id, "seen", "seen-deltas")
        return _merged_bits(state) if state is not None else None

    def _save(self, batch_id: int, before: DataFrame | None, change: DataFrame, merge: Callable[[DataFrame], DataFrame],
              snapshot: str, deltas: str) -> None:
        """Writes the state after a batch: all of it if the batch opens a generation, else what changed."""
        if batch_id % self.snapshot_every:
            _write_batch(change, f"{self._generation(batch_id)}/{deltas}", batch_id)
            return
        after = change.withColumn("batch_id", F.lit(batch_id))
        if before is not None:
            after = before.withColumn("batch_id", F.lit(-1)).unionByName(after)
        merge(after).write.mode("overwrite").parquet(f"{self._generation(batch_id)}/{snapshot}")

    def _sink(self, batch: DataFrame, batch_id: int) -> None:
        seen = self.seen_before(batch_id)
        # requests whose numbers share a bitmap come together, so each task builds whole bitmaps and not a part of every one
        placed = batch.withColumn("_bucket", F.bitmap_bucket_number("seq")).repartition("_bucket")
        batch = _unseen(placed.dropDuplicates(["_bucket", "seq"]).drop("_bucket"), seen).persist()
        try:
            touched = batch.select("isbn").filter(F.col("isbn").isNotNull()).distinct()
            books = self._books().select("isbn", "status").join(touched, "isbn", "left_semi")
            prior = self.availability_before(batch_id)
            if prior is not None:
                books = apply_statuses(books, prior)
            decisions = replay_loan_events(batch, books, self.width).select(*DECISION_COLUMNS)
            _write_batch(decisions, self.decisions_path, batch_id)
            # read back this batch's own folder: no listing of earlier batches
            written = self._read(f"{self.decisions_path}/batch_id={batch_id}")
            written = (written.select(*DECISION_COLUMNS) if written is not None
                       else decisions.limit(0))
            _write_batch(rejection_alerts(written), self.alerts_path, batch_id)
            self._save(batch_id, prior, final_availability(written),
                       lambda rows: rows.groupBy("isbn").agg(F.max_by("status", "batch_id").alias("status")), "snapshot", "deltas")
            bits = (batch.groupBy(F.bitmap_bucket_number("seq").alias("bucket"))
                    .agg(F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("bits")))
            self._save(batch_id, seen, bits, _merged_bits, "seen", "seen-deltas")
        finally:
            batch.unpersist()

    def start(self, requests: DataFrame, books: DataFrame | Callable[[], DataFrame], available_now: bool = True):
        """Start deciding ``requests``. A function that opens the books is called for each micro-batch, so new copies count."""
        self._books = books if callable(books) else lambda: books
        # the columns are chosen before the batches are cut: a batch can't leave columns unread in its files
        writer = (requests.select(*REQUEST_COLUMNS).writeStream.option("checkpointLocation", self.checkpoint)
                  .foreachBatch(self._sink))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def decisions(self) -> DataFrame:
        return _written(self.spark, self.decisions_path, "seq long, request_id string, isbn string, kind string, "
                                                         "decision string, reason string")

    def alerts(self) -> DataFrame:
        return _written(self.spark, self.alerts_path, "seq long, request_id string, isbn string, message string")


class DailyDeskActivity:
    """Distinct requests per UTC day and kind.

    Two outputs: ``updates`` carries the running count of every (day, kind)
    touched by a micro-batch (the latest one is the count so far), and
    ``finished`` receives each (day, kind) exactly once, when the watermark
    has passed the end of the day, so downstream jobs can trust it. Requests
    may come up to two days after the end of their day: the watermark lies
    behind by that and the day itself.
    """

    def __init__(self, spark: SparkSession, output: str, checkpoint: str, lateness: str = "72 hours"):
        self.spark = spark
        self.output = output.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")
        self.lateness = lateness

    def counts_stream(self, requests: DataFrame) -> DataFrame:
        once = (requests.withWatermark("event_ts", self.lateness)
                .dropDuplicates(["seq", "event_ts"]))
        return (once.groupBy(F.window("event_ts", "1 day").alias("w"), "kind")
                .agg(F.count(F.lit(1)).alias("requests"))
                .select(utc_date(F.col("w.start")).alias("day"), "kind", "requests"))

    def _updates(self, batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{self.output}/updates", batch_id)

    def _finished(self, batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{self.output}/finished", batch_id)

    def start(self, requests: DataFrame, available_now: bool = True) -> list:
        """Start both outputs; returns the two streaming queries."""
        queries = []
        for mode, sink, name in (("update", self._updates, "updates"), ("append", self._finished, "finished")):
            writer = (self.counts_stream(requests).writeStream.outputMode(mode)
                      .option("checkpointLocation", f"{self.checkpoint}/{name}")
                      .foreachBatch(sink))
            writer = writer.trigger(availableNow=True) if available_now else writer
            queries.append(writer.start())
        return queries

    def result(self) -> DataFrame:
        """Latest count of every (day, kind): each update carries the running total."""
        updates = _written(self.spark, f"{self.output}/updates", "day date, kind string, requests long, batch_id long")
        return (updates.groupBy("day", "kind")
                .agg(F.max_by("requests", "batch_id").alias("requests"))
                .select("day", "kind", F.col("requests").cast("long")))

    def finished_days(self) -> DataFrame:
        return _written(self.spark, f"{self.output}/finished", "day date, kind string, requests long")


# Reference SQL (DuckDB) for the final results of the streams over the stored request log.

STREAM_DAILY_DESK_ACTIVITY_SQL = """
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, kind, count(DISTINCT seq) AS requests
FROM loan_events GROUP BY ALL
"""
