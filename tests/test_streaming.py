"""Streaming jobs: equal to the batch answer however input is split, across restarts."""

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.contracts import LOAN_EVENTS_SCHEMA
from shelfwise.operators import lending
from shelfwise.sources.tables import Tables
from shelfwise.streaming.desk import DailyDeskActivity, LendingRulesStream, _merged_bits, _unseen, request_stream


def _split_into_files(spark, events, folder, bounds):
    """Write the log as several files by seq range, named so they arrive in order."""
    for i, (lo, hi) in enumerate(bounds):
        part = events.filter((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1)
        part.write.mode("overwrite").parquet(f"{folder}/staging-{i:03d}")
    return [f"{folder}/staging-{i:03d}" for i in range(len(bounds))]


def _move_parts(staged, inbox, i):
    os.makedirs(inbox, exist_ok=True)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.link(f"{staged}/{name}", f"{inbox}/{i:03d}-{name}")


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_stream_equals_replay_across_restarts(spark, data_dir, snapshot_every):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    t = Tables(spark, f"{data_dir}/odd")
    events = t["loan_events"]
    hi = events.agg(F.max("seq")).first()[0] + 1
    cuts = [0, hi // 5, hi // 2, hi * 3 // 4, hi]
    staged = _split_into_files(spark, events, scratch, list(zip(cuts, cuts[1:])))
    inbox = f"{scratch}/inbox"
    job = LendingRulesStream(spark, f"{scratch}/out", f"{scratch}/ckpt", snapshot_every=snapshot_every)
    # deliver the files in two rounds, stopping the job in between
    for i in (0, 1):
        _move_parts(staged[i], inbox, i)
    job.start(request_stream(spark, inbox, max_files_per_trigger=1), t["books"]).awaitTermination()
    for i in (2, 3):
        _move_parts(staged[i], inbox, i)
    # a copy of already decided requests arrives again
    _move_parts(staged[0], inbox, 9)
    job.start(request_stream(spark, inbox, max_files_per_trigger=1), t["books"]).awaitTermination()
    got = [(r.seq, r.decision, r.reason) for r in job.decisions().collect()]
    assert len(got) == len({g[0] for g in got})
    batch = {(r.seq, r.decision, r.reason) for r in lending.replay_loan_events(events, t["books"]).collect()}
    assert set(got) == batch
    alerts = job.alerts().collect()
    assert len(alerts) == sum(1 for g in got if g[2] in ("not_available", "not_borrowed"))


def test_stream_reads_only_what_it_decides_by(spark, capsys):
    # made-up copies and requests: one delivered twice, and copies and kinds that are missing or unknown
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    books = spark.createDataFrame([("A", "yes"), ("B", "no"), ("C", None)], "isbn string, status string")
    asked = [(1, "issue", "A"), (1, "issue", "A"), (2, "issue", "A"), (3, "return", "B"), (4, "issue", None), (5, None, "A"),
             (6, "issue", "C"), (7, "issue", "Z"), (8, "return", "A")]
    events = spark.createDataFrame([(seq, None, kind, f"R{seq}", isbn, "M", "E", "L") for seq, kind, isbn in asked], LOAN_EVENTS_SCHEMA)
    events.write.parquet(f"{scratch}/requests")
    job = LendingRulesStream(spark, f"{scratch}/out", f"{scratch}/ckpt")
    query = job.start(request_stream(spark, f"{scratch}/requests"), books)
    query.awaitTermination()
    assert {(r.seq, r.request_id, r.reason) for r in job.decisions().collect()} == {
        (1, "R1", None), (2, "R2", "not_available"), (3, "R3", None), (4, "R4", "unknown_book"), (5, "R5", "bad_kind"),
        (6, "R6", "no_status"), (7, "R7", "unknown_book"), (8, "R8", None)}
    assert job.decisions().count() == 8
    capsys.readouterr()
    query.explain()
    read = capsys.readouterr().out.partition("ReadSchema: ")[2].partition(">")[0]
    assert "isbn" in read and not any(column in read for column in ("event_ts", "member_id", "emp_id", "issued_id"))


def test_each_bitmap_of_a_batch_is_built_in_one_task(spark, capsys):
    # made-up requests: numbers of two bitmaps, one request delivered three times
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    seqs = [1, 2, 2, 2, 3, 40_000, 40_001]
    events = spark.createDataFrame([(seq, None, "issue", f"R{seq}", "A", None, None, None) for seq in seqs], LOAN_EVENTS_SCHEMA)
    events.repartition(4).write.parquet(f"{scratch}/requests")
    job, save = LendingRulesStream(spark, f"{scratch}/out", f"{scratch}/ckpt"), LendingRulesStream._save

    def shown(batch_id, before, change, merge, snapshot, deltas):
        if snapshot == "seen":
            change.explain()
        save(job, batch_id, before, change, merge, snapshot, deltas)

    job._save = shown
    job.start(request_stream(spark, f"{scratch}/requests"), spark.createDataFrame([("A", "yes")], "isbn string, status string")).awaitTermination()
    plan = capsys.readouterr().out
    assert "hashpartitioning(_bucket#" in plan and "hashpartitioning(seq#" not in plan
    assert sorted(r.seq for r in job.decisions().collect()) == sorted(set(seqs))
    assert job.seen_before(1).count() == 2


def test_numbers_seen_are_kept_as_bits(spark):
    numbers = lambda *ranges: spark.createDataFrame([(n,) for r in ranges for n in r], "seq long")
    bits = lambda df: df.groupBy(F.bitmap_bucket_number("seq").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("bits"))
    first, second = numbers(range(1, 20_000), range(40_000, 50_000, 3)), numbers(range(20_000, 32_769), [99_999])
    state = _merged_bits(bits(first).unionByName(bits(second)))
    assert state.filter("bits IS NULL").count() == 1  # 1 to 32,768 without a gap
    asked = numbers(range(0, 100_001))
    known = {r.seq for r in first.unionByName(second).collect()}
    assert {r.seq for r in _unseen(asked, state).collect()} == set(range(100_001)) - known


def test_daily_activity_counts_distinct_requests(spark, data_dir):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    t = Tables(spark, f"{data_dir}/odd")
    events = t["loan_events"]
    staged = _split_into_files(spark, events, scratch, [(0, 1 << 62)])
    inbox = f"{scratch}/inbox"
    _move_parts(staged[0], inbox, 0)
    job = DailyDeskActivity(spark, f"{scratch}/out", f"{scratch}/ckpt")
    for query in job.start(request_stream(spark, inbox)):
        query.awaitTermination()
    got = {(r.day, r.kind): r.requests for r in job.result().collect()}
    seqs = defaultdict(set)
    for r in events.select(F.to_date("event_ts").alias("day"), "kind", "seq").collect():
        seqs[(r.day, r.kind)].add(r.seq)
    expected = {k: len(v) for k, v in seqs.items()}
    # the stored log holds no copy later than 48 hours after its first arrival
    assert got == expected


def test_finished_days_are_written_once_when_complete(spark, data_dir):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    t = Tables(spark, f"{data_dir}/odd")
    events = t["loan_events"]
    days = sorted({r.d for r in events.select(F.to_date("event_ts").alias("d")).distinct().collect()})
    # deliver the log day by day, so the watermark moves forward between micro-batches
    inbox = f"{scratch}/inbox"
    job = DailyDeskActivity(spark, f"{scratch}/out", f"{scratch}/ckpt")
    staged = _split_into_files(spark, events.withColumn("_d", F.to_date("event_ts")).filter(F.col("_d") <= days[9])
                               .drop("_d"), scratch, [(0, 1 << 62)])
    _move_parts(staged[0], inbox, 0)
    for query in job.start(request_stream(spark, inbox)):
        query.awaitTermination()
    later = events.withColumn("_d", F.to_date("event_ts")).filter(F.col("_d") > days[9]).drop("_d")
    later.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/staging-late")
    _move_parts(f"{scratch}/staging-late", inbox, 1)
    for query in job.start(request_stream(spark, inbox)):
        query.awaitTermination()
    finished = [(r.day, r.kind, r.requests) for r in job.finished_days().collect()]
    assert len(finished) == len({(d, k) for d, k, _ in finished})
    final = {(r.day, r.kind): r.requests for r in job.result().collect()}
    assert finished and all(final[(d, k)] == n for d, k, n in finished)
    assert max(d for d, _, _ in finished) < days[-1]
