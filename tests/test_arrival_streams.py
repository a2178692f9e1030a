"""Hourly counts, bursts and report matching: any order, batch size, delay and restart give the batch result."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rows import data_dir, spark_rows
from test_streaming import arrive, split_table
from triage.plans import inbox
from triage.streaming import arrivals, feedback, jobs


@pytest.fixture(scope="module")
def staged(spark, scratch):
    """Messages in six files: three in order of receipt, and three that hold rows of all times."""
    base = os.path.join(scratch, "arrivals")
    table = spark.read.parquet(os.path.join(data_dir("odd"), "messages.parquet")).select("*")
    late = F.xxhash64("msg_id") % 5 == 0
    for name, rows in (("late", table.where(late).repartition(3)), ("timely", table.where(~late).repartitionByRange(3, "received_at"))):
        rows.write.parquet(os.path.join(base, name))
    files = [os.path.join(base, n, f) for n in ("timely", "late") for f in sorted(os.listdir(os.path.join(base, n))) if f.endswith(".parquet")]
    return base, files, table.collect()


def in_two_runs(staged, name, order, start):
    """Let the files arrive in the given order, with a stop in the middle."""
    base, files, _ = staged
    data = os.path.join(base, name)
    half = len(order) // 2
    for part in (order[:half], order[half:]):
        for i in part:
            arrive([files[i]], os.path.join(data, "messages.parquet"))
        jobs.run_to_end(start(data, os.path.join(base, name + "_out"), os.path.join(base, name + "_ckpt")))
    return os.path.join(base, name + "_out")


@pytest.mark.parametrize("name,order,delay,files_per_batch", [
    ("short", [0, 1, 2, 3, 4, 5], "1 minute", 1), ("newest_first", [2, 5, 1, 4, 0, 3], "1 minute", 1),
    ("long", [3, 0, 4, 1, 5, 2], "300 days", 2)])
def test_hourly_counts_hold_late_rows(spark, staged, name, order, delay, files_per_batch):
    out = in_two_runs(staged, name, order, lambda data, table, checkpoint: arrivals.hourly_counts_stream(
        spark, data, table, checkpoint, delay, files_per_batch))
    got = {(int(r.at), r.v1): r["count"] for r in arrivals.hourly_counts(spark, out).withColumn("at", F.unix_seconds("hour_start")).collect()}
    want = Counter((int(r.received_at.timestamp()) // 3600 * 3600, r.v1) for r in staged[2])
    assert got == want
    late = spark.read.parquet(out).agg(F.sum("late")).first()[0]
    assert late is None if delay == "300 days" else late > 0


def plain_bursts(rows, pause=600):
    by_sender = defaultdict(dict)
    for r in rows:
        by_sender[r.sender_id][r.msg_id] = r.received_at
    found = []
    for sender, seen in by_sender.items():
        times = sorted(seen.values())
        start, n = times[0], 1
        for before, now in zip(times, times[1:]):
            if (now - before).total_seconds() >= pause:
                found.append((sender, start, before, n))
                start, n = now, 0
            n += 1
        found.append((sender, start, times[-1], n))
    return sorted(found)


@pytest.mark.parametrize("name,order", [("bursts", [0, 1, 2, 3, 4, 5]), ("bursts_mixed", [5, 2, 0, 4, 3, 1])])
def test_bursts_equal_a_pass_over_sorted_messages(spark, staged, name, order):
    out = in_two_runs(staged, name, order, lambda data, table, checkpoint: arrivals.sender_bursts_stream(
        spark, data, table + "_seen", table, checkpoint, max_files_per_trigger=2))
    assert sorted(map(tuple, arrivals.bursts(spark, out).collect())) == plain_bursts(staged[2])


def test_bursts_end_after_exactly_the_pause_and_go_on_past_midnight(spark):
    # Made-up messages: sender 1 is hit by the exact pause, sender 2 writes around midnight.
    seconds = [(1, 0, 1), (1, 599, 2), (1, 1199, 3), (1, 1799, 4), (2, 86_390, 5), (2, 86_700, 6), (2, 86_700, 7), (2, 86_700, 7)]
    rows = (spark.createDataFrame(seconds, "sender_id long, at long, msg_id long").withColumn("received_at", F.timestamp_seconds("at"))
            .withColumn("day", F.floor(F.col("at") / 86_400).cast("int")))
    days = arrivals.daily_bursts(rows).select("sender_id", F.inline("bursts"))
    got = arrivals.join_bursts(days, ["sender_id"], 600).select("sender_id", F.unix_seconds("burst_start"), F.unix_seconds("burst_end"), "messages")
    assert sorted(map(tuple, got.collect())) == [(1, 0, 599, 2), (1, 1199, 1199, 1), (1, 1799, 1799, 1), (2, 86_390, 86_700, 3)]


def test_precision_is_that_of_the_tables_for_any_arrival(spark, scratch):
    source, base = data_dir("sf0.001"), os.path.join(scratch, "feedback")
    model = inbox.load_or_fit_spam_model(spark, source)
    box = split_table(spark, source, "inbox", os.path.join(base, "i"), 3)
    reports = split_table(spark, source, "label_reports", os.path.join(base, "r"), 3)
    data, out = os.path.join(base, "data"), os.path.join(base, "out")
    for some_box, some_reports in ((box[:1], reports[1:]), (box[1:], reports[:1])):
        arrive(some_box, os.path.join(data, "inbox.parquet"))
        arrive(some_reports, os.path.join(data, "label_reports.parquet"))
        jobs.run_to_end(feedback.verdict_precision_stream(spark, data, model, out + "_matches", out, out + "_ckpt", max_files_per_trigger=1))
    got = {(r.day, r.predicted): (r.reported, r.confirmed) for r in feedback.verdict_precision(spark, out).collect()}

    verdicts = {r.msg_id: r.predicted_label.strip().lower() for r in inbox.verdicts(model, spark.read.parquet(f"{source}/inbox.parquet")).collect()}
    received = {r.msg_id: r.received_at for r in spark.read.parquet(f"{source}/inbox.parquet").collect()}
    newest = {}
    for r in spark.read.parquet(f"{source}/label_reports.parquet").where("label is not null").collect():
        if r.msg_id in verdicts and 0 <= (r.reported_at - received[r.msg_id]).total_seconds() <= 720 * 3600:
            newest[r.msg_id] = max(newest.get(r.msg_id, (r.reported_at, -1, "")), (r.reported_at, r.report_id, r.label.strip().lower()))
    want = defaultdict(lambda: (0, 0))
    for msg_id, (_, _, label) in newest.items():
        key = (received[msg_id].astimezone(dt.timezone.utc).date(), verdicts[msg_id])
        want[key] = (want[key][0] + 1, want[key][1] + (label == verdicts[msg_id]))
    assert got == dict(want) and got
    assert spark_rows(feedback.verdict_feedback_stream(spark, source)) == spark_rows(feedback.verdict_precision(spark, out))
