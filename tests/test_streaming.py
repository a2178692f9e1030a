"""Streams over a table split into several files: batches, restart, and final equality."""

import os
import shutil

import pytest

from rows import data_dir, spark_rows
from triage.plans import messages, reports
from triage.streaming import jobs


def split_table(spark, src_dir, name, dst_dir, parts):
    """Write a table as ``parts`` files, each its own folder of one file, for staged arrival."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    staged = os.path.join(dst_dir, "_staged")
    df.repartition(parts).write.mode("overwrite").parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def arrive(files, table_dir):
    os.makedirs(table_dir, exist_ok=True)
    for f in files:
        shutil.copy(f, table_dir)


@pytest.mark.parametrize("job,batch_fn,table,keys", [
    ("class_counts_stream", messages.message_class_counts, "messages", ["v1"]),
    ("confusion_matrix_stream", messages.filter_confusion_matrix, "messages", ["actual", "predicted"]),
    ("label_upsert_stream", reports.label_report_upsert, "label_reports", ["msg_id"]),
])
def test_stream_resumes_without_loss_or_double_count(spark, scratch, job, batch_fn, table, keys):
    src = data_dir("odd")
    base = os.path.join(scratch, f"stream_{job}")
    data = os.path.join(base, "data")
    files = split_table(spark, src, table, base, 6)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    start = getattr(jobs, job)

    # First run sees half of the files, two per batch; then it stops.
    arrive(files[:3], os.path.join(data, f"{table}.parquet"))
    jobs.run_to_end(start(spark, data, out, ckpt, max_files_per_trigger=2))
    # The rest arrives, together with a file that was already processed.
    arrive(files[3:] + files[:1], os.path.join(data, f"{table}.parquet"))
    jobs.run_to_end(start(spark, data, out, ckpt, max_files_per_trigger=2))

    schema = {"class_counts_stream": jobs.CLASS_COUNTS, "confusion_matrix_stream": jobs.CONFUSION,
              "label_upsert_stream": reports.CURRENT_SCHEMA}[job]
    got = jobs.read_counts(spark, out, schema, keys) if job != "label_upsert_stream" \
        else reports.current_label_table(spark, out)
    assert spark_rows(got) == spark_rows(batch_fn(spark, src))


def test_bucket_totals_stream_matches_collisions(spark):
    folder = data_dir("sf0.001")
    streamed = {r.bucket: r.occurrences for r in jobs.term_bucket_counts_stream(spark, folder).collect()}
    batch = {r.bucket: r.occurrences for r in messages.hash_bucket_collisions(spark, folder).collect()}
    assert streamed == batch


def test_inbox_stream_equals_batch_scoring(spark):
    folder = data_dir("sf0.001")
    batch = spark_rows(__import__("triage.plans.inbox", fromlist=["x"]).inbox_batch_scoring(spark, folder))
    streamed = spark_rows(jobs.inbox_stream_scoring(spark, folder))
    assert streamed == batch
