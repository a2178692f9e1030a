"""Laws of the validation, upsert, scoring and export jobs."""

import os

import pytest
from pyspark.sql import functions as F

from rows import data_dir, spark_rows
from triage.operators import labels as lbl
from triage.plans import inbox, messages, reports, students
from triage.sinks import keyed_table


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_message_quarantine_partitions_the_input(spark, small, scratch):
    result = messages.quarantine_messages(spark, small, os.path.join(scratch, "mq"))
    table = messages.messages(spark, small)
    assert result["kept_rows"] + result["quarantined_rows"] == table.count()
    kept = result["kept"].drop("reason")
    assert spark_rows(kept) == spark_rows(messages.drop_null_messages(spark, small))
    reasons = {r.reason for r in result["quarantined"].select("reason").distinct().collect()}
    assert reasons <= {"null_label", "null_body", "null_label_and_body"}


def test_student_quarantine_partitions_the_input(spark, small, scratch):
    result = students.quarantine_students(spark, small, os.path.join(scratch, "sq"))
    assert result["kept_rows"] + result["quarantined_rows"] == students.students(spark, small).count()
    kept = result["kept"].drop("reason")
    assert spark_rows(kept) == spark_rows(students.drop_null_students(spark, small))


def test_label_upsert_ignores_order_batches_and_replays(spark, small, scratch):
    reports_df = spark.read.parquet(os.path.join(small, "label_reports.parquet"))
    want = spark_rows(lbl.current_labels(reports_df))
    a, b = reports_df.randomSplit([0.5, 0.5], seed=7)
    for name, batches in [("ab", [a, b]), ("ba", [b, a]), ("replay", [a, b, a, b])]:
        table = os.path.join(scratch, f"labels_{name}")
        for batch in batches:
            reports.upsert_reports(spark, batch, table)
        assert spark_rows(reports.current_label_table(spark, table)) == want


def test_newest_report_wins_with_ties_by_report_id(spark):
    # Made-up label reports for the test.
    rows = [(1, 10, "spam", "2026-01-02 00:00:00", "user"),
            (2, 10, "ham", "2026-01-03 00:00:00", "user"),
            (3, 10, "SPAM", "2026-01-03 00:00:00", "moderator"),
            (4, 10, None, "2026-01-09 00:00:00", "auto_rule"),
            (5, 11, None, "2026-01-01 00:00:00", "user")]
    df = spark.createDataFrame(rows, "report_id long, msg_id long, label string, reported_at string, reporter string") \
        .withColumn("reported_at", F.to_timestamp("reported_at"))
    got = [(r.msg_id, r.label, r.report_id) for r in lbl.current_labels(df).collect()]
    assert got == [(10, "SPAM", 3)]


def test_keyed_table_replayed_batch_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "kt")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    keyed_table.write_batch(df, table, 0)
    keyed_table.write_batch(df, table, 0)
    keyed_table.write_batch(spark.createDataFrame([(2, "c")], "k long, v string"), table, 1)
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    got = sorted(tuple(r) for r in keyed_table.read_current(spark, table, schema, ["k"], ["_batch"]).collect())
    assert got == [(1, "a"), (2, "c")]


def test_inbox_scoring_laws(spark, small):
    first = spark_rows(inbox.inbox_batch_scoring(spark, small))
    again = spark_rows(inbox.inbox_batch_scoring(spark, small))
    assert first == again
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
    box = spark.read.parquet(os.path.join(small, "inbox.parquet"))
    assert set(ids) == {r.msg_id for r in box.where("body is not null").select("msg_id").distinct().collect()}
    bodies = {r.msg_id: r.body for r in box.where("body is not null").collect()}
    by_body = {}
    for msg_id, label, prob in first:
        assert 0.0 <= prob <= 1.0
        by_body.setdefault(bodies[msg_id], set()).add(label)
    assert all(len(v) == 1 for v in by_body.values())


def test_tree_rules_form_a_tree(spark, small):
    rules = students.student_tree_rules(spark, small).collect()
    by_id = {r.node_id: r for r in rules}
    roots = [r for r in rules if r.parent_id is None]
    assert len(roots) == 1 and roots[0].depth == 0
    for r in rules:
        kids = [c for c in rules if c.parent_id == r.node_id]
        assert len(kids) == (0 if r.is_leaf else 2)
        if r.parent_id is not None:
            assert r.depth == by_id[r.parent_id].depth + 1
        assert r.depth <= 5
        assert (r.feature is None) == r.is_leaf
    train, _ = students.valid_split(spark, small)
    assert sum(r.instances for r in rules if r.is_leaf) == train.count()


def test_command_line_jobs(spark, small):
    from triage import cli
    spam = cli.run_spam(spark, os.path.join(small, "messages.parquet"), "decision_tree")
    assert spam[0].summary().first().algorithm == "decision_tree"
    both = cli.run_students(spark, os.path.join(data_dir("sf0.01"), "students.parquet"))
    assert [r.algorithm for r in both] == ["decision_tree", "random_forest"]


def test_verdict_drift_counts_every_scored_message_once(spark, small):
    drift = inbox.inbox_verdict_drift(spark, small).collect()
    verdicts = inbox.inbox_batch_scoring(spark, small).collect()
    assert sum(r.messages for r in drift) == len(verdicts)
    assert sum(r.predicted_spam for r in drift) == sum(1 for r in verdicts if r.predicted_label == "spam")
    for r in drift:
        assert 0.0 <= r.spam_share <= 1.0 and 0.0 <= r.training_spam_share <= 1.0


def test_forest_by_sender_kind_covers_every_test_row(spark, small):
    from triage.plans import senders
    rows = senders.spam_forest_by_sender_kind(spark, small).collect()
    total = messages.spam_forest_evaluation(spark, small).first()
    assert sum(r.test_rows for r in rows) == total.test_rows
    assert all(0.0 <= r.f1 <= 1.0 for r in rows)
    kinds = {r.kind for r in spark.read.parquet(os.path.join(small, "senders.parquet")).select("kind").distinct().collect()}
    assert {r.kind for r in rows} <= kinds


def test_keyed_table_batch_ids_grow_and_skip_unfinished_attempts(spark, scratch):
    table = os.path.join(scratch, "kt_ids")
    assert keyed_table.next_batch_id(spark, table) == 0
    os.makedirs(os.path.join(table, "_batch=0", "_attempt=x", "_temporary"))
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType())])
    assert keyed_table.read_current(spark, table, schema, ["k"], ["_batch"]).count() == 0
    keyed_table.write_batch(spark.createDataFrame([(1,)], "k long"), table, 0)
    assert keyed_table.next_batch_id(spark, table) == 1
