"""Sender-level views of the labelled corpus.

A few senders send a large share of all messages (one sends about a tenth,
mostly templated spam).  These jobs therefore aggregate messages per sender
first — partial aggregation leaves one row per sender and task however hot
the sender — and only then join the sender directory, so no join task
receives a hot sender's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.operators import metrics
from triage.sources.tables import read_table


def _per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per (sender, label, verdict): the pre-aggregate both jobs start from."""
    return (read_table(spark, data_dir, "messages")
            .groupBy("sender_id", "v1", "filter_verdict").agg(F.count(F.lit(1)).alias("count")))


def sender_kind_filter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender kind: senders, messages, share labelled 'spam', and the filter's weighted F1.

    The share counts the exact label 'spam' among rows with a label; the F1
    compares the filter verdict with the label over rows that have both.
    """
    kinds = read_table(spark, data_dir, "senders").select("sender_id", "kind")
    per_sender = _per_sender(spark, data_dir).join(kinds, "sender_id")
    summary = per_sender.groupBy("kind").agg(
        F.count_distinct("sender_id").alias("senders"),
        F.sum("count").alias("messages"),
        (F.sum(F.when(F.col("v1") == "spam", F.col("count")).otherwise(0))
         / F.sum(F.when(F.col("v1").isNotNull(), F.col("count")))).alias("spam_share"))
    matrix = (per_sender.where(F.col("v1").isNotNull() & F.col("filter_verdict").isNotNull())
              .groupBy("kind", F.col("v1").alias("actual"), F.col("filter_verdict").alias("predicted"))
              .agg(F.sum("count").alias("count")))
    f1 = metrics.weighted_f1_from_matrix(matrix, ["kind"]).select("kind", F.col("f1").alias("filter_f1"))
    return summary.join(f1, "kind", "left").select("kind", "senders", "messages", "spam_share",
                                                   F.coalesce("filter_f1", F.lit(0.0)).alias("filter_f1"))


def top_senders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` senders with most messages: their kind, rows, share of all rows and spam rows.

    A skew report: it shows how much of the corpus the hottest senders hold.
    Ties in message count go to the smaller sender id.
    """
    per_sender = (_per_sender(spark, data_dir).groupBy("sender_id")
                  .agg(F.sum("count").alias("messages"),
                       F.sum(F.when(F.col("v1") == "spam", F.col("count")).otherwise(0)).alias("spam_rows")))
    total = per_sender.agg(F.sum("messages")).first()[0] or 0
    top = per_sender.orderBy(F.col("messages").desc(), F.col("sender_id")).limit(k)
    kinds = read_table(spark, data_dir, "senders").select("sender_id", "kind")
    share = F.col("messages") / F.lit(total) if total else F.lit(None).cast("double")
    return (top.join(kinds, "sender_id", "left")
            .select("sender_id", "kind", "messages", share.alias("share"), "spam_rows"))


def spam_forest_by_sender_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out weighted F1 of the spam forest per sender kind.

    The forest is the spam job's (keyed split by msg_id, TF-IDF features
    learned on train rows), with spam and ham in any spelling as its classes.  Test predictions are counted per (sender, actual,
    predicted) before the sender directory is joined, so a hot sender adds
    one partial row per task.  Columns: kind, test_rows, f1.
    """
    from triage.operators import models as mdl
    from triage.plans import classify
    from triage.plans.spam_trials import CLASS, with_class

    df = with_class(read_table(spark, data_dir, "messages"))
    result = classify.evaluate_text(df, "v2", CLASS, "msg_id", (mdl.RANDOM_FOREST,), 42,
                                    carry=["sender_id"])[0]
    per_sender = (result.predictions
                  .groupBy("sender_id", F.col(CLASS).alias("actual"),
                           F.col(classify.PREDICTED).alias("predicted"))
                  .agg(F.count(F.lit(1)).alias("count")))
    kinds = read_table(spark, data_dir, "senders").select("sender_id", "kind")
    matrix = (per_sender.join(kinds, "sender_id", "left")
              .groupBy("kind", "actual", "predicted").agg(F.sum("count").alias("count")))
    return metrics.weighted_f1_from_matrix(matrix, ["kind"]).select(
        "kind", F.col("rows").alias("test_rows"), "f1")
