"""Label feedback: the current label of each message from its reports.

Each message's label is that of its newest report — latest ``reported_at``,
ties by larger ``report_id`` — ignoring reports without a label.  Taking the
maximum of the struct (reported_at, report_id, ...) is order-independent and
idempotent, so reports can be applied in any order, in any batches, and
reapplied, with the same result; it also aggregates partially per task, so a
message with very many reports does not pile up in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURRENT_COLUMNS = ["msg_id", "label", "reported_at", "report_id", "reporter"]


def newest_struct() -> F.Column:
    return F.max(F.struct("reported_at", "report_id", "label", "reporter")).alias("w")


def current_labels(reports: DataFrame) -> DataFrame:
    """One row per message with a labelled report: the winning report's fields."""
    return (reports.where(F.col("label").isNotNull())
            .groupBy("msg_id").agg(newest_struct())
            .select("msg_id", "w.label", "w.reported_at", "w.report_id", "w.reporter"))


def corrected_labels(messages: DataFrame, current: DataFrame) -> DataFrame:
    """Messages with each label replaced by its newest report where one exists.

    Returns (msg_id, v2, v1, label, label_source); rows whose label is still
    null are left out.  The join is on ``msg_id``; the current-label table
    grows with the reports, so the join strategy is left to the planner
    (adaptive execution broadcasts it only when its measured size is small).
    """
    joined = messages.join(current.select("msg_id", F.col("label").alias("_reported")),
                           on="msg_id", how="left")
    return (joined
            .select("msg_id", "v2", "v1",
                    F.coalesce(F.col("_reported"), F.col("v1")).alias("label"),
                    F.when(F.col("_reported").isNotNull(), F.lit("report"))
                    .otherwise(F.lit("export")).alias("label_source"))
            .where(F.col("label").isNotNull()))
