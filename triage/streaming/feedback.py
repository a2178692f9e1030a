"""Live precision of the spam filter: inbox verdicts joined with later reports on the same messages.

Two streams meet in Spark's own stream-stream join.  Matches are stored by day under the
message's id, where a newer report replaces an older one, and each batch works out anew the
days that it touches.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from triage.functions.text import plain_label
from triage.plans import classify, inbox
from triage.plans.messages import KEY, TEXT
from triage.sinks import keyed_table
from triage.sources.tables import read_table_stream
from triage.streaming.arrivals import DAY_MICROS
from triage.streaming.jobs import _paths, _start, run_to_end

#: A report counts if it comes within so many hours after the message.
REPORT_HOURS = 720

MATCHES = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("predicted", T.StringType()),
                        T.StructField("label", T.StringType()), T.StructField("reported_at", T.TimestampType()),
                        T.StructField("report_id", T.LongType()), T.StructField("day", T.DateType())])
PRECISION = T.StructType([T.StructField("day", T.DateType()), T.StructField("predicted", T.StringType()),
                          T.StructField("reported", T.LongType()), T.StructField("confirmed", T.LongType())])


def matched_reports(verdicts: DataFrame, reports: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    """Each report with a label beside the verdict on its message, if it came in time.

    ``verdicts`` has msg_id, received_at and predicted_label; both sides may be tables or streams.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(DAY_MICROS)).cast("int"))
    labelled = reports.where(F.col("label").isNotNull()).select(F.col(KEY).alias("_reported"), "report_id", "label", "reported_at")
    in_time = (F.col(KEY) == F.col("_reported")) & (F.col("reported_at") >= F.col("received_at")) \
        & (F.col("reported_at") <= F.col("received_at") + F.expr(f"INTERVAL {int(hours)} HOURS"))
    return (verdicts.join(labelled, in_time)
            .select(KEY, plain_label(F.col(classify.PREDICTED)).alias("predicted"), plain_label(F.col("label")).alias("label"),
                    "reported_at", "report_id", day.alias("day")))


def precision_by_day(matches: DataFrame) -> DataFrame:
    """Matched verdicts and confirmed ones per day and predicted label; the newest report on a message counts."""
    newest = keyed_table.latest(matches, [KEY], ["reported_at", "report_id"])
    return newest.groupBy("day", "predicted").agg(
        F.count(F.lit(1)).alias("reported"), F.count(F.when(F.col("label") == F.col("predicted"), 1)).alias("confirmed"))


def verdict_precision_stream(spark: SparkSession, data_dir: str, model: PipelineModel, matches: str, table: str, checkpoint: str,
                             delay: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score arriving inbox messages, match arriving reports to them and keep precision per day up to date.

    Without ``delay`` every verdict and report is kept for the join, so any order of arrival gives
    the same result.  With it, Spark forgets what can't be matched any more and ignores what
    arrives more than ``delay`` after its time, which bounds the state of a stream that never ends.
    """
    box = read_table_stream(spark, data_dir, "inbox", max_files_per_trigger).where(F.col("body").isNotNull())
    reports = read_table_stream(spark, data_dir, "label_reports", max_files_per_trigger)
    if delay:
        box, reports = box.withWatermark("received_at", delay), reports.withWatermark("reported_at", delay)
    verdicts = model.transform(box.select(KEY, "received_at", F.col("body").alias(TEXT))).select(KEY, "received_at", classify.PREDICTED)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_table.write_batch(batch, matches, batch_id, ["day"])
        changes = keyed_table.read_changes(spark, matches, MATCHES)
        days = [r["day"] for r in changes.where(F.col(keyed_table.BATCH_COLUMN) == batch_id).select("day").distinct().collect()]
        keyed_table.write_batch(precision_by_day(changes.where(F.col("day").isin(days))), table, batch_id)

    return _start(matched_reports(verdicts, reports), write, checkpoint)


def verdict_precision(spark: SparkSession, table: str) -> DataFrame:
    current = keyed_table.read_current(spark, table, PRECISION, ["day", "predicted"], [keyed_table.BATCH_COLUMN])
    return current.withColumn("precision", F.col("confirmed") / F.col("reported"))


def verdict_feedback_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the filter's verdicts per day that reports confirm, from both streams."""
    model = inbox.load_or_fit_spam_model(spark, data_dir)
    table, checkpoint = _paths(spark, "verdict_feedback_stream", data_dir, "messages", "inbox", "label_reports")
    run_to_end(verdict_precision_stream(spark, data_dir, model, table + "_matches", table, checkpoint))
    return verdict_precision(spark, table)
