"""Streaming jobs over arriving labelled messages, reports and inbox rows.

Each job reads its table as a file stream with the declared schema, keeps
its progress in a checkpoint folder, and merges each micro-batch into a keyed
result table (see ``triage.sinks.keyed_table``).  Restarting with the same
checkpoint resumes after the last committed batch: a batch that was written
but not committed is replayed as a second attempt of the same batch, which
the keyed table resolves to the same rows, so no row is lost or counted
twice.

Running counts keep their totals in Spark's state store — the keys are
labels, label pairs or hash buckets, so the state is small — and emit only
changed keys each batch.  Upserts keyed by message id need no state at all:
each batch writes its own winners and readers resolve the newest per key,
so state does not grow with the number of messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from triage.operators import features as feat
from triage.operators import labels as lbl
from triage.plans import inbox as inbox_plan
from triage.plans import reports
from triage.session import state_path
from triage.sinks import keyed_table
from triage.sources.tables import read_table_stream, table_path


def _start(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
           output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the stream has processed everything available and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def running_counts(stream: DataFrame, keys: list[str], aggs: list[F.Column], table: str,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-key aggregates of a stream in a keyed table, updated each batch."""
    agg = stream.groupBy(*keys).agg(*aggs)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_table.write_batch(batch, table, batch_id)

    return _start(agg, write, checkpoint, "update", available_now)


def read_counts(spark: SparkSession, table: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    return keyed_table.read_current(spark, table, schema, keys, [keyed_table.BATCH_COLUMN])


# ---------------------------------------------------------------- counts

CLASS_COUNTS = T.StructType([T.StructField("v1", T.StringType()),
                             T.StructField("count", T.LongType())])
CONFUSION = T.StructType([T.StructField("actual", T.StringType()),
                          T.StructField("predicted", T.StringType()),
                          T.StructField("count", T.LongType())])
BUCKET_TOTALS = T.StructType([T.StructField("bucket", T.IntegerType()),
                              T.StructField("occurrences", T.LongType()),
                              T.StructField("messages", T.LongType())])


def _paths(spark: SparkSession, job: str, data_dir: str, *tables: str) -> tuple[str, str]:
    root = state_path(spark, job, *[table_path(data_dir, t) for t in tables])
    return root + "/table", root + "/checkpoint"


def class_counts_stream(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rows per exact label value (null one group) over arriving messages."""
    stream = read_table_stream(spark, data_dir, "messages", max_files_per_trigger)
    return running_counts(stream, ["v1"], [F.count(F.lit(1)).alias("count")], table, checkpoint)


def message_class_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _paths(spark, "message_class_counts_stream", data_dir, "messages")
    run_to_end(class_counts_stream(spark, data_dir, table, checkpoint))
    return read_counts(spark, table, CLASS_COUNTS, ["v1"])


def confusion_matrix_stream(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Exported label against filter verdict, counted over arriving messages."""
    stream = read_table_stream(spark, data_dir, "messages", max_files_per_trigger).select(
        F.col("v1").alias("actual"), F.col("filter_verdict").alias("predicted"))
    return running_counts(stream, ["actual", "predicted"], [F.count(F.lit(1)).alias("count")],
                          table, checkpoint)


def filter_confusion_matrix_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _paths(spark, "filter_confusion_matrix_stream", data_dir, "messages")
    run_to_end(confusion_matrix_stream(spark, data_dir, table, checkpoint))
    return read_counts(spark, table, CONFUSION, ["actual", "predicted"])


def bucket_totals_stream(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Term occurrences and messages per hash bucket over arriving bodies."""
    stream = read_table_stream(spark, data_dir, "messages", max_files_per_trigger).select("v2") \
        .where(F.col("v2").isNotNull())
    entries = (feat.term_buckets(stream, "v2").select(F.inline_outer("entries"))
               .where(F.col("bucket").isNotNull())
               .select(F.col("bucket").cast("int").alias("bucket"), F.col("value").alias("n")))
    return running_counts(entries, ["bucket"],
                          [F.sum("n").cast("bigint").alias("occurrences"),
                           F.count(F.lit(1)).alias("messages")], table, checkpoint)


def term_bucket_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _paths(spark, "term_bucket_counts_stream", data_dir, "messages")
    run_to_end(bucket_totals_stream(spark, data_dir, table, checkpoint))
    return read_counts(spark, table, BUCKET_TOTALS, ["bucket"])


# ---------------------------------------------------------------- upserts

def label_upsert_stream(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge arriving label reports into the current-label table, newest winning."""
    stream = read_table_stream(spark, data_dir, "label_reports", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_table.write_batch(lbl.current_labels(batch), table, batch_id)

    return _start(stream, write, checkpoint)


def label_report_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _paths(spark, "label_report_stream_upsert", data_dir, "label_reports")
    run_to_end(label_upsert_stream(spark, data_dir, table, checkpoint))
    return reports.current_label_table(spark, table)


def inbox_scoring_stream(spark: SparkSession, data_dir: str, model: PipelineModel, table: str,
                         set_aside: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score arriving inbox rows with a fitted model; upsert verdicts by msg_id."""
    stream = read_table_stream(spark, data_dir, "inbox", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_table.write_batch(batch.where(F.col("body").isNull()), set_aside, batch_id)
        keyed_table.write_batch(inbox_plan.verdicts(model, batch), table, batch_id)

    return _start(stream, write, checkpoint)


def inbox_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the inbox as a stream with the saved spam model (fitted first if absent)."""
    model = inbox_plan.load_or_fit_spam_model(spark, data_dir)
    root = state_path(spark, "inbox_stream_scoring", table_path(data_dir, "messages"),
                      table_path(data_dir, "inbox"))
    run_to_end(inbox_scoring_stream(spark, data_dir, model, root + "/verdicts",
                                    root + "/no_body", root + "/checkpoint"))
    return inbox_plan.current_verdicts(spark, root + "/verdicts")
