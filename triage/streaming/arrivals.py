"""Streams that count messages by the time the gateway received them.

``hourly_counts_stream`` keeps Spark's windowed state for open hours only, and adds what
arrives for closed hours by a second path.  ``sender_bursts_stream`` keeps no state in
Spark: it stores what it has seen by day, and works out the days that a batch touches anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from triage.sinks import keyed_table
from triage.sources.tables import read_table_stream
from triage.streaming.jobs import _paths, _start, run_to_end

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

HOURLY = T.StructType([T.StructField("hour_start", T.TimestampType()), T.StructField("v1", T.StringType()),
                       T.StructField("total", T.LongType()), T.StructField("late", T.LongType())])
BURST = T.StructType([T.StructField("burst_start", T.TimestampType()), T.StructField("burst_end", T.TimestampType()),
                      T.StructField("messages", T.LongType())])
SENDER_DAYS = T.StructType([T.StructField("sender_id", T.LongType()), T.StructField("day", T.IntegerType()),
                            T.StructField("bursts", T.ArrayType(BURST))])
SEEN = T.StructType([T.StructField("sender_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
                     T.StructField("msg_id", T.LongType()), T.StructField("day", T.IntegerType())])


# ---------------------------------------------------------------- hours

def hourly_counts_stream(spark: SparkSession, data_dir: str, table: str, checkpoint: str, delay: str = "1 hour",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rows per UTC hour of receipt and exact label, over arriving messages.

    The watermark closes an hour once a message was received ``delay`` after its end; Spark then
    drops its state, and with it any row that still arrives for the hour.  So each batch also
    carries its rows uncounted.  An hour and label that has such rows but no running total was
    closed, and the rows are stored as late ones.  Rows without a receive time are left out.
    """
    arrived = read_table_stream(spark, data_dir, "messages", max_files_per_trigger).select("received_at", "v1")
    totals = (arrived.withWatermark("received_at", delay)
              .groupBy(F.window("received_at", "1 hour").alias("hour"), "v1").agg(F.count(F.lit(1)).alias("total"))
              .select(F.col("hour.start").alias("hour_start"), "v1", "total", F.lit(0).cast("long").alias("rows")))
    hour = F.timestamp_micros(F.floor(F.unix_micros("received_at") / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))
    rows = (arrived.where(F.col("received_at").isNotNull())
            .select(hour.alias("hour_start"), "v1", F.lit(None).cast("long").alias("total"), F.lit(1).cast("long").alias("rows")))

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.groupBy("hour_start", "v1").agg(F.max("total").alias("total"), F.sum("rows").alias("rows"))
        keyed_table.write_batch(changed.select("hour_start", "v1", "total", F.when(F.col("total").isNull(), F.col("rows")).alias("late")),
                                table, batch_id)

    return _start(totals.unionByName(rows), write, checkpoint, "update")


def hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Count per hour and label: the last running total, and all late rows since."""
    changes = keyed_table.read_changes(spark, table, HOURLY)
    # A batch that was written twice holds the same rows twice.
    once = changes.groupBy("hour_start", "v1", keyed_table.BATCH_COLUMN).agg(F.max("total").alias("total"), F.max("late").alias("late"))
    return once.groupBy("hour_start", "v1").agg(
        (F.coalesce(F.max("total"), F.lit(0)) + F.coalesce(F.sum("late"), F.lit(0))).alias("count"))


def message_hourly_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per hour of gateway receipt and label, to monitor arrivals."""
    table, checkpoint = _paths(spark, "message_hourly_counts_stream", data_dir, "messages")
    run_to_end(hourly_counts_stream(spark, data_dir, table, checkpoint))
    return hourly_counts(spark, table)


# ---------------------------------------------------------------- bursts

def sender_bursts_stream(spark: SparkSession, data_dir: str, seen: str, table: str, checkpoint: str, pause_seconds: int = 600,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Group each sender's arriving messages into bursts that a pause of ``pause_seconds`` ends.

    Each batch adds its messages to the table ``seen``, stored by day.  The days of the senders
    that the batch names are then grouped anew from all that was seen of them and replace their
    former rows in ``table``.  A late message is thus like any other, and a re-delivery changes nothing.
    """
    day = F.floor(F.unix_micros("received_at") / F.lit(DAY_MICROS)).cast("int")
    stream = (read_table_stream(spark, data_dir, "messages", max_files_per_trigger)
              .select("sender_id", "received_at", "msg_id", day.alias("day")))

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_table.write_batch(batch.distinct(), seen, batch_id, ["day"])
        touched = batch.select("sender_id", "day").distinct()
        days = [r["day"] for r in touched.select("day").distinct().collect()]  # one row per day that the batch touches
        known = keyed_table.read_changes(spark, seen, SEEN).where(F.col("day").isin(days)).drop(keyed_table.BATCH_COLUMN)
        keyed_table.write_batch(daily_bursts(known.join(touched, ["sender_id", "day"], "left_semi"), pause_seconds), table, batch_id)

    return _start(stream, write, checkpoint)


def daily_bursts(messages: DataFrame, pause_seconds: int = 600) -> DataFrame:
    """One row per sender and day: its bursts in order, as if the day stood alone.

    Messages are first reduced to slots as long as the pause, whose messages always belong
    together.  A busy sender's day thus is a fixed number of rows when it is sorted.
    """
    slot = F.floor(F.unix_micros("received_at") / F.lit(pause_seconds * 1_000_000))
    slots = (messages.groupBy("sender_id", "day", slot.alias("slot"))
             .agg(F.min("received_at").alias("burst_start"), F.max("received_at").alias("burst_end"),
                  F.count_distinct("msg_id").alias("messages")))
    bursts = join_bursts(slots, ["sender_id", "day"], pause_seconds)
    return (bursts.groupBy("sender_id", "day")
            .agg(F.sort_array(F.collect_list(F.struct("burst_start", "burst_end", "messages"))).alias("bursts")))


def join_bursts(parts: DataFrame, keys: list[str], pause_seconds: int) -> DataFrame:
    """Join parts of bursts of the same keys that lie less than the pause apart."""
    order = Window.partitionBy(*keys).orderBy("burst_start")
    gap = F.unix_micros("burst_start") - F.unix_micros(F.lag("burst_end").over(order))
    starts = F.coalesce(gap >= pause_seconds * 1_000_000, F.lit(True))
    numbered = parts.withColumn("_starts", starts.cast("int")).withColumn("_burst", F.sum("_starts").over(order))
    return numbered.groupBy(*keys, "_burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("messages").alias("messages")).drop("_burst")


def bursts(spark: SparkSession, table: str, pause_seconds: int = 600) -> DataFrame:
    """All bursts; those that go on past midnight are joined."""
    days = keyed_table.read_current(spark, table, SENDER_DAYS, ["sender_id", "day"], [keyed_table.BATCH_COLUMN])
    return join_bursts(days.select("sender_id", F.inline("bursts")), ["sender_id"], pause_seconds)


def sender_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender's messages in bursts, to spot mass mailings."""
    table, checkpoint = _paths(spark, "sender_burst_stream", data_dir, "messages")
    run_to_end(sender_bursts_stream(spark, data_dir, table + "_seen", table, checkpoint))
    return bursts(spark, table)
