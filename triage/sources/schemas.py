"""Declared schemas of the tables the jobs read.

Declaring them lets batch and streaming readers skip inference and fail fast
on drift.  Timestamps are instants (``TIMESTAMP``, i.e. with local time zone).
"""

from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("sender_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("v1", T.StringType()),
    T.StructField("v2", T.StringType()),
    T.StructField("_c2", T.StringType()),
    T.StructField("_c3", T.StringType()),
    T.StructField("_c4", T.StringType()),
    T.StructField("filter_verdict", T.StringType()),
])

INBOX = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("sender_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LABEL_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("reporter", T.StringType()),
])

STUDENTS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("cohort", T.StringType()),
    T.StructField("sst", T.DoubleType()),
    T.StructField("srt", T.DoubleType()),
    T.StructField("sat", T.DoubleType()),
    T.StructField("sap", T.DoubleType()),
    T.StructField("sep", T.DoubleType()),
    T.StructField("skl", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

SENDERS = T.StructType([
    T.StructField("sender_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
])

DECLARED = {
    "messages": MESSAGES,
    "inbox": INBOX,
    "label_reports": LABEL_REPORTS,
    "students": STUDENTS,
    "senders": SENDERS,
}

STUDENT_SCORES = ["sst", "srt", "sat", "sap", "sep"]
MESSAGE_TEXT_COLUMNS = ["v1", "v2", "_c2", "_c3", "_c4", "filter_verdict"]
