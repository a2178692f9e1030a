"""Label feedback jobs: the current-label table and report-corrected training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triage.operators import labels as lbl
from triage.operators import models as mdl
from triage.plans import classify
from triage.plans.messages import KEY, SEED, TEXT, messages
from triage.session import state_path
from triage.sinks import keyed_table
from triage.sources.tables import read_table, table_path

CURRENT_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("report_id", T.LongType()),
    T.StructField("reporter", T.StringType()),
])
ORDER = ["reported_at", "report_id"]


def upsert_reports(spark: SparkSession, reports: DataFrame, table: str,
                   batch_id: int | None = None) -> None:
    """Merge reports into the keyed label table; older labels never replace newer ones.

    The batch's own winners are reduced first, so one row per message is
    written however many reports it has.
    """
    batch = keyed_table.next_batch_id(spark, table) if batch_id is None else batch_id
    keyed_table.write_batch(lbl.current_labels(reports), table, batch)


def current_label_table(spark: SparkSession, table: str) -> DataFrame:
    return keyed_table.read_current(spark, table, CURRENT_SCHEMA, [KEY], ORDER)


def label_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all label reports into the current-label table and return it."""
    table = state_path(spark, "label_report_upsert", table_path(data_dir, "label_reports")) + "/labels"
    upsert_reports(spark, read_table(spark, data_dir, "label_reports"), table)
    return current_label_table(spark, table)


def corrected_label_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with bodies, each labelled by its newest report where one exists."""
    current = lbl.current_labels(read_table(spark, data_dir, "label_reports"))
    bodies = messages(spark, data_dir).select(KEY, TEXT, "v1").where(F.col(TEXT).isNotNull())
    return lbl.corrected_labels(bodies, current)


def spam_forest_corrected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spam forest trained and tested on report-corrected labels."""
    corrected = corrected_label_training_set(spark, data_dir)
    result = classify.evaluate_text(corrected, TEXT, "label", KEY, (mdl.RANDOM_FOREST,), SEED)[0]
    return result.summary()
