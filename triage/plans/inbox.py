"""Scoring unlabelled incoming messages with the spam model.

The model is fitted once on every labelled message and saved; verdicts are
merged into a table keyed by message id.  Repeated deliveries of a message
are identical, so each id is scored once.  Rows without a body cannot be
scored and are set aside in a table of their own.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triage.operators import models as mdl
from triage.plans import classify
from triage.plans.messages import KEY, LABEL, SEED, TEXT, messages
from triage.session import exists, list_folders, run_path, state_path
from triage.sinks import keyed_table
from triage.sources.schemas import INBOX
from triage.sources.tables import read_table, spread, table_path

VERDICT_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("predicted_label", T.StringType()),
    T.StructField("probability", T.DoubleType()),
])


def models_root(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the spam models fitted on this corpus, one sub-folder per fit."""
    return state_path(spark, "spam_forest_all_messages", table_path(data_dir, "messages"))


def fit_spam_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Fit the forest on all labelled messages and save it in a new folder."""
    model = classify.fit_text_classifier(messages(spark, data_dir), TEXT, LABEL, KEY,
                                         mdl.RANDOM_FOREST, SEED)
    mdl.save_model(model, run_path(spark, "spam_forest_all_messages",
                                   table_path(data_dir, "messages")))
    return model


def latest_spam_model(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    """The most recently saved spam model for this corpus, or None.

    Folders without the mark of a finished save were left by an interrupted one and are
    passed over; a saved model that doesn't load is an error.
    """
    root = models_root(spark, data_dir)
    for name in reversed(list_folders(spark, root)):
        if name.startswith("run-") and exists(spark, f"{root}/{name}/{mdl.SAVED}"):
            return mdl.load_model(f"{root}/{name}")
    return None


def load_or_fit_spam_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The latest saved model for this corpus, fitted and saved first if there is none."""
    model = latest_spam_model(spark, data_dir)
    return model if model is not None else fit_spam_model(spark, data_dir)


def verdicts(model: PipelineModel, inbox: DataFrame) -> DataFrame:
    """(msg_id, predicted_label, probability) for inbox rows with a body.

    Rows are scored where they are read; repeated deliveries of a message
    are identical, so they get identical verdicts and the keyed verdict
    table keeps one per id.  Scoring the ~1% repeats costs less than
    shuffling every body to drop them first.
    """
    bodies = inbox.where(F.col("body").isNotNull()).select(KEY, F.col("body").alias(TEXT))
    scored = model.transform(bodies)
    return scored.select(KEY, classify.PREDICTED,
                         mdl.predicted_probability().alias("probability"))


def score_inbox(spark: SparkSession, data_dir: str, model: PipelineModel, table: str,
                set_aside: str) -> None:
    """Merge verdicts for the inbox into ``table``; add body-less rows to ``set_aside``."""
    inbox = read_table(spark, data_dir, "inbox")
    batch = keyed_table.next_batch_id(spark, table)
    keyed_table.write_batch(inbox.where(F.col("body").isNull()), set_aside, batch)
    keyed_table.write_batch(verdicts(model, spread(inbox.select(KEY, "body"))), table, batch)


def current_verdicts(spark: SparkSession, table: str) -> DataFrame:
    """Latest verdict per message id (later batches replace earlier ones)."""
    return keyed_table.read_current(spark, table, VERDICT_SCHEMA, [KEY], [keyed_table.BATCH_COLUMN])


def set_aside_rows(spark: SparkSession, table: str) -> DataFrame:
    """Inbox rows without a body, one per message id however often they were scored."""
    return keyed_table.read_current(spark, table, INBOX, [KEY], [keyed_table.BATCH_COLUMN])


def inbox_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the spam forest, score the inbox, merge verdicts by msg_id."""
    root = state_path(spark, "inbox_batch_scoring", table_path(data_dir, "messages"),
                      table_path(data_dir, "inbox"))
    score_inbox(spark, data_dir, fit_spam_model(spark, data_dir), root + "/verdicts", root + "/no_body")
    return current_verdicts(spark, root + "/verdicts")


def inbox_verdict_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receive day (UTC date): scored messages, predicted spam and its share, against training.

    Columns: day, messages (distinct ids with a body), predicted_spam (verdict
    exactly 'spam'), spam_share, and training_spam_share (share of exact
    'spam' labels among the labelled messages the model learned from).  A
    gap between the two shares flags drift in the incoming mix or in the
    model.  Repeated deliveries are collapsed per id before counting.
    """
    model = load_or_fit_spam_model(spark, data_dir)
    box = read_table(spark, data_dir, "inbox").where(F.col("body").isNotNull())
    scored = model.transform(spread(box.select(KEY, "received_at", F.col("body").alias(TEXT))))
    per_message = scored.groupBy(KEY).agg(F.min("received_at").alias("received_at"),
                                          F.max(classify.PREDICTED).alias("verdict"))
    daily = per_message.groupBy(F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("verdict") == "spam", 1)).alias("predicted_spam"))
    labelled = messages(spark, data_dir).where(F.col(LABEL).isNotNull() & F.col(TEXT).isNotNull())
    share = labelled.agg(F.avg(F.when(F.col(LABEL) == "spam", 1.0).otherwise(0.0))).first()[0]
    return daily.select("day", "messages", "predicted_spam",
                        (F.col("predicted_spam") / F.col("messages")).alias("spam_share"),
                        F.lit(share).cast("double").alias("training_spam_share"))
