"""Queries over the labelled message corpus (spam/ham text classification).

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  The text
job's conventions hold throughout: labels and bodies are exact strings (no
trimming or case folding, so ' ham' and 'HAM' are classes of their own), rows
with a null label or body are dropped before anything is learned, and the
train/test split hashes ``msg_id`` so it is repeatable and layout-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.functions.split import TEST, TRAIN
from triage.functions.text import code_points
from triage.operators import cleaning, features as feat, metrics, profiling, terms
from triage.operators import models as mdl
from triage.operators.split import assign_side, train_test_split
from triage.plans import classify
from triage.session import run_path
from triage.sources.schemas import MESSAGE_TEXT_COLUMNS
from triage.sources.tables import read_table, spread, table_path

KEY, LABEL, TEXT = "msg_id", "v1", "v2"
SEED = 42


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the text job uses: non-null label and body (blank bodies stay)."""
    return cleaning.drop_null_rows(messages(spark, data_dir).select(KEY, LABEL, TEXT), [LABEL, TEXT])


def labelled_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return train_test_split(labelled(spark, data_dir), 0.7, SEED, KEY)


# ---------------------------------------------------------------- profiling

def message_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact label value, null included, as the job prints before training."""
    return profiling.class_counts(messages(spark, data_dir), LABEL)


def message_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum and maximum of every text column."""
    return profiling.describe_text_columns(messages(spark, data_dir), MESSAGE_TEXT_COLUMNS)


def message_profile(spark: SparkSession, data_dir: str) -> profiling.Profile:
    """Schema, preview, label/body statistics and rows per label of the corpus."""
    return profiling.profile_dataset(messages(spark, data_dir), LABEL, [KEY], text=[LABEL, TEXT])


def message_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics part of the corpus profile (label and body columns)."""
    return message_profile(spark, data_dir).statistics


def message_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows with the smallest message id, whole values."""
    return profiling.preview(messages(spark, data_dir), [KEY])


def message_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: rows, mean and maximum length in code points, mean token count."""
    toks = feat.tokens(spread(labelled(spark, data_dir)), TEXT, "_tokens")
    return toks.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg(code_points(F.col(TEXT))).alias("mean_chars"),
        F.max(code_points(F.col(TEXT))).alias("max_chars"),
        F.avg(F.size("_tokens")).alias("mean_tokens"))


def approx_message_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile body length per label."""
    return profiling.approx_quantiles_by_group(
        labelled(spark, data_dir), LABEL, code_points(F.col(TEXT)), "chars", [0.5, 0.9, 0.99])


# ---------------------------------------------------------------- upstream filter quality

def filter_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported label against the upstream filter's verdict, all rows, nulls as values."""
    return metrics.confusion_matrix(messages(spark, data_dir), LABEL, "filter_verdict")


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_null_rows(messages(spark, data_dir).select(LABEL, "filter_verdict"),
                                   [LABEL, "filter_verdict"])


def filter_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 of the filter's verdict against the exported label."""
    return metrics.weighted_f1(_judged(spark, data_dir), LABEL, "filter_verdict")


def filter_per_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the filter's verdict, with support."""
    return metrics.per_class_f1(_judged(spark, data_dir), LABEL, "filter_verdict")


# ---------------------------------------------------------------- cleaning

def drop_null_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with both label and body present; all columns, copies kept."""
    return cleaning.drop_null_rows(messages(spark, data_dir), [LABEL, TEXT])


def drop_blank_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose body has a character above U+0020; all columns, copies kept."""
    return cleaning.drop_blank_text(messages(spark, data_dir), TEXT)


def quarantine_messages(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write kept rows and quarantined rows (with a reason) in one pass.

    Returns the two tables and their row counts.
    """
    tables = cleaning.write_validated(messages(spark, data_dir),
                                      cleaning.null_reason(F.col(LABEL), F.col(TEXT)), out_dir)
    return {**tables, **{f"{name}_rows": table.count() for name, table in tables.items()}}


def message_null_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows (msg_id, reason) of a validation run over the corpus."""
    out = run_path(spark, "message_null_quarantine", table_path(data_dir, "messages"))
    result = quarantine_messages(spark, data_dir, out)
    return result["quarantined"].select(KEY, "reason")


# ---------------------------------------------------------------- split

def message_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of every row from a hash of its message id."""
    return assign_side(messages(spark, data_dir).select(KEY), KEY, SEED).select(KEY, "side")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label on each side of the split."""
    sided = assign_side(labelled(spark, data_dir), KEY, SEED)
    return sided.groupBy("side", LABEL).count()


def split_text_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies present on both sides of the id-keyed split, with rows per side."""
    sided = assign_side(labelled(spark, data_dir), KEY, SEED)
    per_body = sided.groupBy(TEXT).agg(
        F.count(F.when(F.col("side") == TRAIN, 1)).alias("train_rows"),
        F.count(F.when(F.col("side") == TEST, 1)).alias("test_rows"))
    return per_body.where((F.col("train_rows") > 0) & (F.col("test_rows") > 0))


def message_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels with their index (most frequent first) and row count."""
    train, _ = labelled_split(spark, data_dir)
    return feat.label_dictionary(train, LABEL)


def spam_majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 of always predicting the commonest training label on test rows."""
    train, test = labelled_split(spark, data_dir)
    return classify.majority_baseline(train, test, LABEL)


# ---------------------------------------------------------------- tokens and buckets

def _bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(messages(spark, data_dir).select(KEY, LABEL, TEXT).where(F.col(TEXT).isNotNull()))


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.tokens(_bodies(spark, data_dir), TEXT).select(KEY, "tokens")


def message_tokens_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.terms(_bodies(spark, data_dir), TEXT).select(KEY, "tokens")


def message_term_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, bucket, count) for each body and hash bucket it uses."""
    bucketed = feat.term_buckets(_bodies(spark, data_dir), TEXT)
    return (bucketed.select(KEY, F.inline_outer("entries")).where(F.col("bucket").isNotNull())
            .select(KEY, F.col("bucket").cast("int"), F.col("value").cast("bigint").alias("count")))


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct terms and occurrences per hash bucket."""
    return terms.bucket_collisions(feat.terms(_bodies(spark, data_dir), TEXT), "tokens")


def fit_idf_on_train(spark: SparkSession, data_dir: str):
    """Hashed term counts of training bodies and the IDF model learned from them."""
    train, _ = labelled_split(spark, data_dir)
    stages = feat.text_stages(TEXT)
    counted = spread(train)
    for stage in stages:
        counted = stage.transform(counted)
    counts_col = stages[-1].getOutputCol()
    return stages, feat.fit_idf(counted.select(counts_col), counts_col, "weights")


def message_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """(bucket, doc_freq, idf) for all 1,000 buckets, learned on training rows."""
    _, idf = fit_idf_on_train(spark, data_dir)
    return feat.idf_table(idf)


def _tf_idf(df: DataFrame, stages, idf) -> DataFrame:
    out = df
    for stage in stages:
        out = stage.transform(out)
    out = idf.transform(out)
    return (feat.tf_idf_entries(out, stages[-1].getOutputCol(), "weights")
            .select(KEY, F.col("_e.bucket").cast("int").alias("bucket"), F.col("_e.weight").alias("weight")))


def message_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, bucket, weight) of test rows, weighted by training IDF."""
    _, test = labelled_split(spark, data_dir)
    stages, idf = fit_idf_on_train(spark, data_dir)
    return _tf_idf(spread(test), stages, idf)


def inbox_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, bucket, weight) of inbox bodies, weighted by training IDF."""
    stages, idf = fit_idf_on_train(spark, data_dir)
    inbox = spread(read_table(spark, data_dir, "inbox").where(F.col("body").isNotNull())
                   .select(KEY, F.col("body").alias(TEXT)))
    return _tf_idf(inbox, stages, idf)


# ---------------------------------------------------------------- term statistics

def _labelled_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.terms(spread(labelled(spark, data_dir)), TEXT)


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 terms found in most rows of each label (exact)."""
    return terms.top_terms_by_doc_freq(_labelled_terms(spark, data_dir), LABEL, "tokens", 20)


def approx_top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximately the 20 most frequent terms per label, from bounded sketches."""
    return terms.approx_top_terms(_labelled_terms(spark, data_dir), LABEL, "tokens", 20)


def approx_distinct_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct terms per label (HyperLogLog; exact for small labels)."""
    return terms.approx_distinct_terms(_labelled_terms(spark, data_dir), LABEL, "tokens")


# ---------------------------------------------------------------- the text job

def evaluate_spam(spark: SparkSession, data_dir: str, algorithms=(mdl.RANDOM_FOREST,),
                  split_key: str | None = None) -> list[classify.Evaluation]:
    return classify.evaluate_text(spread(labelled(spark, data_dir)), TEXT, LABEL, KEY, algorithms, SEED,
                                  split_key=split_key)


def spam_forest_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spam job: forest on TF-IDF, held-out weighted F1 with split sizes."""
    return evaluate_spam(spark, data_dir, (mdl.RANDOM_FOREST,))[0].summary()


def spam_tree_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spam job with a single decision tree."""
    return evaluate_spam(spark, data_dir, (mdl.DECISION_TREE,))[0].summary()


def spam_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree and forest on the same split and the same featurized training rows."""
    return classify.compare_text(spread(labelled(spark, data_dir)), TEXT, LABEL, KEY, seed=SEED)


def spam_forest_text_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spam job with the split keyed on the body, so copies stay on one side."""
    return evaluate_spam(spark, data_dir, (mdl.RANDOM_FOREST,), split_key=TEXT)[0].summary()


def _predictions(spark: SparkSession, data_dir: str, algorithm: str) -> DataFrame:
    result = evaluate_spam(spark, data_dir, (algorithm,))[0]
    return mdl.scores(result.predictions)


def spam_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, mdl.RANDOM_FOREST).select(
        KEY, LABEL, classify.PREDICTED, "probability")


def spam_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, mdl.DECISION_TREE).select(
        KEY, LABEL, classify.PREDICTED, "probability")


def spam_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, mdl.RANDOM_FOREST).select(KEY, "probability", "prediction")


def spam_forest_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_spam(spark, data_dir, (mdl.RANDOM_FOREST,))[0].confusion_matrix


def spam_model_reload_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test rows with the fitted text model after saving and loading it."""
    result = evaluate_spam(spark, data_dir, (mdl.RANDOM_FOREST,))[0]
    path = run_path(spark, "spam_model_reload_scoring", table_path(data_dir, "messages")) + "/model"
    mdl.save_model(result.model, path)
    _, test = labelled_split(spark, data_dir)
    known = classify.known_labels(test, LABEL, result.labels)
    return mdl.load_model(path).transform(known).select(KEY, LABEL, classify.PREDICTED)


# ---------------------------------------------------------------- arrival delays

LATE_AFTER_SECONDS = 3600


def late_message_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact label (null one group): how late device times are against gateway receipt.

    Columns: messages, missing_sent_at (no device time), late_rows (device
    time more than an hour before receipt), skewed_rows (device time after
    receipt), late_share (late_rows / messages) and max_delay_hours.  It
    tells how far back a stream watermark must reach to keep late rows.
    """
    delay = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))) / 1e6
    return (messages(spark, data_dir)
            .groupBy(LABEL)
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("sent_at").isNull(), 1)).alias("missing_sent_at"),
                 F.count(F.when(delay > LATE_AFTER_SECONDS, 1)).alias("late_rows"),
                 F.count(F.when(delay < 0, 1)).alias("skewed_rows"),
                 (F.max(delay) / 3600.0).alias("max_delay_hours"))
            .select(LABEL, "messages", "missing_sent_at", "late_rows", "skewed_rows",
                    (F.col("late_rows") / F.col("messages")).alias("late_share"), "max_delay_hours"))
