"""Command-line entry points for the two classification jobs.

    python -m triage.cli spam PATH [--algorithm random_forest|decision_tree] [--label v1] [--text v2]
    python -m triage.cli students PATH [--label skl] [--features sst,srt,sat,sap,sep]

PATH is a Parquet table (a file or a folder) or, with ``--csv``, a headed CSV export.
Without ``--key`` rows need no id: their own columns decide on which side of the
split they fall.  Each job prints the schema, a preview and statistics of its input, rows
per label, and for each model the whole confusion matrix and the weighted F1.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.operators import models as mdl
from triage.operators import profiling
from triage.operators.cleaning import valid_numeric_rows
from triage.operators.split import train_test_split
from triage.plans import classify
from triage.sources.csv import csv_scan
from triage.sources.schemas import STUDENT_SCORES

ROW_KEY = "_row_key"
LAYOUT_KEY = "_layout_key"


def _read(spark: SparkSession, path: str, as_csv: bool, key: str | None, columns: Sequence[str]) -> DataFrame:
    """The input with `ROW_KEY`: the key column, or the given columns joined by commas."""
    # Quoted empty strings stay empty: the value that means null never occurs in the data.
    df = (csv_scan(spark, path, multiLine=True, escape='"', nullValue="\x00") if as_csv
          else spark.read.parquet(path))
    own = F.col(f"`{key}`") if key else F.concat_ws(",", *(F.col(f"`{c}`").cast("string") for c in columns))
    return df.withColumn(ROW_KEY, own)


def _learnable(df: DataFrame, key: str | None, columns: Sequence[str]) -> DataFrame:
    """`ROW_KEY`, the given columns and `LAYOUT_KEY`, which differs from `ROW_KEY` only for many copies of a row without a key column."""
    rows = df.select(ROW_KEY, *columns)
    return rows.withColumn(LAYOUT_KEY, F.col(ROW_KEY)) if key else mdl.spread_copies(rows, ROW_KEY, LAYOUT_KEY)


def _show(df: DataFrame) -> None:
    """Print all rows and whole values; for results of one row per label or column."""
    kept = df.persist()
    kept.show(max(1, kept.count()), truncate=False)
    kept.unpersist()


def _report(df: DataFrame, label: str, **columns: Sequence[str]) -> None:
    profile = profiling.profile_dataset(df.drop(ROW_KEY), label, [*columns.values()][0], **columns)
    for part in (profile.schema, profile.preview, profile.statistics, profile.class_counts):
        _show(part)


def _evaluate(results: list[classify.Evaluation]) -> list[classify.Evaluation]:
    for result in results:
        _show(result.confusion_matrix.orderBy("actual", "predicted"))
        _show(result.summary())
    return results


def run_spam(spark: SparkSession, path: str, algorithm: str = mdl.RANDOM_FOREST, as_csv: bool = False,
             label: str = "v1", text: str = "v2", key: str | None = None) -> list[classify.Evaluation]:
    """Spam job: profile, drop rows without label or text, split, fit, score, evaluate."""
    df = _read(spark, path, as_csv, key, [label, text])
    _report(df, label, text=[label, text])
    rows = _learnable(df, key, [label, text])
    return _evaluate(classify.evaluate_text(rows, text, label, LAYOUT_KEY, (algorithm,), split_key=ROW_KEY))


def run_students(spark: SparkSession, path: str, as_csv: bool = False, label: str = "skl",
                 features: Sequence[str] = STUDENT_SCORES, key: str | None = None) -> list[classify.Evaluation]:
    """Comparison job: profile, set aside invalid rows, one split, tree and forest."""
    df = _read(spark, path, as_csv, key, [*features, label])
    _report(df, label, numeric=list(features))
    rows = _learnable(df, key, [*features, label])
    train, test = train_test_split(valid_numeric_rows(rows, label, features), 0.7, 42, ROW_KEY)
    return _evaluate(classify.evaluate_tabular(train, test, features, label, LAYOUT_KEY, mdl.ALGORITHMS))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="triage")
    jobs = parser.add_subparsers(dest="job", required=True)
    spam = jobs.add_parser("spam", help="classify labelled messages as spam or ham")
    spam.add_argument("--algorithm", choices=mdl.ALGORITHMS, default=mdl.RANDOM_FOREST)
    spam.add_argument("--label", default="v1")
    spam.add_argument("--text", default="v2")
    students = jobs.add_parser("students", help="compare tree and forest on student levels")
    students.add_argument("--label", default="skl")
    students.add_argument("--features", default=",".join(STUDENT_SCORES), help="numeric columns, separated by commas")
    for job in (spam, students):
        job.add_argument("path")
        job.add_argument("--csv", action="store_true")
        job.add_argument("--key", help="column that identifies a row")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"triage-{args.job}").getOrCreate()
    if args.job == "spam":
        run_spam(spark, args.path, args.algorithm, args.csv, args.label, args.text, args.key)
    else:
        run_students(spark, args.path, args.csv, args.label, args.features.split(","), args.key)


if __name__ == "__main__":
    main()
