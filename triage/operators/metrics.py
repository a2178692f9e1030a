"""Evaluation of predictions: confusion matrix and F-scores.

Everything reduces the predictions once, to the confusion matrix (one row
per actual/predicted pair, so its size is bounded by the number of classes
squared), and derives the scores from that small table.  The metric matches
Spark's ``MulticlassClassificationEvaluator`` default, weighted F1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Rows per (actual, predicted) pair that occurs, as (actual, predicted, count).

    Exact values; null is a value of its own on either side; no zero cells.
    """
    return (df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
            .count())


def per_class_counts(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Support, predicted count and true positives per class of a confusion matrix.

    A class is any value seen as actual or predicted; ``by`` keeps separate
    matrices apart (one per group).
    """
    sides = F.array(
        F.struct(F.col("actual").alias("label"), F.col("count").alias("support"),
                 F.lit(0).cast("bigint").alias("predicted"),
                 F.when(F.col("actual") == F.col("predicted"), F.col("count"))
                 .otherwise(F.lit(0)).cast("bigint").alias("true_positive")),
        F.struct(F.col("predicted").alias("label"), F.lit(0).cast("bigint").alias("support"),
                 F.col("count").alias("predicted"), F.lit(0).cast("bigint").alias("true_positive")),
    )
    return (matrix.select(*by, F.inline(sides))
            .groupBy(*by, "label")
            .agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
                 F.sum("true_positive").alias("true_positive")))


def per_class_f1(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Precision, recall and F1 per class, with support.

    precision = tp/predicted (null when nothing was predicted as the class),
    recall = tp/support (null without support), f1 = 2tp/(support+predicted).
    """
    counts = per_class_counts(confusion_matrix(df, actual, predicted))
    tp = F.col("true_positive").cast("double")
    return counts.select(
        "label", "support", "predicted", "true_positive",
        F.when(F.col("predicted") > 0, tp / F.col("predicted")).alias("precision"),
        F.when(F.col("support") > 0, tp / F.col("support")).alias("recall"),
        (2.0 * tp / (F.col("support") + F.col("predicted"))).alias("f1"),
    )


def weighted_f1_from_matrix(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row (rows, f1) from a confusion matrix, or one per group of ``by``.

    f1 = sum over actual classes c of (n_c / N) * 2 TP_c / (n_c + p_c); a
    class never predicted scores 0, a class only predicted has no weight, and
    an empty matrix gives 0.
    """
    counts = per_class_counts(matrix, by)
    n = F.col("support")
    term = F.when(n > 0, n * 2.0 * F.col("true_positive") / (n + F.col("predicted")))
    aggs = [F.coalesce(F.sum("support"), F.lit(0)).cast("bigint").alias("rows"), F.sum(term).alias("s")]
    grouped = counts.groupBy(*by).agg(*aggs) if by else counts.agg(*aggs)
    return grouped.select(*by, "rows", F.coalesce(F.col("s") / F.col("rows"), F.lit(0.0)).alias("f1"))


def weighted_f1(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Weighted F1 of ``predicted`` against ``actual`` as one row (rows, f1)."""
    return weighted_f1_from_matrix(confusion_matrix(df, actual, predicted))
