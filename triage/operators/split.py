"""Train/test division of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triage.functions.split import TEST, TRAIN, split_side


def assign_side(df: DataFrame, key: str, seed: int = 42, train_fraction: float = 0.7,
                side_col: str = "side") -> DataFrame:
    """Tag each row 'train' or 'test' from a hash of its key (no shuffle)."""
    return df.withColumn(side_col, split_side(F.col(key), seed, train_fraction))


def train_test_split(df: DataFrame, train_fraction: float = 0.7, seed: int = 42,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into disjoint train and test sets of about the given sizes.

    With a key the split is a deterministic function of the key and ignores
    partitioning; without one it is Spark's seeded ``randomSplit``, which is
    only repeatable for an identical input layout.
    """
    if key is None:
        train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed)
        return train, test
    side = split_side(F.col(key), seed, train_fraction)
    return df.where(side == TRAIN), df.where(side == TEST)
