"""Repeatable train/test assignment by key.

``randomSplit`` draws per row from a generator seeded per partition, so the
same seed gives different sides when the input is laid out differently.  A
keyed split hashes the key instead: a row is train when the first eight hex
digits of ``md5('<seed>:' || key)``, read as an integer, modulo 100 fall below
the train percentage.  The side depends on the key alone, so copies of a row
share a side, any engine can recompute it, and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
# Stands in for a null key so that such rows still land on exactly one side.
NULL_KEY_MARKER = "\u0000null"


def split_bucket(key: Column, seed: int = 42) -> Column:
    """0-99 bucket of a key: first 8 hex digits of md5('<seed>:' || key) mod 100."""
    text = F.coalesce(key.cast("string"), F.lit(NULL_KEY_MARKER))
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def split_side(key: Column, seed: int = 42, train_fraction: float = 0.7) -> Column:
    """'train' or 'test' for each row, from its key."""
    percent = int(round(train_fraction * 100))
    return F.when(split_bucket(key, seed) < percent, F.lit(TRAIN)).otherwise(F.lit(TEST))
