"""Intermediate tables and fixed-size filters shared by the corpus operators."""

from __future__ import annotations

import gc
import time
import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.session import state_root

#: A joined side of at most this many short rows (a few MB) may be sent to every executor.
BROADCAST_ROWS = 100_000
BITMAP_BITS = 32_768


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    The copy outlives lost executors.  Spark removes it when nothing refers to
    it any more, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on, and
    shuffled data likewise.  It notices when memory is collected, which a driver with
    memory to spare puts off until disks are full; so that is asked for here.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(state_root(df.sparkSession))
    stored = df.checkpoint()
    gc.collect()
    context._jvm.System.gc()
    return stored


def release(spark: SparkSession) -> None:
    """Take shuffled data and stored tables that nothing refers to any more off the disks.

    Python tells the JVM only once a second which tables it has dropped.  `cut` doesn't wait for
    that, so what was dropped last stays until the next call.  Before a large step this is worth the wait.
    """
    gc.collect()
    time.sleep(1.5)
    spark.sparkContext._jvm.System.gc()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder for job state, for tables that outlive a job."""
    return f"{state_root(spark)}/{name}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has few rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with ``input_`` before it as often as it takes to differ from all columns."""
    while name.lower() in (c.lower() for c in df.columns):
        name = f"input_{name}"
    return name


def hide(df: DataFrame, *names: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with columns of these names renamed, so that they are free to use, and a function that names them back."""
    renamed = {c: f"hidden_{i}_{c}" for i, c in enumerate(df.columns) if c.lower() in names}
    return df.withColumnsRenamed(renamed), lambda result: result.withColumnsRenamed({new: old for old, new in renamed.items()})


def beside(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """All columns of ``df`` and the new ones; a column of ``df`` that has a new one's name gets ``input_`` before its own."""
    taken = {n.lower() for n in new}
    kept = [F.col(f"`{c}`").alias(free_name(df, f"input_{c}") if c.lower() in taken else c) for c in df.columns]
    return df.select(*kept, *(c.alias(n) for n, c in new.items()))


class Membership:
    """A Bloom-style filter of fixed size over 64-bit keys, built by Spark.

    It never misses a key that was put in; other keys pass now and then, and
    more often the more keys it holds, so an exact join has to follow.  Its
    size depends on ``bits`` alone, never on the data.
    """

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, keys: DataFrame, column: str, bits: int = 1 << 24) -> Membership:
        spots = keys.select(F.explode(F.array(*(_spot(F.col(column), i, bits) for i in (0, 1)))).alias("spot"))
        maps = (spots.groupBy(F.floor(F.col("spot") / BITMAP_BITS).alias("part"))
                .agg(F.bitmap_construct_agg(F.col("spot") % BITMAP_BITS).alias("bitmap")))
        words = np.zeros(bits // 8, dtype=np.uint8)
        for row in maps.collect():  # bits / 8 bytes at most
            at = int(row["part"]) * BITMAP_BITS // 8
            words[at:at + len(row["bitmap"])] = np.frombuffer(bytes(row["bitmap"]), dtype=np.uint8)
        return cls(words)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys (int64 or uint64) may be in the filter."""
        found = np.ones(len(keys), dtype=bool)
        for i in (0, 1):
            spots = (keys.view(np.uint64) >> np.uint64(32 * i)) & np.uint64(len(self.words) * 8 - 1)
            found &= (self.words[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def _spot(key: Column, i: int, bits: int) -> Column:
    return F.shiftrightunsigned(key, 32 * i).bitwiseAND(F.lit(bits - 1).cast("long"))
