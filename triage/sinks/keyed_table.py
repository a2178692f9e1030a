"""A keyed Parquet table that batches are merged into.

Without a transactional table format, merging in place would mean rewriting
the whole table for every batch.  Instead each batch of changed rows is
written to its own partition ``_batch=<id>/_attempt=<uuid>``, a fresh folder
per attempt, so nothing already written is ever deleted; readers resolve each
key to its winning row.  The winner is chosen by an ordering column that only
moves forward, so the resolved table is the same whatever order or grouping
the batches came in, and a replayed batch (a second attempt with the same
rows) changes nothing.  An attempt that failed before committing leaves only
Spark's ``_temporary`` files, which readers skip.  Writing a batch
costs only that batch; reading resolves keys with one aggregation.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "_batch"
ATTEMPT_COLUMN = "_attempt"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one batch of changed rows to a fresh attempt folder of that batch."""
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(
        f"{root.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}/{ATTEMPT_COLUMN}={attempt}")


def read_changes(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows ever written, with their batch id; a batch that was written twice is there twice.

    Returns an empty table with the given schema when nothing was written.
    ``schema`` lists the stored columns (without the batch column).
    """
    stored = T.StructType([f for f in schema.fields if f.name not in (BATCH_COLUMN, ATTEMPT_COLUMN)]
                          + [T.StructField(BATCH_COLUMN, T.LongType()),
                             T.StructField(ATTEMPT_COLUMN, T.StringType())])
    try:
        changes = spark.read.schema(stored).parquet(root)
    except Exception as err:  # the table folder does not exist yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        changes = spark.createDataFrame([], stored)
    return changes.drop(ATTEMPT_COLUMN)


def read_current(spark: SparkSession, root: str, schema: T.StructType, key: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Resolve each key to the row with the largest ``order`` tuple.

    Returns an empty table with the given schema when nothing was written.
    ``schema`` lists the stored columns (without the batch column).
    """
    names = [c for c in schema.names if c not in (BATCH_COLUMN, ATTEMPT_COLUMN)]
    return latest(read_changes(spark, root, schema), key, order).select(*names)


def latest(changes: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` tuple of each key, without its batch id."""
    values = [c for c in changes.columns if c not in key and c != BATCH_COLUMN]
    ordered = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values if c not in order])
    winner = changes.groupBy(*key).agg(F.max(ordered).alias("_w"))
    return winner.select(*key, *[F.col(f"_w.{c}").alias(c) for c in values])


def next_batch_id(spark: SparkSession, root: str) -> int:
    """One more than the largest batch id written so far (0 for a new table)."""
    try:
        latest = (spark.read.schema(f"{BATCH_COLUMN} long, {ATTEMPT_COLUMN} string").parquet(root)
                  .select(F.max(BATCH_COLUMN)).first()[0])
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return 0
    return 0 if latest is None else int(latest) + 1
