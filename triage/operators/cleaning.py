"""Row filters that make a table fit for training, and quarantine of the rest.

All of them are narrow (no shuffle): Catalyst pushes ``IS NOT NULL`` parts
into the Parquet scan and evaluates the rest in the same code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage.functions.text import is_blank


def _missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating-point column (NaN counts as missing)."""
    c = F.col(name)
    if dict(df.dtypes)[name] in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null (or NaN, for floating columns) in any listed column.

    Empty and white-space-only strings are values and stay.
    """
    return df.na.drop(how="any", subset=list(columns))


def drop_blank_text(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose text is null, empty, or only characters up to U+0020."""
    return df.where(~is_blank(F.col(column)))


def null_reason(label: Column, body: Column) -> Column:
    """Why a labelled text row cannot be used: null label, null body or both."""
    return (F.when(label.isNull() & body.isNull(), F.lit("null_label_and_body"))
            .when(label.isNull(), F.lit("null_label"))
            .when(body.isNull(), F.lit("null_body")))


def invalid_numeric_reason(df: DataFrame, label: str, features: Sequence[str]) -> Column:
    """First reason a row cannot feed a numeric model, or null when it can.

    Order: null label, then a null feature, then a NaN feature.  Sentinel
    values such as -1.0 are ordinary numbers here.
    """
    any_null = F.lit(False)
    any_nan = F.lit(False)
    for name in features:
        any_null = any_null | F.col(name).isNull()
        any_nan = any_nan | F.isnan(F.col(name))
    return (F.when(F.col(label).isNull(), F.lit("null_label"))
            .when(any_null, F.lit("null_score"))
            .when(any_nan, F.lit("nan_score")))


def valid_numeric_rows(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Rows whose label and features are present and whose features are not NaN."""
    return drop_null_rows(df, [*features, label])


def write_validated(df: DataFrame, reason: Column, path: str) -> dict[str, DataFrame]:
    """Write kept and quarantined rows in one pass over the input.

    Rows are tagged with their reason (null when kept) and written once,
    partitioned by outcome, so the input is scanned a single time.  Returns
    the tables ``kept`` and ``quarantined``, either of which may be empty.
    ``path`` must be a new folder.
    """
    tagged = df.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("quarantined")))
    tagged.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    # The schema is given because an outcome without rows has no folder.
    written = df.sparkSession.read.schema(tagged.schema).parquet(path)
    return {outcome: written.where(F.col("outcome") == outcome).drop("outcome") for outcome in ("kept", "quarantined")}
