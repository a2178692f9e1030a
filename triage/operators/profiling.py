"""Profiles of a labelled table: schema, preview, statistics, class balance.

Statistics are computed as one aggregation per table (partial aggregates per
task, one small final merge), then unpivoted with ``stack`` so each column
becomes a row.  Nothing but the tiny aggregate leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def describe_columns(df: DataFrame, columns: Sequence[str],
                     group_by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of numeric columns.

    One row per column (and per group, when ``group_by`` is given), with typed
    values.  ``count`` counts non-null values, NaN included; NaN sorts above
    every number, so a NaN makes mean, deviation and maximum NaN.  The
    deviation is null below two values.
    """
    pivots = _integral_pivots(df, columns)
    aggs = []
    for i, name in enumerate(columns):
        c = F.col(name).cast("double")
        if name in pivots:
            # Deviations of large integers (ids) lose digits in double
            # arithmetic; centre them on a nearby value first, exactly.
            shifted = (F.col(name).cast("decimal(20,0)") - F.lit(pivots[name]).cast("decimal(20,0)")).cast("double")
            mean = F.avg(shifted) + F.lit(float(pivots[name]))
            spread = F.stddev_samp(shifted)
        else:
            mean, spread = F.avg(c), F.stddev_samp(c)
        aggs += [F.count(c).alias(f"n{i}"), mean.alias(f"mean{i}"),
                 spread.alias(f"sd{i}"), F.min(c).alias(f"lo{i}"),
                 F.max(c).alias(f"hi{i}")]
    agg = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    body = ", ".join(f"{_lit(n)}, n{i}, mean{i}, sd{i}, lo{i}, hi{i}" for i, n in enumerate(columns))
    stack = f"stack({len(columns)}, {body}) as (column_name, count, mean, stddev, min, max)"
    return agg.selectExpr(*[_q(g) for g in group_by], stack)


def _integral_pivots(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """The smallest value of each integer column that has one."""
    types = dict(df.dtypes)
    integral = [c for c in columns if types[c] in ("bigint", "int", "smallint", "tinyint")]
    if not integral:
        return {}
    row = df.agg(*(F.min(c).alias(c) for c in integral)).first()
    return {c: int(row[c]) for c in integral if row[c] is not None}


def describe_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count of non-null values, and the smallest and largest value, per string column.

    Strings compare by code point (Spark's binary collation), case and white
    space included; empty strings are values.
    """
    aggs = []
    for i, name in enumerate(columns):
        c = F.col(name)
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    body = ", ".join(f"{_lit(n)}, n{i}, lo{i}, hi{i}" for i, n in enumerate(columns))
    return df.agg(*aggs).selectExpr(f"stack({len(columns)}, {body}) as (column_name, count, min, max)")


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per exact label value; null is a group of its own."""
    return df.groupBy(label).count()


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by the given order, whole values.

    Planned as a per-task top-n followed by one small merge, so the cost does
    not grow with the table beyond the scan.
    """
    return df.orderBy(*order_by).limit(n)


preview_rows = preview


def schema_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """The schema as rows: 1-based position, column name, SQL type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def approx_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of numeric columns, skipping nulls and NaN.

    Uses ``percentile_approx`` (a Greenwald-Khanna summary per task, merged),
    whose rank error is at most n/accuracy; each answer is an observed value.
    One row per column and probability.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = [F.percentile_approx(F.when(~F.isnan(F.col(c)), F.col(c).cast("double")), probs,
                                accuracy).alias(f"q{i}") for i, c in enumerate(columns)]
    body = ", ".join(f"{_lit(c)}, q{i}" for i, c in enumerate(columns))
    per_column = df.agg(*aggs).selectExpr(f"stack({len(columns)}, {body}) as (column_name, qs)")
    return (per_column
            .select("column_name", F.arrays_zip(probs.alias("probability"), F.col("qs").alias("value")).alias("z"))
            .select("column_name", F.inline("z")))


def approx_quantiles_by_group(df: DataFrame, group: str, value: F.Column, value_name: str,
                              probabilities: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of a value per group (one sketch per group)."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    agg = df.groupBy(group).agg(F.percentile_approx(value, probs, accuracy).alias("qs"))
    return (agg.select(group, F.arrays_zip(probs.alias("probability"), F.col("qs").alias(value_name)).alias("z"))
            .select(group, F.inline("z")))


@dataclass(frozen=True)
class Profile:
    """What the profiling step reports about a labelled table."""

    schema: DataFrame
    preview: DataFrame
    statistics: DataFrame
    class_counts: DataFrame


def profile_dataset(df: DataFrame, label: str, order_by: Sequence[str],
                    numeric: Sequence[str] | None = None,
                    text: Sequence[str] | None = None) -> Profile:
    """Schema, a 20-row preview, per-column statistics and rows per label.

    Numeric columns get count, mean, deviation, minimum and maximum; string
    columns get count, minimum and maximum.  Pass exactly one of the lists,
    or neither to profile all numeric columns.
    """
    spark = df.sparkSession
    if text is not None:
        stats = describe_text_columns(df, text)
    else:
        if numeric is None:
            numeric = [f.name for f in df.schema.fields
                       if isinstance(f.dataType, T.NumericType)]
        stats = describe_columns(df, numeric)
    return Profile(
        schema=schema_table(spark, df.schema),
        preview=preview(df, order_by),
        statistics=stats,
        class_counts=class_counts(df, label),
    )
