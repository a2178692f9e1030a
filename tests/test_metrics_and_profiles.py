import math

import pytest

from triage.operators import metrics, profiling


def test_weighted_f1_small_case(spark):
    pairs = [(0, 0)] * 3 + [(0, 1), (1, 1), (1, 0), (1, 3), (2, 0)]
    df = spark.createDataFrame(pairs, "a int, p int")
    row = metrics.weighted_f1(df, "a", "p").first()
    assert row.rows == 8
    assert row.f1 == pytest.approx(0.483333, abs=1e-6)


def test_weighted_f1_matches_spark_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    import random
    rnd = random.Random(5)
    pairs = [(float(rnd.randint(0, 3)), float(rnd.randint(0, 4))) for _ in range(500)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    want = MulticlassClassificationEvaluator(metricName="f1").evaluate(df)
    assert metrics.weighted_f1(df, "label", "prediction").first().f1 == pytest.approx(want, abs=1e-12)


def test_weighted_f1_empty_is_zero(spark):
    df = spark.createDataFrame([], "a string, p string")
    row = metrics.weighted_f1(df, "a", "p").first()
    assert (row.rows, row.f1) == (0, 0.0)


def test_per_class_f1_weighted_mean_equals_weighted_f1(spark):
    pairs = [("spam", "spam")] * 5 + [("spam", "ham")] * 2 + [("ham", "ham")] * 9 + [("ham", "Spam")]
    df = spark.createDataFrame(pairs, "a string, p string")
    per = {r.label: r for r in metrics.per_class_f1(df, "a", "p").collect()}
    assert per["Spam"].support == 0 and per["Spam"].recall is None and per["Spam"].f1 == 0.0
    total = sum(r.support for r in per.values())
    mean = sum(r.support * r.f1 for r in per.values()) / total
    assert mean == pytest.approx(metrics.weighted_f1(df, "a", "p").first().f1)


def test_confusion_matrix_keeps_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("a", None)], "x string, y string")
    got = sorted(metrics.confusion_matrix(df, "x", "y").collect(), key=repr)
    assert [tuple(r) for r in got] == sorted([("a", None, 2), (None, None, 1)], key=repr)


def test_describe_small_case(spark):
    df = spark.createDataFrame([(0.0,), (0.5,)], "x double")
    r = profiling.describe_columns(df, ["x"]).first()
    assert (r.column_name, r["count"], r.mean, r.min, r.max) == ("x", 2, 0.25, 0.0, 0.5)
    assert r.stddev == pytest.approx(0.353553, abs=1e-6)


def test_describe_nan_null_and_single_value(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (float("nan"), None, None)], "a double, b double, c double")
    got = {r.column_name: r for r in profiling.describe_columns(df, ["a", "b", "c"]).collect()}
    assert got["a"]["count"] == 2 and math.isnan(got["a"].mean) and math.isnan(got["a"].max)
    assert got["a"].min == 1.0
    assert got["b"]["count"] == 1 and got["b"].stddev is None
    assert got["c"]["count"] == 0 and got["c"].mean is None and got["c"].max is None


def test_describe_large_ids_keeps_precision(spark):
    ids = [7_000_000_000_000_000 + i * 997 for i in range(3000)]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(3)
    r = profiling.describe_columns(df, ["id"]).first()
    import statistics
    assert r.stddev == pytest.approx(statistics.stdev(ids), rel=1e-9)


def test_text_summary(spark):
    df = spark.createDataFrame([("b", None), ("", None), (" a", None)], "s string, t string")
    got = {r.column_name: tuple(r) for r in profiling.describe_text_columns(df, ["s", "t"]).collect()}
    assert got == {"s": ("s", 3, "", "b"), "t": ("t", 0, None, None)}


def test_schema_table(spark):
    df = spark.createDataFrame([], "a bigint, b string, c double, d timestamp")
    got = [tuple(r) for r in profiling.schema_table(spark, df.schema).collect()]
    assert got == [(1, "a", "bigint"), (2, "b", "string"), (3, "c", "double"), (4, "d", "timestamp")]


def test_preview_is_ordered_and_whole(spark):
    long_text = "x" * 5000
    df = spark.createDataFrame([(i, long_text) for i in range(100, 0, -1)], "k long, t string")
    got = profiling.preview(df.repartition(5), ["k"]).collect()
    assert [r.k for r in got] == list(range(1, 21)) and all(len(r.t) == 5000 for r in got)
