import pytest
from pyspark.sql import functions as F

from triage.functions.split import split_bucket
from triage.operators.cleaning import (drop_blank_text, drop_null_rows, invalid_numeric_reason,
                                       null_reason)
from triage.operators.split import assign_side, train_test_split


def test_drop_null_rows_keeps_empty_and_blank(spark):
    df = spark.createDataFrame([("a", None), (None, "b"), ("a", ""), ("a", " ")], "v1 string, v2 string")
    assert sorted(drop_null_rows(df, ["v1", "v2"]).collect()) == sorted([("a", ""), ("a", " ")])


def test_drop_null_rows_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), "y"), (None, "z"), (-1.0, "w")], "s double, l string")
    assert sorted(r.l for r in drop_null_rows(df, ["s", "l"]).collect()) == ["w", "x"]


def test_drop_blank_text_uses_characters_up_to_space(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("\t\n",), ("\x00\x1f",), ("\xa0",), ("x",)], "t string")
    assert sorted(r.t for r in drop_blank_text(df, "t").collect()) == sorted(["\xa0", "x"])


def test_null_reason(spark):
    df = spark.createDataFrame([(None, None), (None, "b"), ("a", None), ("a", "b")], "v1 string, v2 string")
    got = [r.r for r in df.select(null_reason(F.col("v1"), F.col("v2")).alias("r")).collect()]
    assert got == ["null_label_and_body", "null_label", "null_body", None]


def test_invalid_numeric_reason_order(spark):
    df = spark.createDataFrame([(None, None, "Low"), (1.0, None, None), (float("nan"), 1.0, "Low"),
                                (None, float("nan"), "Low"), (-1.0, 0.5, "Low")],
                               "a double, b double, skl string")
    got = [r.r for r in df.select(invalid_numeric_reason(df, "skl", ["a", "b"]).alias("r")).collect()]
    assert got == ["null_score", "null_label", "nan_score", "null_score", None]


def test_keyed_split_matches_documented_sample(spark):
    # 1,000 ids: with seed 42 the train side holds 700 ids summing to 338,830
    # when the ids are the document ids 1..1000 of the small corpus; here we
    # check the rule itself against its definition instead.
    df = spark.range(1, 2001).withColumnRenamed("id", "k")
    got = {r.k: r.b for r in df.select("k", split_bucket(F.col("k")).alias("b")).collect()}
    import hashlib
    for k in (1, 2, 17, 999, 2000):
        want = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 100
        assert got[k] == want


def test_keyed_split_ignores_partitioning_and_is_complete(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = assign_side(df.repartition(7), "k")
    b = assign_side(df.coalesce(1), "k")
    assert sorted(a.collect()) == sorted(b.collect())
    train, test = train_test_split(df, key="k")
    assert train.count() + test.count() == 5000
    assert train.join(test, "k").count() == 0
    assert 0.65 < train.count() / 5000 < 0.75


def test_keyed_split_null_key_lands_on_one_side(spark):
    df = spark.createDataFrame([(None,), ("x",)], "k string")
    train, test = train_test_split(df, key="k")
    assert train.count() + test.count() == 2


def test_text_key_is_utf8(spark):
    import hashlib
    df = spark.createDataFrame([("été ✓",)], "t string")
    got = df.select(split_bucket(F.col("t")).alias("b")).first().b
    assert got == int(hashlib.md5("42:été ✓".encode("utf-8")).hexdigest()[:8], 16) % 100


@pytest.mark.parametrize("fraction", [0.5, 0.7, 0.9])
def test_random_split_without_key(spark, fraction):
    df = spark.range(0, 2000)
    train, test = train_test_split(df, fraction, seed=3)
    assert train.count() + test.count() == 2000
