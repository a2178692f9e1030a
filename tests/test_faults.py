"""Cases that once went unnoticed: unseen labels, clean input, replaced tables, ids of both signs."""

import os

import pytest

from triage.operators import cleaning, profiling
from triage.plans import classify
from triage.session import state_path
from triage.sources.tables import read_table_stream
from pyspark.sql import functions as F

# Made-up labelled rows; the last label occurs on the test side only.
TRAIN = [(i, float(i % 2), "high" if i % 2 else "low") for i in range(40)]
TEST = [(100, 1.0, "high"), (101, 0.0, "HIGH")]


def test_a_test_label_unseen_in_training_is_an_error_under_any_read(spark):
    train, test = (spark.createDataFrame(rows, "id long, x double, level string") for rows in (TRAIN, TEST))
    result = classify.evaluate_tabular(train, test, ["x"], "level", "id")[0]
    for read in (result.predictions.count, result.predictions.select("id").collect, result.summary().collect):
        with pytest.raises(Exception, match="label not seen in training: HIGH"):
            read()
    with pytest.raises(Exception, match="label not seen in training: HIGH"):
        classify.compare_tabular(train, test, ["x"], "level", "id").collect()


@pytest.mark.parametrize("rows,kept,quarantined", [([("a", "b")], 1, 0), ([(None, "b")], 0, 1), ([], 0, 0)])
def test_validation_of_tables_with_one_outcome_or_none(spark, tmp_path, rows, kept, quarantined):
    df = spark.createDataFrame(rows, "v1 string, v2 string")
    tables = cleaning.write_validated(df, cleaning.null_reason(F.col("v1"), F.col("v2")), str(tmp_path / "out"))
    assert (tables["kept"].count(), tables["quarantined"].count()) == (kept, quarantined)


def test_state_survives_added_files_but_not_replaced_ones(spark, tmp_path):
    table = str(tmp_path / "t.parquet")
    spark.range(5).coalesce(1).write.parquet(table)
    first = state_path(spark, "some_job", table)
    assert state_path(spark, "some_job", table) == first
    spark.range(7).coalesce(1).write.mode("append").parquet(table)
    assert state_path(spark, "some_job", table) == first
    for name in os.listdir(table):
        if name.startswith("part-"):
            spark_file = os.path.join(table, name)
            os.utime(spark_file, (1, 1))
    assert state_path(spark, "some_job", table) != first


def test_a_folder_table_streams_by_any_kind_of_path(spark, tmp_path):
    rows = spark.createDataFrame([(1, "ham", "x")], "msg_id long, v1 string, v2 string")
    rows.write.parquet(str(tmp_path / "messages.parquet"))
    for folder in (str(tmp_path), f"file:{tmp_path}", f"file://{tmp_path}"):
        query = read_table_stream(spark, folder, "messages").writeStream.format("memory").queryName("arrived").start()
        query.processAllAvailable()
        query.stop()
        assert spark.table("arrived").count() == 1


def test_large_ids_of_both_signs_are_summarised(spark):
    ids = spark.createDataFrame([(2**63 - 1,), (-2**63,), (None,)], "id long")
    row = profiling.describe_columns(ids, ["id"]).first()
    assert row["count"] == 2 and row["min"] == -2.0**63 and row["max"] == 2.0**63
