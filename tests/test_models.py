"""Model properties on the small student and message tables."""

import time

import pytest
from pyspark.sql import functions as F

from rows import data_dir
from triage.operators import models as mdl
from triage.plans import classify, messages, students


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def levels():
    """A folder whose student levels all occur on the training side."""
    return data_dir("sf0.01")


def test_student_probabilities_are_distributions(spark, levels):
    df = students.student_class_probabilities(spark, levels)
    rows = df.collect()
    assert len(rows) == students.valid_split(spark, levels)[1].count()
    for r in rows:
        assert sum(r.probability) == pytest.approx(1.0)
        assert min(r.probability) >= 0.0
        assert sum(r.raw_scores) == pytest.approx(20.0)
        best = max(r.probability)
        assert r.prediction == r.probability.index(best)


def test_forest_without_bagging_equals_tree(spark, levels):
    tree = {r.record_id: r.predicted_skl for r in students.student_tree_predictions(spark, levels).collect()}
    forest = {r.record_id: r.predicted_skl
              for r in students.student_forest_without_bagging(spark, levels).collect()}
    assert tree == forest


def test_models_beat_majority_on_students(spark):
    folder = data_dir("sf0.01")
    base = students.student_majority_baseline(spark, folder).first().f1
    for r in students.student_model_comparison(spark, folder).collect():
        assert r.f1 > base, r


def test_confusion_matrix_sums_to_test_rows(spark, levels):
    cm = students.student_tree_confusion_matrix(spark, levels)
    test = students.valid_split(spark, levels)[1]
    per_actual = {r.actual: r.n for r in cm.groupBy("actual").agg(F.sum("count").alias("n")).collect()}
    want = {r.skl: r["count"] for r in test.groupBy("skl").count().collect()}
    assert per_actual == want


def test_fit_is_repeatable_across_input_layouts(spark, levels):
    train, test = students.valid_split(spark, levels)
    a = classify.evaluate_tabular(train.repartition(3), test, ["sst", "srt", "sat", "sap", "sep"], "skl",
                                  "record_id", (mdl.RANDOM_FOREST,))[0]
    b = classify.evaluate_tabular(train.coalesce(1), test, ["sst", "srt", "sat", "sap", "sep"], "skl",
                                  "record_id", (mdl.RANDOM_FOREST,))[0]
    key = ["record_id", "predicted_label"]
    assert sorted(a.predictions.select(*key).collect()) == sorted(b.predictions.select(*key).collect())


def test_spam_predictions_laws(spark, small):
    preds = messages.spam_forest_predictions(spark, small).collect()
    labels, _ = classify.feat.dictionary_labels(messages.labelled_split(spark, small)[0], "v1")
    bodies = {r.msg_id: r.v2 for r in messages.labelled(spark, small).collect()}
    by_body = {}
    for r in preds:
        assert r.predicted_label in labels
        assert sum(r.probability) == pytest.approx(1.0)
        assert labels[r.probability.index(max(r.probability))] == r.predicted_label
        by_body.setdefault(bodies[r.msg_id], set()).add(r.predicted_label)
    assert all(len(v) == 1 for v in by_body.values())


def test_reloaded_model_scores_like_the_fitted_one(spark, small, scratch):
    result = messages.evaluate_spam(spark, small)[0]
    path = scratch + "/reload_model"
    mdl.save_model(result.model, path)
    _, test = messages.labelled_split(spark, small)
    before = result.model.transform(test).select("msg_id", "predicted_label")
    after = mdl.load_model(path).transform(test).select("msg_id", "predicted_label")
    assert sorted(before.collect()) == sorted(after.collect())
    # Unlabelled rows can be scored: the label stage is skipped when its column is absent.
    unlabelled = test.drop("v1")
    assert mdl.load_model(path).transform(unlabelled).count() == test.count()


def test_text_comparison_shares_split(spark, small):
    rows = {r.algorithm: r for r in messages.spam_model_comparison(spark, small).collect()}
    assert set(rows) == {"decision_tree", "random_forest"}
    assert rows["decision_tree"].train_rows == rows["random_forest"].train_rows
    assert rows["decision_tree"].test_rows == rows["random_forest"].test_rows
    for r in rows.values():
        assert 0.0 <= r.f1 <= 1.0


def test_unseen_test_label_is_an_error(spark):
    train = spark.createDataFrame([(1, "a", "x y"), (2, "b", "y z")], "k long, l string, t string")
    test = spark.createDataFrame([(3, "c", "x")], "k long, l string, t string")
    featurized = classify.featurize_text(train, "t", "l", "k")
    try:
        model = classify.fit_model(featurized, mdl.DECISION_TREE)
    finally:
        featurized.release()
    with pytest.raises(Exception):
        model.transform(test).collect()


def test_text_keyed_split_keeps_copies_together(spark, small):
    df = messages.labelled(spark, small)
    from triage.operators.split import assign_side
    sided = assign_side(df, "v2")
    per_body = sided.groupBy("v2").agg(F.countDistinct("side").alias("sides"))
    assert per_body.where("sides > 1").count() == 0


def test_job_level_entry_points(spark, small, levels):
    from triage.sources.tables import read_table
    rows = classify.compare_models(read_table(spark, levels, "students"),
                                   ["sst", "srt", "sat", "sap", "sep"], "skl", "record_id").collect()
    assert {r.algorithm for r in rows} == {"decision_tree", "random_forest"}
    want = students.student_model_comparison(spark, levels).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, want))
    text = classify.evaluate_text_classifier(read_table(spark, small, "messages"), "v2", "v1", "msg_id").first()
    assert tuple(text) == tuple(messages.spam_forest_evaluation(spark, small).first())


def test_a_task_of_a_large_fit_stores_a_bounded_part_of_the_rows():
    for rows in (10**6, 10**7, 10**8):
        assert rows / mdl.fit_partitions(rows) * 4 * classify.feat.NUM_BUCKETS <= 100e6
    assert mdl.fit_partitions(100_000) == mdl.FIT_PARTITIONS


def test_models_of_many_rows_are_fitted_one_after_the_other(monkeypatch):
    running, most = set(), []

    def fit(learned, algorithm, seed, **params):
        running.add(algorithm)
        time.sleep(0.2)
        most.append(len(running))
        running.discard(algorithm)

    monkeypatch.setattr(classify, "fit_model", fit)
    for rows, together in ((1000, 2), (10**7, 1)):
        most.clear()
        classify.fit_models(classify.Featurized([], [], rows, None, None), mdl.ALGORITHMS)
        assert max(most) == together


def test_copies_of_a_frequent_row_do_not_share_a_partition(spark):
    # Made-up texts: one with 20,500 copies, one with three, one null and 500 single ones.
    texts = spark.range(21_004).select(F.when(F.col("id") < 20_500, "often").when(F.col("id") < 20_503, "thrice")
                                       .when(F.col("id") > 20_503, F.col("id").cast("string")).alias("text"))
    rows = texts.select(F.concat_ws(",", "text").alias("key"), "text")
    spread = mdl.spread_copies(rows, "key", "layout").cache()
    counted = lambda df: {tuple(r) for r in df.groupBy("key", "text").count().collect()}
    assert counted(spread) == counted(rows)
    blocks = [r["count"] for r in spread.where("text = 'often'").groupBy("layout").count().collect()]
    assert sorted(blocks) == [500] + [mdl.COPIES] * 20
    assert spread.where("text != 'often' OR text IS NULL").where("layout != key").count() == 0
    largest = mdl.stable_layout(spread, ["layout"], ["layout"]).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 10_000
