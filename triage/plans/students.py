"""Queries over the student assessment table (tabular knowledge-level model).

Five scores predict a four-level label.  Valid rows have every score and the
level present and no NaN score; -1.0 (a missing-value code in the export) is
kept as an ordinary number, and labels are taken verbatim.  The split hashes
``record_id``; the tree and the forest share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.functions.vectors import to_array
from triage.operators import cleaning, features as feat, profiling
from triage.operators import models as mdl
from triage.operators.split import assign_side, train_test_split
from triage.plans import classify
from triage.session import run_path
from triage.sources.schemas import STUDENT_SCORES
from triage.sources.tables import read_table, table_path

KEY, LABEL = "record_id", "skl"
SEED = 42


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students")


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_numeric_rows(students(spark, data_dir), LABEL, STUDENT_SCORES)


def valid_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return train_test_split(valid(spark, data_dir), 0.7, SEED, KEY)


# ---------------------------------------------------------------- profiling

def student_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_columns(students(spark, data_dir), STUDENT_SCORES)


def student_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_columns(students(spark, data_dir), STUDENT_SCORES, [LABEL])


def student_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_counts(students(spark, data_dir), LABEL)


def student_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview(students(spark, data_dir), [KEY])


def approx_student_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_quantiles(students(spark, data_dir), STUDENT_SCORES, [0.25, 0.5, 0.75])


# ---------------------------------------------------------------- cleaning and split

def drop_null_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid(spark, data_dir)


def quarantine_students(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write usable rows and quarantined rows (with the first reason) in one pass."""
    df = students(spark, data_dir)
    tables = cleaning.write_validated(df, cleaning.invalid_numeric_reason(df, LABEL, STUDENT_SCORES),
                                      out_dir)
    return {**tables, **{f"{name}_rows": table.count() for name, table in tables.items()}}


def student_invalid_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_path(spark, "student_invalid_quarantine", table_path(data_dir, "students"))
    result = quarantine_students(spark, data_dir, out)
    return result["quarantined"].select(KEY, "reason")


def student_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_side(students(spark, data_dir).select(KEY), KEY, SEED).select(KEY, "side")


def student_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = valid_split(spark, data_dir)
    return feat.label_dictionary(train, LABEL)


def student_label_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index test levels with the training dictionary and decode them back."""
    train, test = valid_split(spark, data_dir)
    labels, _ = feat.dictionary_labels(train, LABEL)
    indexed = feat.label_indexer(labels, LABEL, "label_index").transform(test.select(KEY, LABEL))
    decoded = feat.label_decoder(labels, "label_index", "decoded").transform(indexed)
    return decoded.select(KEY, LABEL, F.col("label_index").cast("int"), "decoded")


def student_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    packed = feat.feature_assembler(STUDENT_SCORES).transform(valid(spark, data_dir).select(KEY, *STUDENT_SCORES))
    return packed.select(KEY, to_array(F.col("features")).alias("features"))


def student_majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = valid_split(spark, data_dir)
    return classify.majority_baseline(train, test, LABEL)


def unseen_test_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels present among test rows but absent from training rows, per dataset."""
    from triage.plans.messages import KEY as MSG_KEY, LABEL as MSG_LABEL, labelled

    def unseen(df: DataFrame, key: str, label: str, name: str) -> DataFrame:
        sided = assign_side(df.select(key, label), key, SEED)
        per_label = sided.groupBy(label).agg(
            F.count(F.when(F.col("side") == "train", 1)).alias("train_rows"),
            F.count(F.when(F.col("side") == "test", 1)).alias("test_rows"))
        return per_label.where((F.col("train_rows") == 0) & (F.col("test_rows") > 0)).select(
            F.lit(name).alias("dataset"), F.col(label).alias("label"), "test_rows")

    return unseen(labelled(spark, data_dir), MSG_KEY, MSG_LABEL, "messages").unionByName(
        unseen(valid(spark, data_dir), KEY, LABEL, "students"))


# ---------------------------------------------------------------- models

def evaluate_students(spark: SparkSession, data_dir: str, algorithms,
                      params_by_algorithm: dict | None = None) -> list[classify.Evaluation]:
    train, test = valid_split(spark, data_dir)
    return classify.evaluate_tabular(train, test, STUDENT_SCORES, LABEL, KEY, algorithms, SEED,
                                     params_by_algorithm=params_by_algorithm)


def _predictions(spark: SparkSession, data_dir: str, algorithm: str) -> DataFrame:
    result = evaluate_students(spark, data_dir, (algorithm,))[0]
    return mdl.scores(result.predictions)


def student_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, mdl.DECISION_TREE).select(
        KEY, LABEL, F.col(classify.PREDICTED).alias("predicted_skl"), "probability")


def student_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, mdl.RANDOM_FOREST).select(
        KEY, LABEL, F.col(classify.PREDICTED).alias("predicted_skl"), "probability")


def student_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, mdl.RANDOM_FOREST).select(
        KEY, "raw_scores", "probability", "prediction")


def student_tree_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_students(spark, data_dir, (mdl.DECISION_TREE,))[0].confusion_matrix


def student_forest_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_students(spark, data_dir, (mdl.RANDOM_FOREST,))[0].confusion_matrix


def student_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree and forest on one shared split, by weighted F1."""
    train, test = valid_split(spark, data_dir)
    return classify.compare_tabular(train, test, STUDENT_SCORES, LABEL, KEY, seed=SEED)


def student_forest_without_bagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forest of full-data, all-feature trees; each equals the single tree."""
    params = {mdl.RANDOM_FOREST: {"bootstrap": False, "featureSubsetStrategy": "all"}}
    result = evaluate_students(spark, data_dir, (mdl.RANDOM_FOREST,), params)[0]
    return result.predictions.select(KEY, LABEL, F.col(classify.PREDICTED).alias("predicted_skl"))


def student_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted student tree as node rows: split feature and threshold, or leaf level.

    Columns: node_id, parent_id, depth, is_leaf, feature, threshold,
    predicted_level, instances, impurity, gain.  A row goes to the left child
    when its feature value is at most the threshold.
    """
    result = evaluate_students(spark, data_dir, (mdl.DECISION_TREE,))[0]
    tree = result.model.stages[-2]
    path = run_path(spark, "student_tree_rules", table_path(data_dir, "students")) + "/tree"
    nodes = mdl.tree_nodes(spark, tree, path)
    return tree_rules_table(nodes, STUDENT_SCORES, result.labels, tree.depth)


def tree_rules_table(nodes: DataFrame, feature_names, labels, max_depth: int) -> DataFrame:
    """Readable rules from a tree's node table (at most 2^(depth+1) rows)."""
    names = F.array(*[F.lit(n) for n in feature_names])
    label_arr = F.array(*[F.lit(n) for n in labels])
    children = nodes.select(F.explode(F.array("leftChild", "rightChild")).alias("child"),
                            F.col("id").alias("parent_id")).where(F.col("child") >= 0)
    with_parent = nodes.join(children, nodes["id"] == children["child"], "left")
    leaf = F.col("leftChild") < 0
    base = with_parent.select(
        F.col("id").alias("node_id"), "parent_id", leaf.alias("is_leaf"),
        F.when(~leaf, F.element_at(names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(~leaf, F.element_at(F.col("split.leftCategoriesOrThreshold"), 1)).alias("threshold"),
        F.element_at(label_arr, F.col("prediction").cast("int") + 1).alias("predicted_level"),
        F.col("rawCount").alias("instances"), "impurity",
        F.when(~leaf, F.col("gain")).alias("gain"))
    # Depth: one more than the parent's.  The walk is bounded by the tree's
    # depth, and the node table has at most 2^(depth+1) rows.
    links = base.select("node_id", "parent_id")
    levels = links.where(F.col("parent_id").isNull()).select("node_id", F.lit(0).alias("depth"))
    frontier = levels
    for d in range(1, max_depth + 1):
        frontier = links.join(frontier.select(F.col("node_id").alias("parent_id")), "parent_id") \
            .select("node_id", F.lit(d).alias("depth"))
        levels = levels.unionByName(frontier)
    return base.join(levels, "node_id").select(
        "node_id", "parent_id", "depth", "is_leaf", "feature", "threshold", "predicted_level",
        "instances", "impurity", "gain").orderBy("node_id")
