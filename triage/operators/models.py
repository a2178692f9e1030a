"""Tree models: estimators with the job's defaults, fitting, scoring, export.

Fitting is Spark ML's distributed tree growth: rows stay on the executors,
each level aggregates per-node class histograms (bounded by features x bins
x classes) and only those reach the driver.  The training rows are laid out
deterministically first — hash-partitioned by key to a fixed count and
sorted within partitions — because bootstrap sampling and split-candidate
sampling draw per partition, so a seeded fit is repeatable only for a fixed
layout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.functions.vectors import to_array
from triage.session import touch

#: Written into a model's folder once all of it is there.
SAVED = "_SAVED"
DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"
ALGORITHMS = (DECISION_TREE, RANDOM_FOREST)

#: The training layout has one partition for so many rows, and at least ``FIT_PARTITIONS``.  The
#: number follows from the rows alone, not from a session setting, because seeded fits depend on it.
#: A fit keeps 4 bytes for each of a row's 1,000 buckets, so one task reads about 100 MB.
FIT_ROWS = 25_000
FIT_PARTITIONS = 16
#: So many copies of a row may share a partition because of their values; see `spread_copies`.
COPIES = 1_000

# Spark ML's tree defaults, which the classification jobs rely on.
TREE_DEFAULTS = {"maxDepth": 5, "maxBins": 32, "minInstancesPerNode": 1, "minInfoGain": 0.0,
                 "impurity": "gini"}
FOREST_DEFAULTS = {**TREE_DEFAULTS, "numTrees": 20, "bootstrap": True,
                   "subsamplingRate": 1.0, "featureSubsetStrategy": "auto"}


def estimator(algorithm: str, features: str = "features", label: str = "label_index",
              seed: int = 42, **params):
    """A decision tree or random forest with the defaults above, overridable."""
    if algorithm == DECISION_TREE:
        return DecisionTreeClassifier(featuresCol=features, labelCol=label, seed=seed,
                                      **{**TREE_DEFAULTS, **params})
    if algorithm == RANDOM_FOREST:
        return RandomForestClassifier(featuresCol=features, labelCol=label, seed=seed,
                                      **{**FOREST_DEFAULTS, **params})
    raise ValueError(f"unknown algorithm {algorithm!r}; expected one of {ALGORITHMS}")


def decision_tree(features: str = "features", label: str = "label_index", seed: int = 42, **params):
    """Gini decision tree, depth at most 5, 32 bins (overridable)."""
    return estimator(DECISION_TREE, features, label, seed, **params)


def random_forest(features: str = "features", label: str = "label_index", seed: int = 42, **params):
    """20 bootstrapped Gini trees with square-root feature subsets that average probabilities."""
    return estimator(RANDOM_FOREST, features, label, seed, **params)


def score_rows(model, df: DataFrame) -> DataFrame:
    """Apply fitted stages to rows: one output row per input row, with class scores as arrays."""
    return scores(model.transform(df))


def fit_partitions(rows: int) -> int:
    """Partitions of the training layout for so many training rows."""
    return max(FIT_PARTITIONS, math.ceil(rows / FIT_ROWS))


def stable_layout(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  partitions: int | None = None) -> DataFrame:
    """Hash-partition by key to ``partitions`` (by default as many as `fit_partitions` says) and sort within them.

    Makes seeded model fits independent of how the input arrived.  The key
    is a row id, so the partitions are even; ``order`` must order rows fully
    (copies of a row are interchangeable).
    """
    return df.repartition(partitions or fit_partitions(df.count()), *key).sortWithinPartitions(*order)


def spread_copies(df: DataFrame, key: str, output: str) -> DataFrame:
    """Adds ``output``, a key for `stable_layout` that parts the copies of frequent rows.

    For tables without a row id, whose ``key`` is made of a row's values, so that all copies share
    it.  The first ``COPIES`` copies keep ``key``, each further ``COPIES`` get a value of their own.
    Copies are counted and written out again in blocks, so no task has all those of a frequent row.
    """
    block = F.col("_block")
    blocks = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / COPIES))))
              .repartition(key, "_block"))
    size = F.least(F.col("_copies") - block * COPIES, F.lit(COPIES)).cast("int")
    return (blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), size)))
            .withColumn(output, F.when(block == 0, F.col(key)).otherwise(F.concat_ws("#", key, block.cast("string"))))
            .select(*df.columns, output))


def persist(df: DataFrame) -> DataFrame:
    """Keep featurized training rows for the several passes of a fit.

    The rows are first checkpointed to the session's shared checkpoint
    folder, which cuts their lineage: a lost executor's blocks are re-read
    from there instead of being rebuilt from the raw input through its
    shuffles.  The checkpointed rows are then cached (memory and disk) for
    the dictionary, IDF and model passes.
    """
    from triage.session import state_root

    state_root(df.sparkSession)  # makes sure a checkpoint folder is registered
    # Cache first: the checkpoint then writes from the cache instead of
    # computing the rows a second time.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    durable = cached.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    durable.count()
    cached.unpersist()
    return durable


def scores(predictions: DataFrame) -> DataFrame:
    """Class scores as arrays: raw_scores, probability, and the predicted index."""
    return (predictions
            .withColumn("raw_scores", to_array(F.col("rawPrediction")))
            .withColumn("probability", to_array(F.col("probability")))
            .withColumn("prediction", F.col("prediction").cast("int")))


def predicted_probability(probability: str = "probability",
                          prediction: str = "prediction") -> F.Column:
    """Probability of the predicted class."""
    return F.element_at(to_array(F.col(probability)), F.col(prediction).cast("int") + 1)


def save_model(model: PipelineModel, path: str) -> str:
    """Save fitted stages to a new folder (an existing folder is an error)."""
    model.write().save(path)
    touch(SparkSession.active(), f"{path}/{SAVED}")
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def tree_nodes(spark: SparkSession, tree_model, path: str) -> DataFrame:
    """The nodes of a fitted decision tree as rows.

    The model is written (to the new folder ``path``) with Spark ML's own
    writer, whose data part is a
    Parquet table of nodes (id, prediction, impurity, counts, gain, children
    and split); reading it back gives the tree as a DataFrame without
    walking it on the driver.
    """
    tree_model.write().save(path)
    return spark.read.parquet(f"{path}/data")
