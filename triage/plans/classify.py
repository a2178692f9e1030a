"""Classification workflows: learn on train rows, score test rows, evaluate.

Two flows share one shape.  Text: a label dictionary, tokens, stop-word
removal, hashed term counts and IDF weights feed a tree model.  Tabular:
a label dictionary and numeric columns packed into a vector feed the same
models.  Everything learned comes from training rows only; the fitted stages
are returned as one ``PipelineModel`` that scores (or re-scores after being
saved and loaded) any table with the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triage.operators import features as feat
from triage.operators import metrics
from triage.operators import models as mdl
from triage.operators.cleaning import drop_null_rows
from triage.operators.split import train_test_split

LABEL_INDEX = "label_index"
FEATURES = "features"
PREDICTED = "predicted_label"


@dataclass
class Featurized:
    """Stages learned before the model, and the training features.

    ``persisted`` is what was cached to build the features; ``release``
    frees it once the models are fitted.
    """

    stages: list
    labels: list[str]
    train_rows: int
    train_features: DataFrame
    persisted: DataFrame

    def release(self) -> None:
        self.persisted.unpersist()


@dataclass(frozen=True)
class Evaluation:
    """A fitted model's held-out result."""

    algorithm: str
    model: PipelineModel
    labels: list[str]
    train_rows: int
    label_col: str
    predictions: DataFrame

    @cached_property
    def confusion_matrix(self) -> DataFrame:
        """Actual against predicted labels; test rows are scored at the first use only."""
        return metrics.confusion_matrix(self.predictions, self.label_col, PREDICTED).persist()  # classes squared at most

    @property
    def score(self) -> DataFrame:
        """One row (rows, f1): weighted F1 of decoded predictions on test rows."""
        return metrics.weighted_f1_from_matrix(self.confusion_matrix)

    def summary(self) -> DataFrame:
        """One row (algorithm, train_rows, test_rows, f1)."""
        return self.score.select(F.lit(self.algorithm).alias("algorithm"),
                                 F.lit(self.train_rows).cast("bigint").alias("train_rows"),
                                 F.col("rows").alias("test_rows"), "f1")


# ---------------------------------------------------------------- text

def featurize_text(train: DataFrame, text: str, label: str, key: str,
                   num_buckets: int = feat.NUM_BUCKETS, partitions: int | None = None) -> Featurized:
    """Learn the label dictionary and IDF on train rows; persist their features.

    The one shuffle that fixes the training layout comes first, so tokenizing
    is spread evenly however the input arrived.  The persisted counts then feed
    the dictionary, the IDF fit and the model fit without reading the bodies again.
    """
    hashed, text_stages = hash_text(train, text, label, key, num_buckets=num_buckets, partitions=partitions)
    learned = weigh_terms(mdl.persist(hashed), label, text_stages[-1].getOutputCol())
    indexer, idf = learned.stages
    return replace(learned, stages=[indexer, *text_stages, idf])


def hash_text(rows: DataFrame, text: str, label: str, key: str, carry: Sequence[str] = (),
              num_buckets: int = feat.NUM_BUCKETS, partitions: int | None = None) -> tuple[DataFrame, list]:
    """Hashed term counts of rows in the training layout, with their label and ``carry``; and the text stages."""
    stages = feat.text_stages(text, num_buckets)
    columns = [key, label, text, *carry]
    hashed = mdl.stable_layout(rows.select(columns), [key], columns, partitions)
    for stage in stages:
        hashed = stage.transform(hashed)
    return hashed.select(label, *carry, stages[-1].getOutputCol()), stages


def weigh_terms(counted: DataFrame, label: str, counts_col: str) -> Featurized:
    """Learn the label dictionary and IDF on stored term counts; the stages apply to term counts as well."""
    labels, train_rows = feat.dictionary_labels(counted, label)
    indexer = feat.label_indexer(labels, label, LABEL_INDEX)
    indexed = indexer.transform(counted)
    idf = feat.fit_idf(indexed, counts_col, FEATURES)
    train_features = idf.transform(indexed).select(LABEL_INDEX, FEATURES)
    return Featurized(stages=[indexer, idf], labels=labels, train_rows=train_rows,
                      train_features=train_features, persisted=counted)


def known_labels(test: DataFrame, label: str, labels: Sequence[str]) -> DataFrame:
    """``test`` as it is; reading it fails at a label that training rows don't have.

    The check is a filter, which Spark evaluates whichever columns are read later.
    """
    unseen = F.raise_error(F.concat(F.lit("label not seen in training: "), F.col(label).cast("string")))
    return test.where(F.when(F.col(label).isin(list(labels)), True).otherwise(unseen.cast("boolean")))


def fit_model(featurized: Featurized, algorithm: str, seed: int = 42, **params) -> PipelineModel:
    """Fit a tree or forest on featurized training rows; return all stages as one model."""
    classifier = mdl.estimator(algorithm, FEATURES, LABEL_INDEX, seed, **params).fit(
        featurized.train_features)
    decoder = feat.label_decoder(featurized.labels, "prediction", PREDICTED)
    return PipelineModel(stages=[*featurized.stages, classifier, decoder])


def labelled_text(df: DataFrame, text: str, label: str, key: str) -> DataFrame:
    """Rows usable by the text job: key, label and text, none of the latter two null."""
    return drop_null_rows(df.select(key, label, text), [label, text])


def evaluate_text(df: DataFrame, text: str, label: str, key: str,
                  algorithms: Sequence[str] = (mdl.RANDOM_FOREST,), seed: int = 42,
                  train_fraction: float = 0.7, num_buckets: int = feat.NUM_BUCKETS,
                  partitions: int | None = None, split_key: str | None = None,
                  carry: Sequence[str] = (), **params) -> list[Evaluation]:
    """The text job: clean, split by key, featurize train once, fit each model, score test.

    ``split_key`` chooses the column the split hashes (the row key by
    default; the text itself keeps copies of a body on one side).  ``carry``
    names further columns to keep on the scored test rows.
    """
    extra = [c for c in ([split_key] if split_key not in (None, key, text) else []) + list(carry)
             if c not in (key, label, text)]
    rows = drop_null_rows(df.select(key, label, text, *dict.fromkeys(extra)), [label, text])
    train, test = train_test_split(rows, train_fraction, seed, split_key or key)
    featurized = featurize_text(train, text, label, key, num_buckets, partitions)
    try:
        out = []
        for algorithm in algorithms:
            model = fit_model(featurized, algorithm, seed, **params)
            out.append(Evaluation(algorithm, model, featurized.labels, featurized.train_rows,
                                  label, model.transform(known_labels(test, label, featurized.labels))))
        return out
    finally:
        featurized.release()


def fit_text_classifier(df: DataFrame, text: str, label: str, key: str,
                        algorithm: str = mdl.RANDOM_FOREST, seed: int = 42,
                        num_buckets: int = feat.NUM_BUCKETS, partitions: int | None = None,
                        **params) -> PipelineModel:
    """Fit the text model on all given labelled rows (no split)."""
    featurized = featurize_text(labelled_text(df, text, label, key), text, label, key,
                                num_buckets, partitions)
    try:
        return fit_model(featurized, algorithm, seed, **params)
    finally:
        featurized.release()


# ---------------------------------------------------------------- tabular

def featurize_tabular(train: DataFrame, features: Sequence[str], label: str, key: str,
                      partitions: int | None = None) -> Featurized:
    """Pack the feature columns of train rows, persist them, learn the label dictionary."""
    assembler = feat.feature_assembler(features, FEATURES)
    laid_out = mdl.stable_layout(train.select(key, label, *features), [key],
                                 [key, label, *features], partitions)
    packed = mdl.persist(assembler.transform(laid_out).select(label, FEATURES))
    labels, train_rows = feat.dictionary_labels(packed, label)
    indexer = feat.label_indexer(labels, label, LABEL_INDEX)
    return Featurized(stages=[indexer, assembler], labels=labels, train_rows=train_rows,
                      train_features=indexer.transform(packed).select(LABEL_INDEX, FEATURES),
                      persisted=packed)


def evaluate_tabular(train: DataFrame, test: DataFrame, features: Sequence[str], label: str,
                     key: str, algorithms: Sequence[str] = (mdl.DECISION_TREE,), seed: int = 42,
                     partitions: int | None = None,
                     params_by_algorithm: dict[str, dict] | None = None) -> list[Evaluation]:
    """Fit each model on one shared split of numeric rows and score the test side."""
    featurized = featurize_tabular(train, features, label, key, partitions)
    try:
        out = []
        for algorithm in algorithms:
            params = (params_by_algorithm or {}).get(algorithm, {})
            model = fit_model(featurized, algorithm, seed, **params)
            out.append(Evaluation(algorithm, model, featurized.labels, featurized.train_rows,
                                  label, model.transform(known_labels(test, label, featurized.labels))))
        return out
    finally:
        featurized.release()


def majority_baseline(train: DataFrame, test: DataFrame, label: str) -> DataFrame:
    """Weighted F1 of always predicting the most frequent training label.

    One row (majority_label, test_rows, f1); ties go to the smaller label.
    """
    labels, _ = feat.dictionary_labels(train, label)
    majority = F.lit(labels[0] if labels else None).cast("string")
    guessed = test.select(label, majority.alias("majority_label"))
    score = metrics.weighted_f1(guessed, label, "majority_label")
    return score.select(majority.alias("majority_label"), F.col("rows").alias("test_rows"), "f1")


# ---------------------------------------------------------------- job-level entry points

def classify_tabular(train: DataFrame, test: DataFrame, features: Sequence[str], label: str,
                     key: str, algorithm: str = mdl.DECISION_TREE, seed: int = 42,
                     **params) -> Evaluation:
    """Fit one model on numeric columns of train rows and score test rows."""
    return evaluate_tabular(train, test, features, label, key, (algorithm,), seed,
                            params_by_algorithm={algorithm: params})[0]


def classify_text(df: DataFrame, text: str, label: str, key: str,
                  algorithm: str = mdl.RANDOM_FOREST, seed: int = 42,
                  num_buckets: int = feat.NUM_BUCKETS, **params) -> Evaluation:
    """Drop null labels and texts, split by key, fit on TF-IDF of train rows, score test rows."""
    return evaluate_text(df, text, label, key, (algorithm,), seed,
                         num_buckets=num_buckets, **params)[0]


def compare_models(df: DataFrame, features: Sequence[str], label: str, key: str,
                   seed: int = 42) -> DataFrame:
    """Tree and forest on one shared keyed split of valid numeric rows: (algorithm, ..., f1)."""
    from triage.operators.cleaning import valid_numeric_rows

    train, test = train_test_split(valid_numeric_rows(df, label, features), 0.7, seed, key)
    return compare_tabular(train, test, features, label, key, seed=seed)


def evaluate_text_classifier(df: DataFrame, text: str, label: str, key: str,
                             algorithm: str = mdl.RANDOM_FOREST, seed: int = 42) -> DataFrame:
    """The text job end to end: one row (algorithm, train_rows, test_rows, f1)."""
    return classify_text(df, text, label, key, algorithm, seed).summary()


# ---------------------------------------------------------------- comparing models in one pass

def _renamed(stage, suffix: str):
    """A copy of a fitted classifier whose output columns carry ``suffix``."""
    out = stage.copy()
    out.setPredictionCol(f"prediction{suffix}")
    out.setProbabilityCol(f"probability{suffix}")
    out.setRawPredictionCol(f"rawPrediction{suffix}")
    return out


def compare_on_test(featurized: Featurized, models: dict[str, PipelineModel], test: DataFrame,
                    label: str) -> DataFrame:
    """(algorithm, train_rows, test_rows, f1) for several fitted models, scoring test rows once.

    The test rows are featurized once and passed through every classifier in
    the same projection; one grouped aggregation then yields each model's
    confusion matrix and weighted F1.  The test side is read a single time
    however many models are compared.
    """
    scored = known_labels(test, label, featurized.labels)
    for stage in featurized.stages:
        scored = stage.transform(scored)
    pairs = []
    for i, (algorithm, model) in enumerate(models.items()):
        suffix = f"_m{i}"
        scored = _renamed(model.stages[-2], suffix).transform(scored)
        scored = feat.label_decoder(featurized.labels, f"prediction{suffix}", f"decoded{suffix}") \
            .transform(scored)
        pairs.append(F.struct(F.lit(algorithm).alias("algorithm"),
                              F.col(f"decoded{suffix}").alias("predicted")))
    long = scored.select(F.col(label).alias("actual"), F.explode(F.array(*pairs)).alias("p"))
    matrix = (long.groupBy("p.algorithm", "actual", F.col("p.predicted").alias("predicted"))
              .count())
    scores = metrics.weighted_f1_from_matrix(matrix, ["algorithm"])
    return scores.select("algorithm", F.lit(featurized.train_rows).cast("bigint").alias("train_rows"),
                         F.col("rows").alias("test_rows"), "f1")


def fit_models(featurized: Featurized, algorithms, seed: int = 42) -> dict[str, PipelineModel]:
    """Fit several models on the same features at once.

    ``algorithms`` names them, or maps a name of each model to its algorithm and parameters.
    Each fit is a series of Spark jobs with driver-side work between them
    (choosing splits from the collected histograms); submitting the fits
    from separate threads lets one model's jobs use the executors while the
    other is between jobs.  Results do not depend on the interleaving.
    Each fit stores a dense copy of the training rows, so with many rows, which
    keep the executors busy anyway, one model follows the other.
    """
    from concurrent.futures import ThreadPoolExecutor

    settings = algorithms if isinstance(algorithms, dict) else {a: (a, {}) for a in algorithms}
    few = mdl.fit_partitions(featurized.train_rows) == mdl.FIT_PARTITIONS
    with ThreadPoolExecutor(max_workers=len(settings) if few else 1) as pool:
        futures = {name: pool.submit(fit_model, featurized, algorithm, seed, **params)
                   for name, (algorithm, params) in settings.items()}
        return {name: f.result() for name, f in futures.items()}


def compare_text(df: DataFrame, text: str, label: str, key: str,
                 algorithms=(mdl.DECISION_TREE, mdl.RANDOM_FOREST), seed: int = 42,
                 num_buckets: int = feat.NUM_BUCKETS, partitions: int | None = None) -> DataFrame:
    """Fit each model on the same featurized training rows; score the test rows once."""
    rows = labelled_text(df, text, label, key)
    train, test = train_test_split(rows, 0.7, seed, key)
    featurized = featurize_text(train, text, label, key, num_buckets, partitions)
    try:
        models = fit_models(featurized, algorithms, seed)
    finally:
        featurized.release()
    return compare_on_test(featurized, models, test, label)


def compare_tabular(train: DataFrame, test: DataFrame, features: Sequence[str], label: str,
                    key: str, algorithms=(mdl.DECISION_TREE, mdl.RANDOM_FOREST), seed: int = 42,
                    partitions: int | None = None) -> DataFrame:
    """Fit each model on the same packed training rows; score the test rows once."""
    featurized = featurize_tabular(train, features, label, key, partitions)
    try:
        models = fit_models(featurized, algorithms, seed)
    finally:
        featurized.release()
    return compare_on_test(featurized, models, test, label)
