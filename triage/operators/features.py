"""Feature projections: label dictionaries, tokens, hashed term counts, IDF.

The transformers are Spark ML's (JVM-side, applied row by row inside the
scan's stage, no shuffle).  Only what is learned — the label dictionary and
the IDF weights — needs a pass over the training rows, and both are bounded
by the number of classes or buckets, never by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import (HashingTF, IDF, IDFModel, IndexToString, StopWordsRemover,
                                StringIndexerModel, Tokenizer, VectorAssembler)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triage.functions.vectors import first_index, nonzero_entries, weighted_entries, with_stored

NUM_BUCKETS = 1000


# ---------------------------------------------------------------- labels

def label_dictionary(train: DataFrame, label: str) -> DataFrame:
    """Distinct training labels ordered by row count, then by code point.

    Returns (label, label_index, count); index 0 is the most frequent label.
    The ordering window runs over the per-label counts only, so its input is
    bounded by the number of classes.
    """
    counts = train.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).count()
    order = Window.orderBy(F.col("count").desc(), F.col("label").asc())
    return counts.select("label", (F.row_number().over(order) - 1).cast("int").alias("label_index"),
                         "count")


def dictionary_labels(train: DataFrame, label: str) -> tuple[list[str], int]:
    """The ordered label list and the number of training rows.

    Brings only the per-label counts to the driver (one row per class), which
    is what fitting a ``StringIndexer`` does as well.
    """
    rows = label_dictionary(train, label).collect()
    rows.sort(key=lambda r: r["label_index"])
    return [r["label"] for r in rows], sum(r["count"] for r in rows)


def label_indexer(labels: Sequence[str], label: str, output: str = "label_index",
                  handle_invalid: str = "error") -> StringIndexerModel:
    """Indexer for a learned dictionary.  Unseen or null labels raise by default."""
    return StringIndexerModel.from_labels(list(labels), inputCol=label, outputCol=output,
                                          handleInvalid=handle_invalid)


def label_decoder(labels: Sequence[str], prediction: str = "prediction",
                  output: str = "predicted_label") -> IndexToString:
    """Maps predicted indices back to label strings; an unknown index raises."""
    return IndexToString(inputCol=prediction, outputCol=output, labels=list(labels))


# ---------------------------------------------------------------- text

def tokenizer(text: str, output: str = "tokens") -> Tokenizer:
    """Lower-cases and splits at each ASCII white-space character.

    Leading and inner empty tokens stay, trailing ones go; punctuation stays
    attached; a null text raises.
    """
    return Tokenizer(inputCol=text, outputCol=output)


def stop_word_remover(tokens: str, output: str = "terms") -> StopWordsRemover:
    """Drops Spark's default English stop words, case-insensitively, keeping order and repeats."""
    return StopWordsRemover(inputCol=tokens, outputCol=output)


def term_hasher(terms: str, output: str = "term_counts",
                num_buckets: int = NUM_BUCKETS) -> HashingTF:
    """Counts terms into buckets by signed MurmurHash3 (seed 42) of their UTF-8 bytes."""
    return HashingTF(numFeatures=num_buckets, inputCol=terms, outputCol=output)


def text_stages(text: str, num_buckets: int = NUM_BUCKETS, prefix: str = "_"):
    """Tokenizer, stop-word remover and hasher chained on one text column."""
    tok = tokenizer(text, f"{prefix}tokens")
    rem = stop_word_remover(tok.getOutputCol(), f"{prefix}terms")
    hsh = term_hasher(rem.getOutputCol(), f"{prefix}term_counts", num_buckets)
    return [tok, rem, hsh]


def tokens(df: DataFrame, text: str, output: str = "tokens") -> DataFrame:
    return tokenizer(text, output).transform(df)


def terms(df: DataFrame, text: str, output: str = "tokens") -> DataFrame:
    """Tokens without stop words, in ``output``."""
    tmp = "_all_tokens"
    return stop_word_remover(tmp, output).transform(tokenizer(text, tmp).transform(df)).drop(tmp)


def term_buckets(df: DataFrame, text: str, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Adds ``entries``: the (bucket, value) pairs of a row's non-empty buckets.

    Explode the entries with an outer generator (``inline_outer``) and drop
    the null row afterwards: an inner generator makes the optimizer infer a
    "has entries" filter and push it below earlier shuffles, where it would
    run the whole featurizer an extra time.
    """
    stages = text_stages(text, num_buckets)
    out = df
    for stage in stages:
        out = stage.transform(out)
    out = with_stored(out, stages[-1].getOutputCol(), "_stored")
    return (out.withColumn("entries", nonzero_entries(F.col("_stored")))
            .drop("_stored", *[s.getOutputCol() for s in stages]))


def bucket_of_terms(df: DataFrame, term: str, output: str = "bucket",
                    num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Adds the hash bucket of a single term column.

    Uses the same hasher as the featurizer on a one-term list, so bucket
    numbers agree with the feature vectors by construction.
    """
    hsh = HashingTF(numFeatures=num_buckets, inputCol="_one_term", outputCol="_one_count")
    with_vec = with_stored(hsh.transform(df.withColumn("_one_term", F.array(F.col(term)))),
                           "_one_count", "_one_stored")
    return (with_vec.withColumn(output, first_index(F.col("_one_stored")).cast("int"))
            .drop("_one_term", "_one_count", "_one_stored"))


def fit_idf(term_counts: DataFrame, input_col: str, output: str = "features") -> IDFModel:
    """Learns ln((m + 1) / (df + 1)) per bucket; no minimum document frequency."""
    return IDF(inputCol=input_col, outputCol=output).fit(term_counts)


def idf_table(model: IDFModel) -> DataFrame:
    """(bucket, doc_freq, idf) for every bucket of a fitted IDF model.

    The model holds one number per bucket, so the table size is fixed by the
    bucket count.
    """
    spark = _session()
    weights = model.idf.toArray().tolist()
    freqs = list(model.docFreq)
    rows = [(i, int(freqs[i]), float(weights[i])) for i in range(len(weights))]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")


def tf_idf_entries(df: DataFrame, counts: str, weights: str) -> DataFrame:
    """Adds ``_e`` (bucket, count, weight), one row per non-zero count of each row.

    weight = count * idf, so a bucket whose idf is 0 keeps its row.
    """
    stored = with_stored(with_stored(df, counts, "_c_stored"), weights, "_w_stored")
    entries = weighted_entries(F.col("_c_stored"), F.col("_w_stored"))
    return (stored.select("*", F.explode_outer(entries).alias("_e"))
            .where(F.col("_e").isNotNull()).drop("_c_stored", "_w_stored"))


# ---------------------------------------------------------------- numeric

def feature_assembler(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    """Packs numeric columns, in order, into one vector; null or NaN raises."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def _session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


# ---------------------------------------------------------------- one operator per step

def index_labels(train: DataFrame, df: DataFrame, label: str, output: str = "label_index",
                 handle_invalid: str = "error") -> tuple[list[str], DataFrame]:
    """Learn the label dictionary on ``train`` and index ``df``'s labels with it."""
    labels, _ = dictionary_labels(train, label)
    return labels, label_indexer(labels, label, output, handle_invalid).transform(df)


def decode_labels(df: DataFrame, labels: Sequence[str], prediction: str = "prediction",
                  output: str = "predicted_label") -> DataFrame:
    """Replace predicted indices by their label strings (an unknown index raises)."""
    return label_decoder(labels, prediction, output).transform(df)


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    return feature_assembler(columns, output).transform(df)


def tokenize(df: DataFrame, text: str, output: str = "tokens") -> DataFrame:
    return tokens(df, text, output)


def remove_stop_words(df: DataFrame, tokens_col: str, output: str = "terms") -> DataFrame:
    return stop_word_remover(tokens_col, output).transform(df)


def hashed_term_frequency(df: DataFrame, terms_col: str, output: str = "term_counts",
                          num_buckets: int = NUM_BUCKETS) -> DataFrame:
    return term_hasher(terms_col, output, num_buckets).transform(df)


def tf_idf(train: DataFrame, df: DataFrame, counts: str, output: str = "features"):
    """Learn IDF weights on ``train``'s counts and weight ``df``'s counts; returns (model, rows)."""
    model = fit_idf(train, counts, output)
    return model, model.transform(df)
