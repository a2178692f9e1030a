"""Language of documents from a conditional random field that labels every word.

Words are labelled in context, so a text that switches between languages gets the
language of most of it, and a score that tells how much of it that is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triage.llm import crf, hashing
from triage.llm.tables import free_name

LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"


def fit_languages(labelled: DataFrame, text_column: str = "text", label_column: str = "lang",
                  rows_per_language: int = 400, longest_text: int = 20_000, buckets: int = 1 << 16,
                  epochs: int = 3, run_words: int = 30, seed: int = 7) -> crf.Model | None:
    """Learn word features and transitions from labelled texts.

    The fit takes at most ``rows_per_language`` different texts of each label, chosen by a
    hash of the text, with 1 to ``longest_text`` characters, so that it fits on the driver.
    Of labels that have only longer texts it takes the first ``longest_text`` characters.
    Rows with a null or empty text or a null label are left out.  Without any other there is
    nothing to learn, and the result is None.
    """
    usable = (labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("string").alias("label"))
              .where(F.col("label").isNotNull() & (F.length("text") > 0))
              .withColumns({"long": F.length("text") > longest_text, "hash": F.xxhash64("text")}))
    order = Window.partitionBy("label").orderBy("long", "hash")
    chosen = (usable.select("label", "long", "hash").distinct().withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= rows_per_language)
              .withColumn("only_long", F.min("long").over(Window.partitionBy("label")))
              .where("long = only_long").select("label", "long", "hash"))
    rows = (usable.join(F.broadcast(chosen), ["label", "long", "hash"])
            .withColumn("text", F.substring("text", 1, longest_text))
            .groupBy("label", "hash").agg(F.min("text").alias("text")).select("label", "text").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["label"], r["text"]))
    names = sorted({r["label"] for r in rows})
    return crf.train(hashing.encode([r["text"] for r in rows]), [names.index(r["label"]) for r in rows],
                     names, buckets, epochs, run_words, seed)


def identify_languages(docs: DataFrame, model: crf.Model | None, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from whole texts.

    Every word gets a probability of each language by forward-backward; ``lang_pred``
    has the largest mean over the words with a letter (ties: the first label in
    order), and ``score`` is that mean.  Texts that are null or have no letter get
    ``und`` and 0.0, as all do without a model.  Columns of ``docs`` with these names are replaced.
    """
    found, language = _with_language(docs, model, text_column)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return found.select(*(F.col(f"`{c}`") for c in kept), f"{language}.lang_pred", f"{language}.score")


def _with_language(docs: DataFrame, model: crf.Model | None, text_column: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a column of predicted language and score, and the name of that column."""
    name, kind = free_name(docs, "language"), "struct<lang_pred:string,score:double>"
    if model is None:
        return docs.withColumn(name, F.struct(F.lit(UNDETERMINED), F.lit(0.0)).cast(kind)), name
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(kind)
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(list(_labels(shared.value, list(texts))), columns=["lang_pred", "score"])

    return docs.withColumn(name, label(F.col(text_column))), name


def _labels(model: crf.Model, texts: list[str | None]) -> Iterator[tuple[str, float]]:
    spelled = [t if isinstance(t, str) and LETTER.search(t) else None for t in texts]
    data = hashing.encode(spelled)
    for a, b in hashing.blocks(data):
        words = hashing.Words(data[a:b])
        n = len(words.hashes)
        if n:
            begins = np.zeros(n, dtype=bool)
            begins[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
            features = crf.word_features(words, len(model.emissions))
            chances, _ = crf.posteriors(model, crf.emissions(model, *features), begins)
            letters = np.concatenate([[0], np.cumsum(_LETTERLIKE[words.buffer])])
            weight = (letters[words.ends] > letters[words.starts]).astype(float)
            sums = np.concatenate([np.zeros((1, chances.shape[1])), np.cumsum(chances * weight[:, None], axis=0)])
            total = sums[words.bounds[1:]] - sums[words.bounds[:-1]]
        for i in range(b - a):
            if spelled[a + i] is None:
                yield UNDETERMINED, 0.0
            else:
                best = int(total[i].argmax())
                yield model.labels[best], float(min(1.0, total[i][best] / max(total[i].sum(), 1e-12)))


#: Bytes of ASCII letters and of all characters beyond ASCII.
_LETTERLIKE = np.array([chr(b).isalpha() or b >= 128 for b in range(128)] + [True] * 128, dtype=np.int64)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents that the fit never sees, by a checksum of their id.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return (identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def keep_identified(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """Documents whose language can be told, with their columns as they are.

    Languages are learned from the ``lang`` column of ``docs`` itself.  Texts without
    letters go, as do those of which no language has ``least_score`` of the words.
    An empty table, or one without labels, is returned as it is.
    """
    model = fit_languages(docs)
    if model is None:
        return docs
    found, language = _with_language(docs, model)
    return found.where((F.col(f"{language}.lang_pred") != UNDETERMINED) & (F.col(f"{language}.score") >= least_score)).drop(language)
