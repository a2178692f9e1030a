"""Short word combinations that mark a message as spam, as readable rules for a filter.

Rules are grown from single words to pairs and triples.  A combination can match enough spam
only if each part of it does, and a rule whose part is a rule already says nothing new; so
each step looks only at combinations of parts that match enough spam but aren't rules.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.functions.split import TRAIN, split_side
from triage.operators import features as feat
from triage.plans.messages import KEY, SEED, TEXT, messages
from triage.plans.spam_trials import CLASS, SPAM, with_class

COUNTS = ["train_rows", "train_spam", "test_rows", "test_spam"]
RULES = "words string, train_rows bigint, train_spam bigint, test_rows bigint, test_spam bigint, test_precision double"


def spam_word_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of up to three words that match 2 % of the training spam and hardly any ham, checked on test messages."""
    rows = with_class(messages(spark, data_dir))
    return word_rules(rows, TEXT, F.col(CLASS) == SPAM, split_side(F.col(KEY), SEED) == TRAIN)


def word_rules(rows: DataFrame, text: str, is_spam: Column, is_train: Column,
               spam_percent: int = 2, precision_percent: int = 90) -> DataFrame:
    """Smallest sets of one to three words that match ``spam_percent`` of training spam with the given precision.

    Messages with the same words are counted together first, so templates cost one row each.
    What reaches the driver are the combinations that match enough spam: at ``spam_percent`` = 2 no more
    than 50 times as many as an average spam message contains.  Without training spam there are no rules.
    """
    flags = {"train_rows": is_train, "train_spam": is_train & is_spam, "test_rows": ~is_train, "test_spam": ~is_train & is_spam}
    words = F.array_sort(F.array_distinct(F.filter("tokens", lambda w: w != "")))
    spelled = feat.terms(rows.select(F.col(text).alias("_text"), *[c.cast("int").alias(n) for n, c in flags.items()]), "_text")
    sums = [F.sum(c).alias(c) for c in COUNTS]
    baskets = spelled.select(words.alias("words"), *COUNTS).groupBy("words").agg(*sums).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spam = baskets.agg(F.sum("train_spam")).first()[0] or 0
        found, open_parts = [], None
        for combine in (_words, _pairs, _triples) if spam else ():
            matched = (baskets.select(F.explode(combine(open_parts)).alias("rule"), *COUNTS).groupBy("rule").agg(*sums)
                       .where(F.col("train_spam") * 100 >= spam_percent * spam).collect())
            good = [r for r in matched if r["train_spam"] * 100 >= precision_percent * r["train_rows"]]
            found += good
            open_parts = sorted({r["rule"] for r in matched} - {r["rule"] for r in good})
    finally:
        baskets.unpersist()
    return rows.sparkSession.createDataFrame(
        [(*r, r["test_spam"] / r["test_rows"] if r["test_rows"] else None) for r in found], RULES)


def _words(_: None) -> Column:
    return F.col("words")


def _pairs(singles: list[str]) -> Column:
    """Pairs of the open words of a message, each as its words in order with a space between."""
    kept = F.filter("words", lambda w: w.isin(singles))
    return F.flatten(F.transform(kept, lambda a: F.transform(F.filter(kept, lambda b: b > a), lambda b: F.concat_ws(" ", a, b))))


def _triples(pairs: list[str]) -> Column:
    """Open pairs of a message with a third, later word that forms an open pair with both."""
    kept = F.filter("words", lambda w: w.isin(sorted({w for p in pairs for w in p.split(" ")})))

    def after(a: Column) -> Column:
        return F.filter(kept, lambda b: (b > a) & F.concat_ws(" ", a, b).isin(pairs))

    return F.flatten(F.flatten(F.transform(kept, lambda a: F.transform(after(a), lambda b: F.transform(
        F.filter(after(a), lambda c: (c > b) & F.concat_ws(" ", b, c).isin(pairs)), lambda c: F.concat_ws(" ", a, b, c))))))
