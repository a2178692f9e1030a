"""Property tests: operators against plain-Python versions on generated rows."""

import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from triage.functions.split import split_bucket
from triage.functions.text import is_blank
from triage.operators import features as feat
from triage.operators import metrics

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
# Letters, accents, punctuation and every kind of white space the tokenizer sees.
TEXT = st.lists(st.sampled_from(list("aBcZé!, \t\n\r\x0b\x0c\xa0'") + ["The", "and", "ÉTÉ"]),
                max_size=30).map("".join)


def python_tokens(text: str) -> list[str]:
    parts = re.split(r"[ \t\n\x0b\x0c\r]", text.lower())
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_tokens_match_python_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.tokens for r in feat.tokenize(df, "t").collect()}
    assert got == {i: python_tokens(t) for i, t in enumerate(texts)}


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_blank_matches_java_trim_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.b for r in df.select("i", is_blank(F.col("t")).alias("b")).collect()}
    assert got == {i: all(ord(c) <= 0x20 for c in t) for i, t in enumerate(texts)}


@SETTINGS
@given(st.lists(st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1), min_size=1, max_size=30))
def test_split_bucket_matches_hashlib(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [r.b for r in df.select(split_bucket(F.col("k")).alias("b")).collect()]
    assert got == [int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 100 for k in keys]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["spam", "ham", "Ham", " ham"]),
                          st.sampled_from(["spam", "ham", "HAM"])), max_size=40))
def test_weighted_f1_matches_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, p string")
    got = metrics.weighted_f1(df, "a", "p").first()
    n = len(pairs)
    total = 0.0
    for c in {a for a, _ in pairs}:
        support = sum(1 for a, _ in pairs if a == c)
        predicted = sum(1 for _, p in pairs if p == c)
        tp = sum(1 for a, p in pairs if a == p == c)
        total += support / n * 2 * tp / (support + predicted)
    assert got.rows == n
    assert abs(got.f1 - (total if n else 0.0)) < 1e-12


WORDS = st.sampled_from(["the", "The", "THE", "a", "win", "cash", "free", "it's", "don't", "été",
                         "naïve", "€5", "", "call!", "would", "ought", "x" * 9])


@SETTINGS
@given(st.lists(st.lists(WORDS, max_size=12), min_size=1, max_size=15))
def test_stop_words_match_python_filter(spark, token_lists):
    from pyspark.ml.feature import StopWordsRemover
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(token_lists)], "i int, toks array<string>")
    got = {r.i: r.kept for r in feat.remove_stop_words(df, "toks", "kept").collect()}
    assert got == {i: [t for t in toks if t.lower() not in stop] for i, toks in enumerate(token_lists)}


@SETTINGS
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=25))
def test_buckets_match_python_murmur3(spark, terms):
    from test_features import bucket
    df = spark.createDataFrame([(t,) for t in terms], "t string")
    got = [r.bucket for r in feat.bucket_of_terms(df, "t").collect()]
    assert got == [bucket(t) for t in terms]
