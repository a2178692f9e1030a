import math

import pytest
from pyspark.sql import functions as F

from triage.functions.vectors import to_array
from triage.operators import features as feat


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, used as an independent reference."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    signed = h - (1 << 32) if h & 0x80000000 else h
    return signed


def bucket(term: str, n: int = 1000) -> int:
    return murmur3_x86_32(term.encode("utf-8")) % n


# Made-up message texts for the test.
TOKEN_CASES = [
    ("Win  CASH now!", ["win", "", "cash", "now!"], ["win", "", "cash", "now!"]),
    (" a b ", ["", "a", "b"], ["", "b"]),
    ("a\r\nb", ["a", "", "b"], ["", "b"]),
    ("The the, THE", ["the", "the,", "the"], ["the,"]),
    ("a\xa0b", ["a\xa0b"], ["a\xa0b"]),
    ("", [""], [""]),
    (" ", [], []),
]


def test_tokens_and_stop_words(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "t string")
    toks = feat.tokens(df, "t", "toks")
    kept = feat.terms(toks, "t", "kept")
    got = {r.t: (r.toks, r.kept) for r in kept.collect()}
    for text, tokens, without in TOKEN_CASES:
        assert got[text] == (tokens, without)


def test_null_text_is_an_error(spark):
    df = spark.createDataFrame([(None,)], "t string")
    with pytest.raises(Exception):
        feat.tokens(df, "t").collect()


def test_bucket_numbers_match_murmur3(spark):
    words = ["free", "cash", "win", "hello", "été", ""]
    assert [bucket(w) for w in words] == [73, 863, 398, 889, 461, 372]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: r.bucket for r in feat.bucket_of_terms(df, "w").collect()}
    assert [got[w] for w in words] == [73, 863, 398, 889, 461, 372]


def test_term_buckets_sum_to_token_count(spark):
    df = spark.createDataFrame([(1, "win cash cash the"), (2, ""), (3, " ")], "id long, t string")
    rows = {r.id: r.entries for r in feat.term_buckets(df, "t").collect()}
    assert sorted((e.bucket, e.value) for e in rows[1]) == sorted([(398, 1.0), (863, 2.0)])
    assert [(e.bucket, e.value) for e in rows[2]] == [(372, 1.0)]
    assert rows[3] == []


def test_idf_weights_and_tf_idf(spark):
    df = spark.createDataFrame([(["free", "cash", "cash"],), (["free", "win"],), (["free"],)], "terms array<string>")
    hashed = feat.term_hasher("terms", "tf").transform(df)
    model = feat.fit_idf(hashed, "tf", "w")
    table = {r.bucket: (r.doc_freq, r.idf) for r in feat.idf_table(model).collect()}
    assert table[73] == (3, 0.0)
    assert table[863][0] == 1 and math.isclose(table[863][1], math.log(4 / 2))
    assert table[0] == (0, pytest.approx(math.log(4)))
    rows = [sorted((e.bucket, round(e.weight, 4)) for e in r.e)
            for r in model.transform(hashed).select(F.filter(
                F.transform(to_array(F.col("tf")), lambda c, i: F.struct(i.alias("bucket"), c.alias("c"),
                                                                         F.element_at(to_array(F.col("w")), i + 1).alias("weight"))),
                lambda s: s.c != 0).alias("e")).collect()]
    assert rows == [[(73, 0.0), (863, 1.3863)], [(73, 0.0), (398, 0.6931)], [(73, 0.0)]]


def test_label_dictionary_order_and_errors(spark):
    train = spark.createDataFrame([(x,) for x in "bbaaccc"], "l string")
    d = feat.label_dictionary(train, "l").orderBy("label_index").collect()
    assert [(r.label, r.label_index, r["count"]) for r in d] == [("c", 0, 3), ("a", 1, 2), ("b", 2, 2)]
    labels, n = feat.dictionary_labels(train, "l")
    assert labels == ["c", "a", "b"] and n == 7
    indexer = feat.label_indexer(labels, "l", "i")
    with pytest.raises(Exception):
        indexer.transform(spark.createDataFrame([("z",)], "l string")).collect()
    with pytest.raises(Exception):
        indexer.transform(spark.createDataFrame([(None,)], "l string")).collect()
    decoded = feat.label_decoder(labels, "i", "back").transform(indexer.transform(train))
    assert all(r.l == r.back for r in decoded.collect())


def test_decoding_unknown_index_is_an_error(spark):
    df = spark.createDataFrame([(1.0,)], "p double")
    with pytest.raises(Exception):
        feat.label_decoder(["a"], "p", "x").transform(df).collect()


def test_assembler_values_and_errors(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0, 0.8)], "a double, b double, c double, d double, e double")
    vec = feat.feature_assembler(["a", "b", "c", "d", "e"]).transform(df).first().features
    assert list(vec.toArray()) == [0.0, 0.0, 0.0, 0.0, 0.8]
    for bad in (None, float("nan")):
        df2 = spark.createDataFrame([(bad, 1.0)], "a double, b double")
        with pytest.raises(Exception):
            feat.feature_assembler(["a", "b"]).transform(df2).collect()
