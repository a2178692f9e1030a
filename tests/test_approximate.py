"""Approximate queries stay within their error bounds of brute-force exact answers."""

import math
from collections import Counter

import pytest

from rows import data_dir
from triage.plans import messages, students


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def labelled_terms(spark, folder):
    """(label, token list) per labelled row, computed by the exact operators."""
    return [(r.v1, r.tokens) for r in messages._labelled_terms(spark, folder).select("v1", "tokens").collect()]


def rank_ok(values, v, p, slack):
    n = len(values)
    below_or_equal = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    # Any rank between the first and last position of v counts.
    return below - slack * n <= p * n <= below_or_equal + slack * n


def test_distinct_terms(spark, folder, labelled_terms):
    exact = {}
    for label, toks in labelled_terms:
        exact.setdefault(label, set()).update(toks)
    got = {r.v1: r.approx_distinct_terms for r in messages.approx_distinct_terms_per_class(spark, folder).collect()}
    assert set(got) == set(exact)
    for label, terms in exact.items():
        n = len(terms)
        if n < 100:
            assert got[label] == n
        else:
            assert abs(got[label] - n) <= 0.05 * n


def test_top_terms(spark, folder, labelled_terms):
    counts: dict[str, Counter] = {}
    for label, toks in labelled_terms:
        counts.setdefault(label, Counter()).update(t for t in toks if t != "")
    got: dict[str, dict[str, int]] = {}
    for r in messages.approx_top_terms_per_class(spark, folder).collect():
        got.setdefault(r.v1, {})[r.token] = r.est_count
    for label, c in counts.items():
        total = sum(c.values())
        top = c.most_common()
        twentieth = top[19][1] if len(top) >= 20 else 0
        rows = got.get(label, {})
        assert len(rows) <= 20
        for token, est in rows.items():
            assert abs(est - c[token]) <= 0.001 * total
        for token, n in top:
            if n > twentieth + 0.002 * total:
                assert token in rows


def test_length_quantiles(spark, folder):
    lengths: dict[str, list[int]] = {}
    for r in messages.labelled(spark, folder).collect():
        lengths.setdefault(r.v1, []).append(len(r.v2))
    got = messages.approx_message_length_quantiles(spark, folder).collect()
    assert len(got) == 3 * len(lengths)
    for r in got:
        values = lengths[r.v1]
        assert r.chars in values
        assert rank_ok(values, r.chars, r.probability, 0.01)


def test_feature_quantiles(spark, folder):
    table = spark.read.parquet(f"{folder}/students.parquet").collect()
    got = students.approx_student_feature_quantiles(spark, folder).collect()
    assert len(got) == 15
    for r in got:
        values = [x[r.column_name] for x in table
                  if x[r.column_name] is not None and not math.isnan(x[r.column_name])]
        assert r.value in values
        assert rank_ok(values, r.value, r.probability, 0.01)
