"""Word rules against every combination of words, counted one by one."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from rows import data_dir
from triage.plans import word_rules as wr


def every_rule(rows):
    """All rules of made-up rows (text, is_spam, is_train), smallest first."""
    sets = [(set(t.lower().split()), s, tr) for t, s, tr in rows]
    spam = sum(s and tr for _, s, tr in sets)
    rules = {}
    for size in (1, 2, 3):
        for words in combinations(sorted(set().union(*(w for w, _, _ in sets))), size):
            if any(set(r) < set(words) for r in rules):
                continue
            hits = [(s, tr) for w, s, tr in sets if set(words) <= w]
            train, test = [s for s, tr in hits if tr], [s for s, tr in hits if not tr]
            if sum(train) * 100 >= 2 * spam and sum(train) and sum(train) * 100 >= 90 * len(train):
                rules[words] = (len(train), sum(train), len(test), sum(test), sum(test) / len(test) if test else None)
    return {" ".join(w): counts for w, counts in rules.items()}


def test_rules_equal_counting_every_combination(spark):
    draw = random.Random(3)
    words = [f"W{i}" for i in range(12)]
    rows = []
    for _ in range(400):
        chosen = draw.choices(words, k=draw.randint(0, 6))
        is_spam = {"W1", "W2"} <= set(chosen) or {"W3", "W4", "W5"} <= set(chosen) or draw.random() < 0.1
        rows.append(("  ".join(chosen), is_spam, draw.random() < 0.7))
    table = spark.createDataFrame(rows, "t string, s boolean, tr boolean")
    got = {r[0]: tuple(r[1:]) for r in wr.word_rules(table, "t", F.col("s"), F.col("tr")).collect()}
    want = every_rule(rows)
    assert got == want and {r.count(" ") for r in want} == {1, 2}


def test_no_rules_without_training_spam(spark):
    table = spark.createDataFrame([("win now", True, False), ("hello", False, True), (" ", False, True)], "t string, s boolean, tr boolean")
    for rows in (table, table.limit(0)):
        assert wr.word_rules(rows, "t", F.col("s"), F.col("tr")).collect() == []


def test_rules_of_the_corpus_hold_in_training(spark):
    rules = wr.spam_word_rules(spark, data_dir("sf0.001")).collect()
    assert rules and len({r.words for r in rules}) == len(rules)
    assert all(r.train_spam >= 0.9 * r.train_rows and r.test_spam <= r.test_rows for r in rules)
