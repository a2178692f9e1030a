"""Near duplicates, repeated passages and test overlap against brute force on small made-up texts."""

import random

import numpy as np
import pytest

from triage.llm.components import connected_components
from triage.llm.contamination import contaminated_documents, greedy_tiles
from triage.llm.linking import linked_components
from triage.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

DOCS = "doc_id long, text string"


def _text(words, n, vocabulary=400):
    return " ".join(f"w{words.randint(0, vocabulary)}" for _ in range(n))


def _edited(words, text, edits):
    parts = text.split(" ")
    for _ in range(edits):
        parts[words.randrange(len(parts))] = f"e{words.randint(0, 9)}"
    return " ".join(parts)


def _expected(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and label[a] < label[b]:
                    label[b], changed = label[a], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    words = random.Random(4)
    base = [_text(words, 60) for _ in range(12)]
    texts = [_edited(words, words.choice(base), words.randint(0, 3)) for _ in range(90)]
    texts += [None, "", " \n\t", "one", "ONE", "one two three", "x\xa0y z", "same " * 500, "same " * 400]
    rows = list(enumerate(texts, start=1))
    words.shuffle(rows)
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS), shingle_words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _expected(rows, 4, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


@pytest.mark.parametrize("seed", range(3))
def test_no_link_is_lost_among_variants_that_share_their_edits(spark, seed):
    """Sets of one family lose and gain items that others of it lose and gain too."""
    rand = random.Random(seed)
    sets = {}
    for i in range(1, 121):
        lost = rand.sample(range(12), rand.randint(0, 7))
        gained = [rand.choice([100 + rand.randrange(8), 1000 + 10 * i + k]) for k in range(rand.randint(0, 7))]
        sets[i] = set(range(40)) - set(lost) | set(gained)
    rows = [("common", i, len(items), rand.randint(1, 5)) for i, items in sets.items()]
    found = linked_components(spark.createDataFrame(rows, "key string, id long, size int, centrality int"),
                              spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()],
                                                    "id long, items array<long>"), 80).collect()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[b] = min(label[a], label[b])
    assert {i: i for i in sets} | {r["id"]: r["label"] for r in found} == label


def test_near_duplicates_keep_columns_and_take_empty_tables(spark):
    rows = [(1, "a b c d e f", "x", 5), (2, "a b c d e f", "y", 6), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, size int")
    assert [tuple(r) for r in drop_near_duplicates(docs).orderBy("doc_id").collect()] == [rows[0], rows[2]]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r["id"]: r["label"] for r in got} == {**{i: 10 for i in range(11, 61)}, **{100 + i: 100 for i in range(1, 40)}} | {
        r["id"]: r["label"] for r in got if r["id"] == r["label"]}


def _tiles(item, text, least):
    free, tiles = ([True] * len(item), [w != 0 for w in text]), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (i + n < len(item) and j + n < len(text) and free[0][i + n] and free[1][j + n]
                       and item[i + n] == text[j + n]):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return tiles
        free[0][i:i + n], free[1][j:j + n] = [False] * n, [False] * n
        tiles.append(n)


@pytest.mark.parametrize("seed", range(40))
def test_tiles_match_brute_force(seed):
    draw = random.Random(seed)
    item = [draw.randint(1, 3) for _ in range(draw.randint(2, 20))]
    text = [draw.randint(0, 3) for _ in range(draw.randint(1, 25))]
    assert greedy_tiles(np.array(item), np.array(text), 2) == _tiles(item, text, 2)


def test_reordered_test_items_are_found_and_others_left_alone(spark):
    words = random.Random(6)
    item = _text(words, 30).split()
    swapped = " ".join(item[15:] + ["and"] + item[:15])
    docs = spark.createDataFrame([(1, _text(words, 50) + " " + " ".join(item).upper()), (2, swapped), (3, _text(words, 200)),
                                  (4, " ".join(item[:12])), (5, None), (6, "")], DOCS)
    tests = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "too short")], "item_id long, text string")
    got = {r["doc_id"]: r for r in contaminated_documents(docs, tests).collect()}
    assert set(got) == {1, 2} and got[1]["coverage"] == 1.0 and got[2]["n_tiles"] == 2
    assert contaminated_documents(docs, tests.limit(0)).count() == 0
