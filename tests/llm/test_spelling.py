"""Spelling variants against comparing every two words."""

import random

import pytest

from triage.llm.spelling_variants import PositionIndex, count_words, group_variants, members, roots


def one_error(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(seed, n, letters="abé", least=1, most=9):
    draw = random.Random(seed)
    return sorted({"".join(draw.choices(letters, k=draw.randint(least, most))) for _ in range(n)})


def test_index_finds_exactly_the_words_one_error_away():
    words = made_up_words(1, 600)
    index = PositionIndex(words)
    for word in words + made_up_words(2, 100):
        assert [words[i] for i in members(index.one_error_away(word))] == [w for w in words if one_error(word, w)]


def expected(counts, times):
    near = {w: [v for v in counts if one_error(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


@pytest.mark.parametrize("part_words", [None, 7])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, part_words):
    draw = random.Random(4)
    counts = {w: draw.choice([2, 3, 20, 25, 300, 4000, 50_000]) for w in made_up_words(5, 350, "ab", 1, 9)}
    if part_words:
        # Groups are dealt into parts, as those of very large vocabularies are.
        from triage.llm import spelling_variants
        whole = spelling_variants.near_word_counts
        monkeypatch.setattr(spelling_variants, "near_word_counts", lambda words: whole(words, part_words))
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 9, "x"), ("", 9, "x")], "word string, n int, best string")
    got = {r.word: tuple(r)[1:] for r in group_variants(table).collect()}
    assert got == expected(counts, 10)
    assert any(form and form != root for form, root, *_ in got.values())
    assert group_variants(table.limit(0)).count() == 0


def test_roots_follow_long_chains(spark):
    links = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(13)] + [("a", "b")], "word string, root string")
    assert {r.word: r.root for r in roots(links).collect()} == {**{f"w{i}": "w13" for i in range(13)}, "a": "b"}


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Receive, RECEIVE; Éclairs Éclairs éclairs", None, "", "3receive4 rec-eive İreceive abcdefg", "ÉCLAIRS ÉCLAIRS " + "z" * 100_000 + " short short"]
    got = {r.word: r.n for r in count_words(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == {"receive": 4, "Éclairs": 4}
