"""Spelling variants: rare words that differ by one letter from a far more frequent one.

One inserted, deleted or replaced letter leaves a word's first or second half as it is.  So words
meet in groups that share a half, and every group is searched through a bit-sliced index: for each
position and letter, a bitset of the words that have it there.  A query word is compared with the
whole group at once, letter by letter, in a few bitset operations.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triage.llm.tables import cut

#: Words of a group that one task compares with as many others; larger groups are dealt out in parts.
PART_WORDS = 4_096
#: A variant's form is at least so many times as frequent.
TIMES_AS_FREQUENT = 10
FOUND = T.ArrayType(T.StructType([T.StructField(name, T.IntegerType()) for name in ("word", "near", "best")]))


class PositionIndex:
    """Bitsets of the words that have a letter at a position, and of the words of a length."""

    def __init__(self, words: list[str]):
        slots, lengths = defaultdict(list), defaultdict(list)
        for number, word in enumerate(words):
            lengths[len(word)].append(number)
            for at, letter in enumerate(word):
                slots[at, letter].append(number)
        self.slots = {slot: _bitset(numbers) for slot, numbers in slots.items()}
        self.lengths = {length: _bitset(numbers) for length, numbers in lengths.items()}

    def one_error_away(self, word: str) -> int:
        """Bitset of the words that differ from ``word`` by exactly one letter.

        ``same`` holds the words that have agreed so far.  ``replaced``, ``longer`` and ``shorter`` hold
        those with one error behind them, which go on at the same position, one further or one
        back.  A word that agrees to the end of a longer or shorter one differs by its last letter.
        """
        slots, lengths, size = self.slots, self.lengths, len(word)
        same = lengths.get(size, 0) | lengths.get(size + 1, 0) | lengths.get(size - 1, 0)
        replaced = longer = shorter = 0
        for at, letter in enumerate(word):
            here = slots.get((at, letter), 0)
            longer = (longer | same) & slots.get((at + 1, letter), 0)
            shorter = shorter & slots.get((at - 1, letter), 0) | same
            replaced = replaced & here | same & ~here
            same &= here
        return replaced & lengths.get(size, 0) | (longer | same) & lengths.get(size + 1, 0) | shorter & lengths.get(size - 1, 0)


def _bitset(numbers: list[int]) -> int:
    bits = bytearray(max(numbers) // 8 + 1)
    for number in numbers:
        bits[number >> 3] |= 1 << (number & 7)
    return int.from_bytes(bits, "little")


def members(bits: int) -> list[int]:
    """Numbers of the set bits."""
    found = []
    while bits:
        lowest = bits & -bits
        found.append(lowest.bit_length() - 1)
        bits ^= lowest
    return found


@F.pandas_udf(FOUND)
def near_words(asked: pd.Series, indexed: pd.Series, counts: pd.Series, shorter: pd.Series, second: pd.Series) -> pd.Series:
    """For each asked word with near words among the indexed ones: their number and the most frequent one's place.

    Each pair counts in one group only: that of its ``shorter`` length, and of the first half if
    the words share the ``second`` as well.
    """
    results = []
    for words, others, n, length, by_second in zip(asked, indexed, counts, shorter, second):
        others, found = list(others), []
        index = PositionIndex(others)
        for number, word in enumerate(words):
            near = index.one_error_away(word)
            near = members(near if len(word) == length else near & index.lengths.get(length, 0))
            if by_second and near:
                near = [i for i in near if _first_half(word, others[i]) != _first_half(others[i], word)]
            if near:
                found.append({"word": number, "near": len(near), "best": min(near, key=lambda i: (-n[i], others[i]))})
        results.append(found)
    return pd.Series(results)


def _first_half(word: str, other: str) -> str:
    """What ``word`` shares with ``other`` if they met by their first halves."""
    return word[:min(len(word), len(other)) // 2]


def halves() -> Column:
    """Groups that a word joins: for its own length and one less, as the shorter length of a pair, its first and second half."""
    def group(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        return [F.struct(shorter.alias("shorter"), F.lit(False).alias("second"), F.substr("word", F.lit(1), half).alias("half")),
                F.struct(shorter.alias("shorter"), F.lit(True).alias("second"), F.substr("word", F.length("word") - (shorter - half) + 1).alias("half"))]

    size = F.length("word")
    return F.array(*group(size), *group(size - 1))


def near_word_counts(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Near words of each word that has any: rows of word, near (to add up) and best, a struct (-n, word) whose least counts.

    ``words`` has distinct, non-null words and their counts n.  A group with more than ``part_words``
    words is dealt into parts, and each part is compared with each, so no task has more to hold.
    """
    group = ["at.shorter", "at.second", "at.half"]
    slots = words.select("word", "n", F.explode(halves()).alias("at")).select("word", "n", *group)
    keys = ["shorter", "second", "half"]
    sizes = slots.groupBy(keys).agg(F.ceil(F.count(F.lit(1)) / part_words).cast("int").alias("parts")).where("parts > 1")
    parted = slots.join(sizes, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    asks = F.transform(every, lambda other: F.struct(F.col("own").alias("asked"), other.alias("indexed"), F.lit(True).alias("asks")))
    serves = F.transform(every, lambda other: F.struct(other.alias("asked"), F.col("own").alias("indexed"), F.lit(False).alias("asks")))
    dealt = (parted.withColumn("own", own)
             .withColumn("to", F.explode(F.when(F.col("parts") == 1, F.array(F.struct(F.lit(0).alias("asked"), F.lit(0).alias("indexed"), F.lit(None).cast("boolean").alias("asks"))))
                                         .otherwise(F.concat(asks, serves)))))
    entry = F.struct("word", "n")
    met = (dealt.groupBy(*keys, "to.asked", "to.indexed")
           .agg(F.collect_list(F.when(F.coalesce("to.asks", F.lit(True)), F.col("word"))).alias("words"),
                F.collect_list(F.when(~F.coalesce("to.asks", F.lit(False)), entry)).alias("others"))
           .where((F.size("words") > 0) & (F.size("others") > 0) & (F.size("words") + F.size("others") > 2)))
    found = met.select("words", "others", F.explode(near_words(
        F.col("words"), F.col("others.word"), F.col("others.n"), F.col("shorter"), F.col("second"))).alias("found"))
    best = F.get("others", F.col("found.best"))
    return found.select(F.get("words", F.col("found.word")).alias("word"), F.col("found.near").alias("near"),
                        F.struct((-best["n"]).alias("less"), best["word"].alias("word")).alias("best"))


def group_variants(words: DataFrame, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Each word with the form that it is probably a misspelling of, and the root at the end of a chain of forms.

    ``words`` has a column ``word`` without repeats and its count ``n``.  Two words are near if they differ by
    exactly one inserted, deleted or replaced code point.  The near word with the largest count
    (equal ones: the first in code-point order) is a word's ``form`` if it is at least ``times`` as
    frequent, else that is null.  Returns word, form, root (the word itself without a form), n,
    n_near (number of near words) and form_n.  Null and empty words are left out, as are other columns.
    """
    words = cut(words.select("word", F.col("n").cast("long").alias("n")).where("word != ''"))
    nothing = F.lit(None).cast("struct<less:bigint,word:string>")
    seen = near_word_counts(words).select("word", F.lit(None).cast("long").alias("n"), "near", "best")
    every = words.select("word", "n", F.lit(0).alias("near"), nothing.alias("best")).unionByName(seen)
    nearest = every.groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), F.min("best").alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    named = cut(nearest.select("word", F.when(is_form, F.col("best.word")).alias("form"), "n", "n_near", F.when(is_form, -F.col("best.less")).alias("form_n")))
    return (named.join(roots(named.where("form IS NOT NULL").select("word", F.col("form").alias("root"))), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def roots(links: DataFrame) -> DataFrame:
    """Follow links (word, root) to their ends; each round doubles how far every link reaches.

    Links lead to ever more frequent words, so they never form a circle.
    """
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        links = cut(links.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def count_words(texts: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """Words of whole texts and how often they occur: runs of Latin letters, with A-Z in lower case."""
    found = texts.select(F.explode(letter_runs(F.col(text))).alias("word"))
    return (found.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def letter_runs(text: Column) -> Column:
    """Longest runs of Latin letters of a text, with A-Z in lower case; null has none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.split(lower, "[^a-zÀ-ÿ]+")
