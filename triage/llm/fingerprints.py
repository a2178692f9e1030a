"""Winnowing fingerprints of whole texts, in Spark's own functions.

A text's words are hashed in overlapping runs, and from every window of
neighbouring runs the least hash is kept, the rightmost of equal ones.  Two texts
that share ``gram_words + window - 1`` words in a row therefore share a fingerprint
hash, and edits elsewhere leave it alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW = 4
#: Low bits of a coded run, which hold its place counted down from their maximum.
PLACES = (1 << 26) - 1


def fingerprint(text: Column, gram_words: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """Winnowed hashes of a text: an array of structs ``hash`` (38 bits) and ``position``.

    ``position`` is the place of the run's first word, from 0.  Words are separated by
    ASCII white space.  A text with fewer than ``gram_words`` words has one hash of all of
    them.  Null, empty and blank texts give an empty array.  A text has fewer than 2**26 words.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")
    triples = min(3, gram_words)

    def joined(hashes: Column, offsets: list[int]) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + j) for j in offsets)))

    def coded(runs: Column) -> Column:
        # One number orders by hash, then from right to left, so a window's choice is its minimum.
        return F.transform(runs, lambda h, i: h.bitwiseAND(F.lit((1 << 63) - 1 - PLACES)) + (PLACES - i))

    def least(runs: Column) -> Column:
        minima = F.transform(runs, lambda v, i: F.least(v, *(F.get(runs, i + j) for j in range(1, window))))
        return F.array_distinct(_once(minima, lambda m: _without_last(m, window - 1)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    # A run's hash is made of those of the three-word runs at its start and end, and between.
    starts = sorted({*range(triples, gram_words - triples, triples), gram_words - triples} - {0})
    runs = _once(_once(hashes, lambda h: joined(h, list(range(1, triples)))), lambda t: joined(t, starts))
    kept = _once(_once(runs, lambda r: coded(_without_last(r, gram_words - 1))), least)
    return F.transform(kept, lambda v: F.struct(F.shiftright(v, 26).alias("hash"),
                                                (PLACES - v.bitwiseAND(F.lit(PLACES))).cast("int").alias("position")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _without_last(values: Column, n: int) -> Column:
    """All but the last ``n`` values, which windows that reach past the end would give; one at least."""
    return F.slice(values, 1, F.greatest(F.size(values) - n, F.lit(1)))


def hashes(prints: Column) -> Column:
    """The distinct hashes of a fingerprint, in the order of their first places."""
    return F.array_distinct(F.transform(prints, lambda v: v["hash"]))


def likeness(left: Column, right: Column) -> Column:
    """Share of the hashes of two fingerprints (see `hashes`) that both have; 1 for two empty ones."""
    common = F.size(F.array_intersect(left, right))
    either = F.size(left) + F.size(right) - common
    return F.when(either == 0, 1.0).otherwise(common / either).cast("double")


def digest(hashes: Column) -> Column:
    """A short string that is equal for equal fingerprints."""
    return F.md5(F.array_join(hashes.cast("array<string>"), ","))


def add_fingerprint(docs: DataFrame, text_column: str = "text", name: str = "fingerprint", **options) -> DataFrame:
    """``docs`` with the fingerprint of each text; a column of that name is replaced."""
    return docs.withColumn(name, fingerprint(F.col(text_column), **options))
