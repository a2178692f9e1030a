"""Documents that contain test passages, whole, cut up or reordered.

Shared runs of five words lead from documents to test items.  For each such pair,
greedy string tiling covers the item with the longest matches that don't overlap,
whatever their order in the document, and the covered share decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.llm import hashing
from triage.llm.tables import Membership, cut, small

SEED_WORDS = 5
COVERAGE = 0.5


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, seed_words: int = SEED_WORDS,
                           coverage: float = COVERAGE, id_column: str = "doc_id", text_column: str = "text",
                           item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Pairs of documents and test items of which the document holds at least ``coverage``.

    Returns ``id_column``, ``item_column``, ``coverage`` (words of the item that tiles of
    ``seed_words`` words or more cover, as a share), ``n_tiles`` and ``longest_tile`` in words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    Items of fewer than ``seed_words`` words are too short to tell from chance and match
    nothing, nor do null and empty texts.  Of rows with equal ids, each text is matched on
    its own and the best match of the id returned.
    """
    items = (benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
             .where("text is not null"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    item_kind, id_kind = (df.schema[0].dataType.simpleString() for df in (items, texts))

    def item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hashing.Words(hashing.encode(batch.column(1).to_pylist()))
            seeds, bounds = hashing.shingles(words.hashes, words.bounds, seed_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(words.hashes, words.bounds), _lists(seeds, bounds)],
                                             ["item", "words", "seeds"])

    def shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = hashing.encode(batch.column(1).to_pylist())
            for a, b in hashing.blocks(data):
                rows, *lists = _passages(hashing.Words(data[a:b]), known, seed_words)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows + a)), *lists],
                                                 ["id", "seeds", "passages"])

    tests = cut(items.mapInArrow(item_runs, f"item {item_kind}, words array<long>, seeds array<long>")
                .where(F.size("words") >= seed_words).withColumn("item_key", F.xxhash64("item", "words")))
    seeds = tests.select("item_key", F.explode("seeds").alias("seed")).distinct()
    known = Membership.of(seeds, "seed")
    found = cut(texts.mapInArrow(shared_runs, f"id {id_kind}, seeds array<long>, passages array<long>")
                .withColumn("key", F.xxhash64("id", "passages")))

    pairs = (found.select("key", F.explode("seeds").alias("seed")).join(small(cut(seeds)), "seed")
             .select("key", "item_key").distinct())

    @F.pandas_udf("array<int>")
    def tile(words: pd.Series, passages: pd.Series) -> pd.Series:
        return pd.Series([greedy_tiles(x, y, seed_words) for x, y in zip(words, passages)])

    tiles = (pairs.join(found.select("key", "id", "passages").dropDuplicates(["key"]), "key")
             .join(small(tests.select("item_key", "item", "words").dropDuplicates(["item_key"])), "item_key")
             .select("id", "item", F.size("words").alias("n"), tile("words", "passages").alias("tiles")))
    covered = F.aggregate("tiles", F.lit(0), lambda total, n: total + n)
    return (tiles.withColumn("coverage", covered / F.col("n")).where(F.col("coverage") >= coverage)
            .groupBy("id", "item")
            .agg(F.max(F.struct("coverage", F.array_max("tiles").alias("longest"), F.size("tiles").alias("n"))).alias("best"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.coverage",
                    F.col("best.n").alias("n_tiles"), F.col("best.longest").alias("longest_tile")))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))


def _passages(words: hashing.Words, known: Membership, seed_words: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Texts that may share runs with the test items, those runs, and the words they cover.

    A zero stands between passages that aren't next to each other, so a long document
    costs no more than what it shares with the test set.
    """
    seeds, bounds = hashing.shingles(words.hashes, words.bounds, seed_words)
    hits = np.flatnonzero(known.holds(seeds))
    owner = np.searchsorted(bounds, hits, side="right") - 1
    place = words.bounds[owner] + hits - bounds[owner]
    edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(edges, place, 1)
    np.add.at(edges, np.minimum(place + seed_words, words.bounds[owner + 1]), -1)
    covered = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    text = np.searchsorted(words.bounds, covered, side="right") - 1
    gaps = np.flatnonzero(np.diff(covered) > 1) + 1
    values = np.insert(words.hashes[covered], gaps, 0)
    texts = np.insert(text, gaps, text[gaps - 1])
    every = np.arange(len(words.bounds))
    rows = np.unique(owner)
    return (rows, _lists(seeds[hits], np.searchsorted(owner, every)).take(pa.array(rows)),
            _lists(values, np.searchsorted(texts, every)).take(pa.array(rows)))


def greedy_tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[int]:
    """Lengths of the tiles that cover ``item`` with pieces of ``text``, longest first.

    Each round marks the longest run of words that is still free on both sides, found
    with rolling Karp-Rabin hashes and confirmed word by word, until no run of ``least``
    words is left.  Zeros in ``text`` separate passages and match nothing.
    """
    sides = [np.asarray(side, dtype=np.int64).view(np.uint64) for side in (item, text)]
    free = [np.ones(len(sides[0]), dtype=bool), sides[1] != 0]
    rolling = [hashing.Rolling(side) for side in sides]
    tiles: list[int] = []
    longest = min(map(len, sides))
    while longest >= least:
        low, high, best = least, longest, None
        length = high  # mostly the whole rest matches, or it is found by halving
        while low <= high:
            match = _common_run(sides, rolling, free, length)
            if match is None:
                high = length - 1
            else:
                best, low = (length, *match), length + 1
            length = (low + high + 1) // 2
        if best is None:
            break
        longest, a, b = best
        free[0][a:a + longest] = False
        free[1][b:b + longest] = False
        tiles.append(longest)
        longest = min(longest, int(free[0].sum()), int(free[1].sum()))
    return tiles


def _common_run(sides: list[np.ndarray], rolling: list[hashing.Rolling], free: list[np.ndarray],
                length: int) -> tuple[int, int] | None:
    """First places of a run of ``length`` free words that both sides share."""
    places = []
    for open_ in free:
        taken = np.concatenate([[0], np.cumsum(~open_)])
        places.append(np.flatnonzero(taken[length:] == taken[:-length]))
    left, right = (roll.runs(length)[at] for roll, at in zip(rolling, places))
    for a in np.flatnonzero(np.isin(left, right)):
        start = int(places[0][a])
        for b in places[1][right == left[a]]:
            if np.array_equal(sides[0][start:start + length], sides[1][b:b + length]):
                return start, int(b)
    return None


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """Documents that hold no test item, by `contaminated_documents`, with all their columns."""
    found = contaminated_documents(docs, benchmark, id_column=id_column, **options)
    leaks = found.select(F.col(id_column).alias("_leak")).distinct()
    return docs.join(leaks, docs[id_column] == leaks["_leak"], "left_anti")


def document_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain at least half of a benchmark item, in any order."""
    return contaminated_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                  spark.read.parquet(f"{data_dir}/benchmark.parquet"))
