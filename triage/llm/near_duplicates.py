"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Every distinct shingle set is posted under each of its coordinate-value pairs.
Two sets of the wanted similarity agree in at least ``matches`` coordinates, all
but surely, so they meet under one of each set's rarest pairs (prefix merging);
the long lists of frequent pairs, such as those of a passage that many documents
quote, are skipped and only counted from the signatures of candidates.  What
agrees often enough is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.llm import hashing
from triage.llm.linking import linked_components
from triage.llm.tables import Membership, cut

#: Signature length, and the coordinates that a pair must agree in.  At a similarity of
#: 0.8 a pair falls short of 10 of 24 with a probability of 6e-6, at 0.9 of 3e-11.
COORDINATES = 24
MATCHES = 10


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          id_column: str = "doc_id", text_column: str = "text",
                          coordinates: int = COORDINATES, matches: int = MATCHES) -> DataFrame:
    """Group documents linked by shingle sets with 100 * |both| >= percent * |either|.

    Returns one row per row of ``docs``: ``id_column``, ``n_shingles`` (long, size of
    the set), ``component_id`` (smallest id reachable over links, itself included)
    and ``kept`` (whether the row's id is its ``component_id``).

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text with fewer than ``shingle_words`` words has one shingle of all of
    them.  Null, empty and blank texts have an empty set and no links.  Rows with
    equal ids count as one document; a row with a null id links nothing and has a
    null ``component_id`` if its text has no copy with an id.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, bounds in _sets(batches, shingle_words):
            sums = hashing.reduce_texts(np.add, hashing.mix(values), bounds)
            signature = hashing.signatures(values, bounds, coordinates).ravel()
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(bounds)), pa.array(sums.view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * coordinates,
                                          signature.view(np.int64))],
                ["id", "size", "content", "signature"])

    described = cut(texts.mapInArrow(describe, "id long, size long, content long, signature array<long>"))
    classes = described.where("size > 0").groupBy("content").agg(F.min("id").alias("id"))
    members = cut(described.join(classes, ["id", "content"]).dropDuplicates(["id"]))

    postings = members.select("id", "size", F.explode("signature").alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("spread")).where("spread > 1")
    ranked = (postings.join(shared, "key").groupBy("id", "size")
              .agg(F.sort_array(F.collect_list(F.struct("spread", "key"))).alias("keys"),
                   F.sum("spread").alias("centrality"))
              .where(F.size("keys") >= matches))
    prefix = cut(ranked.select("id", "size", "centrality",
                               F.explode(F.slice("keys", 1, F.size("keys") - matches + 1)).alias("rare"))
                 .select("id", "size", "centrality", "rare.key"))

    wanted = Membership.of(prefix.select("id").distinct(), "id")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, bounds in _sets(batches, shingle_words, wanted):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))], ["id", "items"])

    signatures = members.select("id", "signature")
    sets = texts.mapInArrow(full_sets, "id long, items array<long>")

    def likely(pairs: DataFrame) -> DataFrame:
        agreeing = F.size(F.filter(F.zip_with("left", "right", lambda x, y: x == y), lambda same: same))
        return (pairs.join(signatures.select(F.col("id").alias("a"), F.col("signature").alias("left")), "a")
                .join(signatures.select(F.col("id").alias("b"), F.col("signature").alias("right")), "b")
                .where(agreeing >= matches).select("a", "b"))

    labels = linked_components(prefix, sets, percent, likely)
    named = (classes.join(labels, "id", "left")
             .select("content", F.coalesce("label", "id").alias("component_id")))
    return (described.join(named, "content", "left")
            .withColumn("component_id", F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """Keep one row of each group of near-duplicate documents: the one with the smallest id.

    Takes the options of `near_duplicate_groups` and keeps all columns of ``docs``.
    Rows with a null id stay.  Of rows with equal ids, all stay or none.
    """
    groups = near_duplicate_groups(docs, id_column=id_column, **options)
    copies = groups.where("not kept").select(F.col(id_column).alias("_copy")).distinct()
    return docs.join(copies, docs[id_column] == copies["_copy"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, by four-word shingles at a similarity of 0.8."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4)


def _sets(batches: Iterator[pa.RecordBatch], size: int, wanted: Membership | None = None
          ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, distinct shingle hashes and their bounds, for blocks of whole texts."""
    for batch in batches:
        if wanted is not None:
            ids = batch.column(0)
            batch = batch.filter(pa.array(wanted.holds(ids.fill_null(0).to_numpy(zero_copy_only=False))))
        texts = hashing.encode(batch.column(1).to_pylist())
        for start, end in hashing.blocks(texts):
            words = hashing.Words(texts[start:end])
            values, bounds = hashing.distinct(*hashing.shingles(words.hashes, words.bounds, size))
            yield batch.column(0).slice(start, end - start), values, bounds
