"""Order documents for training so that sources follow a schedule of weights.

Each source's weights over training time are integrated to a number of words that the
mix takes from it.  Its documents, in a random but fixed order and repeated if needed,
meet that demand word by word, and the time at which the demand reaches a document is
its training position.  All of it runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triage.llm.tables import cut, free_name, hide, small

#: Leading hash bits that cut each source into blocks, whose word counts are summed first.
BLOCK_BITS = 12
MAX_REPEATS = 3
#: Columns that the mix adds for a while; those of the documents with such names are kept apart.
WORKING_COLUMNS = ("_size", "_order", "_block", "_source", "_before", "_inside", "_source_size", "_target", "_reached")


def mix_sources(docs: DataFrame, schedule: DataFrame, max_repeats: int = MAX_REPEATS, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``docs`` with a struct ``mixture`` that tells how often and when each is trained on.

    ``schedule`` has ``source`` and ``weights``, an array of one weight for each phase of
    training; phases are equally long.  The mix is as large as ``docs``.  A source gets
    words by its mean weight, ``max_repeats`` times its own at most, and what is beyond
    that goes to the others by weight.  Sources without weights get nothing.

    ``mixture`` has ``size`` (words of the text: runs of characters other than ASCII white
    space), ``source_size``, ``target`` (words that the source should give), ``taken``
    (words taken from this document, repeats counted) and ``positions`` (start of each
    repeat, from 0 to 1 of the training).  The last document that a source gives may be
    taken in part, which makes the source's sum equal its target, rounded to a word.
    Null and empty texts have size 0 and are not taken.  Null is a source of its own.
    """
    # Spark's own white-space class in patterns is the ASCII one.
    order = F.xxhash64(F.col(id_column))
    docs, named_back = hide(docs.drop("mixture"), *WORKING_COLUMNS)
    sized = (docs
             .withColumn("_size", F.coalesce(F.regexp_count(text_column, F.lit(r"\S++")), F.lit(0)).cast("long"))
             .withColumn("_order", order).withColumn("_block", F.shiftright(order, 64 - BLOCK_BITS))
             .withColumn("_source", F.struct(F.col(source_column).alias("name"))))
    blocks = cut(sized.groupBy("_source", "_block").agg(F.sum("_size").alias("words")))
    targets = _targets(blocks, schedule, max_repeats)
    earlier = Window.partitionBy("_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = small(cut(blocks.withColumn("_before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
                        .drop("words").join(targets, "_source")))

    inside = Window.partitionBy("_source", "_block").orderBy("_order", id_column, "_size")
    running = F.sum("_size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    placed = (sized.withColumn("_inside", running).join(offsets, ["_source", "_block"])
              .withColumn("_before", F.col("_before") + F.col("_inside")))
    quota, size, whole = F.round("_target").cast("long"), F.col("_size"), F.col("_source_size")
    passes = F.when(whole > 0, F.floor(quota / whole)).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(size, quota - passes * whole - F.col("_before")))
    starts = F.transform(F.sequence(F.lit(0), F.lit(max_repeats)), lambda i: i * whole + F.col("_before"))
    taken = F.when(size > 0, F.filter(starts, lambda at: at < quota)).otherwise(F.array().cast("array<bigint>"))
    positions = F.transform(taken, lambda at: _when(at / quota, F.col("_reached")))
    mixed = (placed.withColumn("mixture", F.struct(
        size.alias("size"), whole.alias("source_size"), F.col("_target").alias("target"),
        (passes * size + rest).cast("long").alias("taken"), positions.alias("positions")))
        .select(*(F.col(f"`{c}`") for c in docs.columns), "mixture"))
    return named_back(mixed)


def _targets(blocks: DataFrame, schedule: DataFrame, max_repeats: int) -> DataFrame:
    """Words that each source should give, and the shares of them reached after each phase."""
    total = F.aggregate("weights", F.lit(0.0), lambda s, w: s + w)
    weighted = schedule.select(F.struct(F.col("source").alias("name")).alias("_source"),
                               (total / F.size("weights")).alias("weight"), "weights")
    sources = (blocks.groupBy("_source").agg(F.sum("words").alias("_source_size"))
               .join(weighted, "_source", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
               .withColumn("most", F.when(F.col("weight") > 0, F.col("_source_size") * max_repeats).otherwise(0)))
    # In the order in which sources reach their limit as the mix grows, the words left for a source
    # and those after it, by weight, give the level at which all limits are kept.
    full = Window.orderBy(F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(-1.0), "_source")
    everything = Window.partitionBy()
    left = F.sum("_source_size").over(everything) - F.coalesce(
        F.sum("most").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    level = F.max(F.when(F.col("weight") > 0, F.col("left") / F.col("rest"))).over(everything)
    parts = F.transform("weights", lambda w, i: F.aggregate(F.slice("weights", 1, i + 1), F.lit(0.0), lambda s, v: s + v))
    return (sources.withColumn("left", left).withColumn("rest", weights).withColumn("level", level)
            .select("_source", "_source_size",
                    F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("_target"),
                    F.transform(parts, lambda p: p / F.element_at(parts, -1)).alias("_reached")))


def _when(share: Column, reached: Column) -> Column:
    """Training time at which a source has given ``share`` of its words."""
    phase = F.size(F.filter(reached, lambda r: r <= share))
    start = F.when(phase > 0, F.get(reached, phase - 1)).otherwise(0.0)
    return (phase + (share - start) / (F.get(reached, phase) - start)) / F.size(reached)


def alternating_schedule(docs: DataFrame, source_column: str = "source") -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources in code point order, null last.

    Over four phases, light sources fade out and heavy ones grow; the means stay as named.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    shapes = F.array(*(F.array(*map(F.lit, shape)) for shape in ([1.6, 1.2, 0.8, 0.4], [2.0, 2.0, 2.0, 2.0], [1.2, 2.4, 3.6, 4.8])))
    return (docs.select(F.col(source_column).alias("source")).distinct()
            .select("source", F.get(shapes, (place - 1) % 3).alias("weights")))


def in_training_order(docs: DataFrame, **columns) -> DataFrame:
    """Documents as the mix takes them: repeated or left out, sorted by training position.

    Uses `alternating_schedule`.  Columns stay as they are.  A document that the mix takes
    in part is there in full.
    """
    mixed = mix_sources(docs, alternating_schedule(docs), **columns)
    position = free_name(mixed, "position")
    return (mixed.withColumn(position, F.explode("mixture.positions")).orderBy(position)
            .select(*(F.col(f"`{c}`") for c in docs.columns)))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, in the order of first use."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return (mix_sources(docs, alternating_schedule(docs))
            .select("doc_id", "mixture.size", "mixture.source_size", "mixture.target", "mixture.taken",
                    F.get("mixture.positions", F.lit(0)).alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))
