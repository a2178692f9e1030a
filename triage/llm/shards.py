"""Shards of bounded size by extendible hashing, in Spark's own functions.

Documents are addressed by the bits of a hash.  A shard starts as everything under an
empty prefix, and only those above the byte limit split on another bit, so shards
differ in how many bits they use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.llm.tables import cut, hide, small

MAX_BYTES = 64 << 20
#: Address bits that the directory tells apart; more are used only if a shard needs them.
DIRECTORY_BITS = (14, 28, 64)


def assign_shards(docs: DataFrame, max_bytes: int = MAX_BYTES, id_column: str = "doc_id",
                  text_column: str = "text", directory_bits: tuple[int, ...] = DIRECTORY_BITS) -> DataFrame:
    """``docs`` with the column ``shard``: the address bits, as a string of 0 and 1, that name its shard.

    The UTF-8 texts of a shard have at most ``max_bytes`` together.  Only what no bit can
    divide exceeds that: a single longer text, or rows equal in id and text.  Null texts
    have no bytes; if everything fits, the one shard is named by the empty string.  A
    column ``shard`` of ``docs`` is replaced.
    """
    address = F.lpad(F.bin(F.xxhash64(id_column, text_column)), 64, "0")
    n_bytes = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    for bits in directory_bits:
        cells = cut(docs.select(F.substring(address, 1, bits).alias("cell"), n_bytes.alias("n_bytes"))
                    .groupBy("cell").agg(F.count("*").alias("n_docs"), F.sum("n_bytes").alias("n_bytes")))
        if cells.where((F.col("n_bytes") > max_bytes) & (F.col("n_docs") > 1)).isEmpty():
            break
    directory = small(cut(_directory(cells, bits, max_bytes)))
    docs, named_back = hide(docs.drop("shard"), "_cell", "_depth")
    return named_back(docs.withColumn("_cell", F.substring(address, 1, bits))
            .join(directory.select(F.col("cell").alias("_cell"), F.col("depth").alias("_depth")), "_cell", "left")
            .withColumn("shard", F.expr("substring(_cell, 1, _depth)")).drop("_cell", "_depth"))


def _directory(cells: DataFrame, bits: int, max_bytes: int) -> DataFrame:
    """Depth of the shard that each cell belongs to: the fewest bits under which everything fits."""
    paths = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    nodes = paths.withColumn("prefix", F.expr("substring(cell, 1, depth)"))
    fitting = (nodes.groupBy("prefix").agg(F.sum("n_bytes").alias("total"))
               .where(F.col("total") <= max_bytes).select("prefix"))
    return (nodes.join(fitting, "prefix").groupBy("cell").agg(F.min("depth").alias("depth"))
            .join(cells.select("cell"), "cell", "right")
            .select("cell", F.coalesce("depth", F.lit(bits)).alias("depth")))


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write one file for each shard of ``docs`` under a new folder ``path``."""
    assign_shards(docs, **options).repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, for shards of at most 64 MiB of text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    size: Column = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return assign_shards(docs).select("doc_id", size.alias("n_bytes"), "shard")
