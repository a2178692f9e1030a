"""Documents to training shards: five stages, each on what the one before has kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triage.llm.contamination import drop_contaminated
from triage.llm.language import keep_identified
from triage.llm.mixture import in_training_order
from triage.llm.near_duplicates import drop_near_duplicates
from triage.llm.shards import assign_shards
from triage.llm.tables import fresh_folder


def identify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out by the weight of their source, in training order."""
    return in_training_order(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the name of their shard, each shard within its byte limit."""
    return assign_shards(docs)


STAGES = [("language", identify), ("near duplicates", deduplicate), ("benchmark", decontaminate),
          ("mixture", mix), ("shards", shard)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
