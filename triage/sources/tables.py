"""Batch and streaming readers for the Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table.  Batch reads go through
``spark.read.parquet`` so Catalyst can prune columns and push filters into the
scan.  Streaming reads watch the folder and pick up only that table's files,
with the declared schema (file sources cannot infer one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triage.session import is_folder
from triage.sources.schemas import DECLARED


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table.  Tables with a declared schema are read with it."""
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def spread(table: DataFrame) -> DataFrame:
    """Rows of a table over all cores, if its files give fewer partitions than there are cores.

    Tokenizing and scoring cost far more than reading, so one large file with a single row group
    would keep one core busy.  A table with enough partitions is returned as it is: no shuffle at
    scale.  Meant for scans, whose partitions are known without running anything.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table if table.rdd.getNumPartitions() >= cores else table.repartition(cores)


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of its Parquet files.

    Works both for a table stored as one file (``<name>.parquet``) and for a
    table stored as a folder of part files (``<name>.parquet/part-*``): the
    source watches ``data_dir`` and keeps only that table's files.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(DECLARED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
