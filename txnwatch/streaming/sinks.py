"""Sinks that hold every micro-batch once.

A micro-batch is written to a folder of its own, which gets its final name only when it is
complete. A micro-batch that runs again after a stop finds its folder and writes nothing;
what an unfinished attempt left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnwatch.sources.tables import path_exists


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def committed(spark: SparkSession, path: str, batch_id: int) -> bool:
    return path_exists(spark, batch_folder(path, batch_id))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows, unless they are there already."""
    spark = df.sparkSession
    if committed(spark, path, batch_id):
        return
    attempt = f"{path.rstrip('/')}/_attempt-{uuid.uuid4().hex}"
    # Few files of good size, however many shuffle partitions the session has.
    df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(attempt)
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    name(attempt).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(name(attempt), name(batch_folder(path, batch_id)))


def batches(spark: SparkSession, path: str) -> list[int]:
    """The micro-batches that a sink holds, in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n.split("=")[1]) for n in names if n.startswith("batch_id="))


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows of a sink, or of its micro-batches ``before`` one; none where nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])).parquet(path)
    return (rows if before is None else rows.where(rows["batch_id"] < before)).drop("batch_id")
