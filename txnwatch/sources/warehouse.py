"""The validated warehouse: Hive-partitioned Parquet by date and hour."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from txnwatch import schemas
from txnwatch.operators.warehouse import in_time_range
from txnwatch.sources.tables import path_exists


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The last complete version in a versioned warehouse folder, if it is one."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    done = [n for n in names if n.startswith("version-") and path_exists(spark, f"{path}/{n}/_SUCCESS")]
    return f"{path}/{max(done)}" if done else None


def write_warehouse(rows: DataFrame, path: str) -> None:
    """Write rows partitioned by date and hour, as a new version of the warehouse.

    Readers take the newest complete version, so a rerun replaces the output as a
    whole, also where a corrected row has moved to another partition, and a failed
    run changes nothing. Old versions stay until an operator removes them. Rows are
    rebalanced on (date, hour) first: few, large files per partition, with adaptive
    execution splitting a busy hour over several tasks. Timestamps are written as
    TIMESTAMP_MICROS so readers can push filters.
    """
    rows.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    version = f"{path}/version-{time.time_ns():020d}"
    rows.hint("rebalance", "date", "hour").write.partitionBy("date", "hour").parquet(version)


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """Read the warehouse with its declared schema (date stays text, hour an int).

    Works for a versioned folder, a partitioned one, and a flat file that carries
    date and hour as columns. A missing folder reads as no rows.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.VALIDATED)
    return spark.read.schema(schemas.VALIDATED).parquet(newest_version(spark, path) or path)


def range_scan(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Stored rows with start <= event_time < end, reading only matching date partitions."""
    return in_time_range(read_warehouse(spark, path), start, end)
