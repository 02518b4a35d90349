"""The feed as JSON-lines files: landing a topic and reading it back.

Files are grouped by hour of arrival and topic partition, one file per group,
with lines in offset order. The group name ``yyyyMMddHH-ppp`` is the folder of
its file (``file=2026030100-004/part-....txt``), so names sort by hour, then
partition. Reading never infers a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch import schemas
from txnwatch.sources.topic import distinct_messages


def land(messages: DataFrame, folder: str) -> None:
    """Write each distinct message value as one line, one file per (hour, partition)."""
    group = F.format_string("%s-%03d", F.date_format("broker_time", "yyyyMMddHH"), F.col("topic_partition"))
    rows = (
        distinct_messages(messages)
        .where(F.col("value").isNotNull())
        .select(group.alias("file"), "msg_offset", F.col("value").cast("string").alias("line"))
    )
    (
        rows.repartition("file")
        .sortWithinPartitions("file", "msg_offset")
        .select("line", "file")
        .write.mode("errorifexists")
        .partitionBy("file")
        .text(folder)
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines as messages without a topic position, for the topic's own decoder.

    Adds ``file`` (group name) and ``line_order``, which orders lines within a
    file: the split's start offset, then a per-task increasing id taken right
    at the scan, before any shuffle.
    """
    df = spark.read.schema("value string, file string").text(folder)
    position = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.MESSAGES.fields if f.name != "value"]
    order = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("n"))
    return df.select(*position, "value", "file", order.alias("line_order"))
