"""The transaction topic: stored copies, Kafka, and file-backed replay.

Every reader returns the consumer's view with the same four columns
(topic_partition, msg_offset, broker_time, value), whatever the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch import schemas
from txnwatch.sources.tables import read_table

MESSAGE_COLUMNS = ("topic_partition", "msg_offset", "broker_time", "value")


def read_stored_topic(
    spark: SparkSession, data_dir: str, table: str = "txn_messages", min_partitions: int | None = None
) -> DataFrame:
    """A topic kept as a table (one row per delivered message).

    Parsing JSON is the costly step, and a copy held in few row groups would parse on few
    cores, however many splits its files have: a row group is read by one task. Such an input
    is spread first, so that no task gets more than twice an even share for ``min_partitions``
    tasks (default: the cluster's cores). Others are read as they are.
    """
    df = read_table(spark, data_dir, table, schemas.MESSAGES)
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    # Counting reads only the files' footers.
    held = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    if len(held) < wanted or max(held) * wanted > 2 * sum(held):
        # By number, so that copies of one message are spread too, and without sorting them.
        df = df.repartition(max(wanted, df.rdd.getNumPartitions()), F.monotonically_increasing_id())
    return df


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value"),
    )


def read_kafka(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Bounded read of a topic from its earliest offsets.

    A batch read commits no consumer position. Needs the Kafka connector on the
    classpath.
    """
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return _kafka_columns(reader.load())


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """The topic as a stream (starts at the latest offsets unless told otherwise)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", options.pop("startingOffsets", "latest"))
        .option("failOnDataLoss", options.pop("failOnDataLoss", "false"))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return _kafka_columns(reader.load())


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per topic position; a message landed twice counts once.

    Copies of a message are identical rows, so a keys-only ``distinct`` (hash
    aggregation, combined map-side) gives one row per position.
    """
    return messages.distinct()


def peek(messages: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct messages, in (partition, offset) order.

    A prefix of the lowest partitions, like a consumer reading from the start.
    Uses a distributed top-k (no full shuffle); the top-k is widened only when
    copies of one message crowd it.
    """
    ordered = messages.select(
        "topic_partition", "msg_offset", F.col("value").cast("string").alias("value")
    ).orderBy("topic_partition", "msg_offset")
    take = n
    while True:
        head = ordered.limit(take)
        distinct = head.dropDuplicates(["topic_partition", "msg_offset"])
        if take >= n and (distinct.count() >= n or head.count() < take):
            return distinct.orderBy("topic_partition", "msg_offset").limit(n)
        take *= 2


def publish_kafka(encoded: DataFrame, servers: str, topic: str) -> None:
    """Send encoded messages (a ``value`` column) to a topic without keys, so
    the broker spreads them over partitions. Needs the Kafka connector."""
    (
        encoded.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
