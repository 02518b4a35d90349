"""A stored topic replayed as a file stream, one span of arrival time per micro-batch.

Production reads the topic from Kafka (``sources.topic.read_kafka_stream``). A stored copy
is landed as Parquet with the same number of files for every span, and read with that many
files per trigger. The stream takes files by their modification time, so landing sets it to
the end of the file's span; this needs a file system that keeps such times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch import schemas
from txnwatch.operators.ingest import POSITION

DAY = 86_400
#: Files of one span. How many tasks read a micro-batch depends on their row groups.
FILES_PER_SPAN = 4
#: A row group is read by one task, so small ones let all cores decode a large span.
ROW_GROUP_BYTES = 1 << 20

LANDED = T.StructType(schemas.MESSAGES.fields + [T.StructField("span", T.LongType()), T.StructField("file", T.IntegerType())])


def land(
    messages: DataFrame, folder: str, span_seconds: int = DAY, files_per_span: int = FILES_PER_SPAN, since=None, before=None
) -> None:
    """Add the messages that arrived in [``since``, ``before``) to the landed topic.

    Both are instants at which a span begins, or None for no limit.
    """
    from txnwatch.functions.time import ts_lit

    if since is not None:
        messages = messages.where(F.col("broker_time") >= ts_lit(since))
    if before is not None:
        messages = messages.where(F.col("broker_time") < ts_lit(before))
    span = F.floor(F.unix_micros("broker_time") / F.lit(span_seconds * 1_000_000)).alias("span")
    file = F.pmod(F.xxhash64("topic_partition", "msg_offset"), F.lit(files_per_span)).cast("int").alias("file")
    columns = schemas.MESSAGES.fieldNames()
    # A row without a message, for every file of a span, so that none is missing.
    every = F.explode(F.sequence(F.lit(0), F.lit(files_per_span - 1))).alias("file")
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.MESSAGES.fields]
    beats = messages.select(span).distinct().select(*nothing, "span", every)
    rows = messages.select(*columns, span, file).unionByName(beats)
    writer = rows.repartition("span", "file").write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES)
    writer.partitionBy("span", "file").parquet(folder)
    _date_files(messages.sparkSession, folder, span_seconds)


def _date_files(spark: SparkSession, folder: str, span_seconds: int) -> None:
    """Give every landed file the end of its span as modification time."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for found in fs.globStatus(path(f"{folder}/span=*/file=*/part-*")):
        span = int(found.getPath().getParent().getParent().getName().split("=")[1])
        fs.setTimes(found.getPath(), (span + 1) * span_seconds * 1000, -1)


def read_stream(spark: SparkSession, folder: str, files_per_span: int = FILES_PER_SPAN) -> DataFrame:
    """The landed topic as a stream of messages, one span per micro-batch."""
    reader = spark.readStream.schema(LANDED).option("maxFilesPerTrigger", files_per_span).option("maxFileAge", "36500d")
    return _landed_messages(reader.parquet(folder))


def read_span(spark: SparkSession, folder: str, span: int) -> DataFrame:
    """The messages of one span, counted from 1970-01-01. No file of another span is read."""
    return _landed_messages(spark.read.schema(LANDED).option("basePath", folder).parquet(f"{folder}/span={span}"))


def _landed_messages(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(POSITION[1]).isNotNull()).select(*schemas.MESSAGES.fieldNames())
