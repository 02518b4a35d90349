"""One stream of micro-batches feeding any number of outputs.

``start`` judges each micro-batch once and hands the result to every output under the same
batch id. An output keeps its own record of the micro-batches it holds, and what it carries
from one to the next, so after a stop each goes on from where it was, and a stop
between two outputs leaves no row out and none twice.

An output that needs complete groups waits until no further row can belong to them, and then
applies the same rules as the batch jobs. ``finish`` closes what is still open once the
topic has ended; a stop alone closes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnwatch import config, schemas
from txnwatch.functions.money import exact_amount, to_cents
from txnwatch.functions.time import bucket_start
from txnwatch.operators import rules
from txnwatch.operators import warehouse as wh
from txnwatch.operators.ingest import TX
from txnwatch.streaming import ingest as sti
from txnwatch.streaming import sinks

MICROS = 1_000_000
#: The batch id under which outputs write what only the end of the topic closes.
LAST = (1 << 31) - 1
#: Least shuffle partitions of a micro-batch. More for topics of many GB a span.
PARTITIONS = 16


@dataclass(frozen=True)
class Batch:
    """One judged micro-batch. No row to come is older than ``closed_after`` (microseconds);
    ``closed_before`` is what that was one micro-batch earlier. None stands for no row yet."""

    decoded: DataFrame
    kept: DataFrame
    late: DataFrame
    closed_before: int | None
    closed_after: int | None

    def closed(self, end: F.Column, limit: str = "closed_after") -> F.Column:
        """Whether all rows up to ``end`` have arrived."""
        value = getattr(self, limit)
        return F.lit(False) if value is None else F.unix_micros(end) <= F.lit(value)


@dataclass(frozen=True)
class Output:
    """A sink's name and schema, and how a micro-batch and what was carried make its rows.

    ``rows`` returns the rows to write and those to carry (None for an output that carries
    nothing).
    """

    name: str
    schema: T.StructType
    rows: Callable[[Batch, DataFrame | None], tuple[DataFrame, DataFrame | None]]
    carries: T.StructType | None = None
    partition_by: tuple[str, ...] = ()


def _later(column: F.Column | str, seconds: int) -> F.Column:
    return F.timestamp_micros(F.unix_micros(column) + F.lit(seconds * MICROS))


TRANSACTIONS = Output("transactions", schemas.TRANSACTIONS, lambda batch, _: (batch.kept.select(*TX), None))
LATE_ROWS = Output("late_rows", schemas.LATE_ROWS, lambda batch, _: (batch.late.select(*schemas.LATE_ROWS.fieldNames()), None))
REJECTS = Output("rejects", schemas.REJECTS, lambda batch, _: (sti.rejects(batch.decoded), None))
WAREHOUSE = Output("validated", schemas.VALIDATED, lambda batch, _: (wh.validated(batch.kept), None), partition_by=("date", "hour"))

#: The alert sink holds accepted and refused rows apart, the latter with the column that breaks a rule.
ALERT_SINK = T.StructType([*schemas.ALERTS.fields, T.StructField("reject_column", T.StringType()), T.StructField("accepted", T.BooleanType())])


def _to_sink(flagged: DataFrame) -> DataFrame:
    checked = rules.check_alert_rows(rules.to_alert_rows(flagged, F.current_timestamp()))
    return checked.withColumn("accepted", F.col("reject_column").isNull())


def _alert_output(name: str, rows, carries: T.StructType | None = None) -> Output:
    def delivered(batch: Batch, carried: DataFrame | None):
        flagged, left = rows(batch, carried)
        return _to_sink(flagged), left

    return Output(name, ALERT_SINK, delivered, carries, ("accepted",))


def _closed_buckets(batch: Batch, carried: DataFrame, seconds: int) -> tuple[DataFrame, DataFrame]:
    """Rows whose event-time bucket is complete, and the others."""
    rows = carried.unionByName(batch.kept.select(*TX))
    closed = batch.closed(_later(bucket_start("event_time", seconds), seconds))
    return rows.where(closed), rows.where(~closed)


def _alerts(batch: Batch, carried: DataFrame):
    complete, still_open = _closed_buckets(batch, carried, config.TRAVEL_WINDOW_SECONDS)
    return rules.high_spend(batch.kept).unionByName(rules.travel_tumbling(complete)), still_open


def _travel_interval(batch: Batch, carried: DataFrame):
    """A row is settled once everything up to ten minutes after it has arrived. Rows stay for
    as long as one that is not settled may need them as a partner."""
    gap = config.TRAVEL_WINDOW_SECONDS
    rows = carried.unionByName(batch.kept.select(*TX))
    settled = lambda limit: batch.closed(_later("event_time", gap + 1), limit)
    flagged = rules.travel_interval(rows).where(settled("closed_after") & ~settled("closed_before"))
    return flagged, rows.where(~batch.closed(_later("event_time", 2 * gap + 1)))


def _without_fraud(batch: Batch, carried: DataFrame):
    complete, still_open = _closed_buckets(batch, carried, config.TRAVEL_WINDOW_SECONDS)
    suspect = rules.suspect_windows(complete).select("user_id", F.col("window_start").alias("bucket"))
    clean = complete.withColumn("bucket", bucket_start("event_time", config.TRAVEL_WINDOW_SECONDS)).join(suspect, ["user_id", "bucket"], "left_anti")
    return wh.validated(clean), still_open


OPEN_TOTALS = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("total", T.DecimalType(38, 8)), T.StructField("txn_count", T.LongType())]
)


def _totals(batch: Batch, carried: DataFrame):
    """Partial sums of open 6-hour buckets are carried, not their rows."""
    width = config.METRICS_WINDOW_SECONDS
    new = batch.kept.select(bucket_start("event_time", width).alias("window_start"), exact_amount("amount").alias("total"), F.lit(1).alias("txn_count"))
    sums = carried.unionByName(new).groupBy("window_start").agg(F.sum("total").cast("decimal(38,8)").alias("total"), F.sum("txn_count").alias("txn_count"))
    closed = batch.closed(_later("window_start", width))
    totals = sums.where(closed).select(
        "window_start",
        _later("window_start", width).alias("window_end"),
        to_cents(F.coalesce("total", F.lit(0))).alias("total_amount"),
        "txn_count",
        F.current_timestamp().alias("updated_at"),
    )
    return totals, sums.where(~closed)


ALERTS = _alert_output("alerts", _alerts, schemas.TRANSACTIONS)
HIGH_SPEND_ALERTS = _alert_output("high_spend_alerts", lambda batch, _: (rules.high_spend(batch.kept), None))
MICRO_BATCH_ALERTS = _alert_output("micro_batch_alerts", lambda batch, _: (rules.high_spend(batch.kept).unionByName(rules.travel_tumbling(batch.kept)), None))
TRAVEL_INTERVAL_ALERTS = _alert_output("travel_interval_alerts", _travel_interval, schemas.TRANSACTIONS)
WAREHOUSE_ALL_FRAUD = Output("validated_all_fraud", schemas.VALIDATED, _without_fraud, schemas.TRANSACTIONS, ("date", "hour"))
INGRESS_TOTALS = Output("bucket_totals", schemas.BUCKET_TOTALS, _totals, OPEN_TOTALS)


def sink_path(folder: str, output: Output) -> str:
    return f"{folder}/{output.name}"


def _carried_path(folder: str, name: str) -> str:
    return f"{folder}/carried/{name}"


def _carried(spark: SparkSession, folder: str, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What was left by the micro-batch before."""
    before = sinks.batch_folder(_carried_path(folder, name), batch_id - 1)
    return spark.read.schema(schema).parquet(before) if batch_id else spark.createDataFrame([], schema)


def _deliver(batch: Batch, folder: str, outputs: Sequence[Output], batch_id: int, follows: int) -> None:
    """Give the micro-batch to every output that does not hold it yet."""
    spark = batch.kept.sparkSession
    for output in outputs:
        if sinks.committed(spark, sink_path(folder, output), batch_id):
            continue
        carried = _carried(spark, folder, output.name, output.carries, follows) if output.carries else None
        rows, left = output.rows(batch, carried)
        if left is not None and batch_id != LAST:
            sinks.write_batch(left, _carried_path(folder, output.name), batch_id)
        sinks.write_batch(rows, sink_path(folder, output), batch_id, output.partition_by)


def start(source: DataFrame, folder: str, outputs: Sequence[Output], dedupe: str = "watermark", trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start the stream: messages in order of arrival into all ``outputs`` under ``folder``.

    With ``dedupe="unbounded"`` an id is remembered for the life of the stream, else until
    the latest event time is 30 minutes past it. Shuffles have ``partitions`` partitions, by
    default two for each core, so that no core waits for a few last tasks.
    """
    ids = _carried_path(folder, "ids")
    delay = config.WATERMARK_DELAY_SECONDS * MICROS

    latest_seen: dict[int, int | None] = {}

    def process(decoded: DataFrame, batch_id: int) -> None:
        spark = decoded.sparkSession  # the stream's own, so its settings concern no other job
        spark.conf.set("spark.sql.shuffle.partitions", partitions or max(PARTITIONS, 2 * spark.sparkContext.defaultParallelism))
        known = _carried(spark, folder, "ids", sti.CARRIED, batch_id) if dedupe == "watermark" else sinks.read_batches(spark, ids, sti.CARRIED)
        # After a start the table knows the latest event time, later on this process does.
        before = latest_seen[batch_id] if batch_id in latest_seen else known.agg(F.max("seen_micros")).first()[0]
        arrived = sti.arrivals(decoded).persist()
        rows = sti.with_lateness(arrived, before).persist()
        seen = max((x for x in (before, rows.agg(F.max(F.unix_micros("event_time"))).first()[0]) if x is not None), default=None)
        on_time = rows.where(~F.col("late"))
        kept = (sti.first_of_each_id(on_time, known.where("seen_micros is null")) if dedupe == "unbounded" else sti.without_repeats(on_time, known)).persist()
        closed = [None if x is None else x - delay for x in (before, seen)]
        _deliver(Batch(decoded, kept, rows.where("late"), *closed), folder, outputs, batch_id, batch_id)
        latest = spark.range(1).select(F.lit(None).cast("string").alias("txn_id"), F.lit(None).cast("timestamp").alias("kept_time"), F.lit(seen).cast("long").alias("seen_micros"))
        new = kept.select("txn_id", F.col("event_time").alias("kept_time"), F.lit(None).cast("long").alias("seen_micros"))
        if dedupe == "watermark":
            new = known.where("seen_micros is null and kept_time is not null").unionByName(new)
            new = new.where(F.unix_micros("kept_time") >= F.lit((seen or 0) - sti.REMEMBERED_SECONDS * MICROS))
        sinks.write_batch(new.unionByName(latest), ids, batch_id)
        latest_seen[batch_id + 1] = seen
        for held in (kept, rows, arrived):
            held.unpersist()

    writer = sti.classified(source).writeStream.option("checkpointLocation", f"{folder}/checkpoints/topic").foreachBatch(process)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def finish(spark: SparkSession, folder: str, outputs: Sequence[Output]) -> None:
    """Close everything that is still open, after the last message of the topic."""
    done = sinks.batches(spark, _carried_path(folder, "ids"))
    if not done:
        return
    before = _carried(spark, folder, "ids", sti.CARRIED, done[-1] + 1).agg(F.max("seen_micros")).first()[0]
    nothing = spark.createDataFrame([], T.StructType([*schemas.MESSAGES.fields[:3], *schemas.TRANSACTIONS.fields]))
    closed_before = None if before is None else before - config.WATERMARK_DELAY_SECONDS * MICROS
    batch = Batch(nothing, nothing, nothing, closed_before, (1 << 63) - 1)
    _deliver(batch, folder, [o for o in outputs if o.carries], LAST, done[-1] + 1)


def read_output(spark: SparkSession, folder: str, output: Output) -> DataFrame:
    """Everything that an output holds."""
    return sinks.read_batches(spark, sink_path(folder, output), output.schema)
