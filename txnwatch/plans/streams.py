"""Streaming jobs over the stored topic, replayed one span of arrival time per micro-batch.

Each job lands ``txn_messages`` as a file-backed topic in a new folder of the run, streams it
until the input ends, and returns what its sinks hold. The span is a parameter and changes
no result, only how many micro-batches there are. On a live topic the same outputs run on
``sources.topic.read_kafka_stream`` with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch import config
from txnwatch.functions.money import exact_amount, round_half_up
from txnwatch.functions.time import bucket_start
from txnwatch.plans import common
from txnwatch.session import run_dir
from txnwatch.streaming import outputs, replay

DAY = replay.DAY


def run_stream(spark: SparkSession, folder: str, *wanted: outputs.Output, dedupe: str = "watermark") -> None:
    """Stream what is landed in ``folder`` and not yet consumed into the outputs beside it."""
    outputs.start(replay.read_stream(spark, f"{folder}/topic"), folder, wanted, dedupe).awaitTermination()


def _replayed(spark: SparkSession, data_dir: str, span_seconds: int, *wanted: outputs.Output, dedupe: str = "watermark") -> str:
    folder = run_dir(spark, wanted[0].name)
    replay.land(common.messages_to_land(spark, data_dir), f"{folder}/topic", span_seconds)
    run_stream(spark, folder, *wanted, dedupe=dedupe)
    outputs.finish(spark, folder, wanted)
    return folder


def _alerts(spark: SparkSession, folder: str, output: outputs.Output) -> DataFrame:
    """All alerts raised, those that the sink's rules refuse included."""
    return outputs.read_output(spark, folder, output).select(*config.ALERT_COLUMNS)


def stream_ingest(spark: SparkSession, data_dir: str, span_seconds: int = DAY) -> DataFrame:
    """Transactions that are neither late nor repeats."""
    folder = _replayed(spark, data_dir, span_seconds, outputs.TRANSACTIONS)
    return outputs.read_output(spark, folder, outputs.TRANSACTIONS)


def stream_dedupe_unbounded(spark: SparkSession, data_dir: str, span_seconds: int = DAY) -> DataFrame:
    """Transactions when each txn_id is remembered for the life of the stream."""
    folder = _replayed(spark, data_dir, span_seconds, outputs.TRANSACTIONS, dedupe="unbounded")
    return outputs.read_output(spark, folder, outputs.TRANSACTIONS)


def stream_high_spend(spark: SparkSession, data_dir: str, span_seconds: int = DAY) -> DataFrame:
    """High-spend alerts, written in their transaction's micro-batch."""
    folder = _replayed(spark, data_dir, span_seconds, outputs.HIGH_SPEND_ALERTS)
    return _alerts(spark, folder, outputs.HIGH_SPEND_ALERTS)


def stream_alerts(spark: SparkSession, data_dir: str, span_seconds: int = DAY) -> DataFrame:
    """Both rules across micro-batches: high spend at once, travel when its bucket is complete."""
    return _alerts(spark, _replayed(spark, data_dir, span_seconds, outputs.ALERTS), outputs.ALERTS)


def stream_alerts_micro_batch(spark: SparkSession, data_dir: str, span_seconds: int = DAY) -> DataFrame:
    """Both rules within each micro-batch, with no memory of earlier ones."""
    return _alerts(spark, _replayed(spark, data_dir, span_seconds, outputs.MICRO_BATCH_ALERTS), outputs.MICRO_BATCH_ALERTS)


def stream_travel_interval(spark: SparkSession, data_dir: str, span_seconds: int = DAY) -> DataFrame:
    """Travel alerts for payments from two countries within ten minutes, across micro-batches."""
    return _alerts(spark, _replayed(spark, data_dir, span_seconds, outputs.TRAVEL_INTERVAL_ALERTS), outputs.TRAVEL_INTERVAL_ALERTS)


def stream_warehouse(spark: SparkSession, data_dir: str, span_seconds: int = DAY) -> DataFrame:
    """The warehouse by date and hour, without high spend."""
    return outputs.read_output(spark, _replayed(spark, data_dir, span_seconds, outputs.WAREHOUSE), outputs.WAREHOUSE)


def stream_warehouse_all_fraud(spark: SparkSession, data_dir: str, span_seconds: int = DAY) -> DataFrame:
    """The warehouse without travel fraud either: rows wait until their bucket is known to be clean."""
    return outputs.read_output(spark, _replayed(spark, data_dir, span_seconds, outputs.WAREHOUSE_ALL_FRAUD), outputs.WAREHOUSE_ALL_FRAUD)


def stream_ingress_totals(spark: SparkSession, data_dir: str, span_seconds: int = DAY) -> DataFrame:
    """6-hour totals, each written once when its bucket is complete."""
    return outputs.read_output(spark, _replayed(spark, data_dir, span_seconds, outputs.INGRESS_TOTALS), outputs.INGRESS_TOTALS)


def stream_late_rows(spark: SparkSession, data_dir: str, span_seconds: int = DAY) -> DataFrame:
    """Rows that the stream drops as late, kept for audit and repair."""
    return outputs.read_output(spark, _replayed(spark, data_dir, span_seconds, outputs.LATE_ROWS), outputs.LATE_ROWS)


def stream_rejects(spark: SparkSession, data_dir: str, span_seconds: int = DAY) -> DataFrame:
    """Messages that the stream cannot use, with the reason."""
    return outputs.read_output(spark, _replayed(spark, data_dir, span_seconds, outputs.REJECTS), outputs.REJECTS)


def stream_resume(
    spark: SparkSession, data_dir: str, span_seconds: int = DAY, stop: str = "2026-03-16T00:00:00Z"
) -> DataFrame:
    """The alert job stopped at ``stop``, then started again from its checkpoint on the whole topic."""
    folder, messages = run_dir(spark, "resumed-alerts"), common.messages_to_land(spark, data_dir)
    replay.land(messages, f"{folder}/topic", span_seconds, before=stop)
    run_stream(spark, folder, outputs.ALERTS)
    replay.land(messages, f"{folder}/topic", span_seconds, since=stop)
    run_stream(spark, folder, outputs.ALERTS)
    outputs.finish(spark, folder, [outputs.ALERTS])
    return _alerts(spark, folder, outputs.ALERTS)


MONITORED = (outputs.ALERTS, outputs.TRANSACTIONS, outputs.WAREHOUSE, outputs.INGRESS_TOTALS, outputs.LATE_ROWS)


def control_figures(spark: SparkSession, folder: str) -> DataFrame:
    """What the monitor's sinks hold of each 6-hour bucket of event time, side by side."""
    width = config.METRICS_WINDOW_SECONDS
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    names = ("txn_count", "total_amount", "validated_count", "validated_amount", "high_spend_count", "travel_count", "late_count")

    def part(output: outputs.Output, **figures) -> DataFrame:
        start = F.col("window_start") if output is outputs.INGRESS_TOTALS else bucket_start("event_time", width).alias("window_start")
        rest = {n: F.lit(0).cast(config.EXACT_SUM_TYPE) if n.endswith("amount") else none for n in names}
        return outputs.read_output(spark, folder, output).select(start, *[c.alias(n) for n, c in (rest | figures).items()])

    is_rule = lambda rule: F.when(F.col("fraud_type") == rule, one).otherwise(none)
    parts = [
        part(outputs.INGRESS_TOTALS, txn_count=F.col("txn_count"), total_amount=F.col("total_amount").cast(config.EXACT_SUM_TYPE)),
        part(outputs.WAREHOUSE, validated_count=one, validated_amount=exact_amount("amount")),
        part(outputs.ALERTS, high_spend_count=is_rule(config.HIGH_SPEND), travel_count=is_rule(config.IMPOSSIBLE_TRAVEL)),
        part(outputs.LATE_ROWS, late_count=one),
    ]
    both = parts[0]
    for more in parts[1:]:
        both = both.unionByName(more)
    figure = lambda n: round_half_up(F.sum(n)).cast(config.MONEY_TYPE) if n.endswith("amount") else F.sum(n)
    sums = both.groupBy("window_start").agg(*[figure(n).alias(n) for n in names])
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(width * 1_000_000))
    return sums.select("window_start", end.alias("window_end"), *names)


def stream_monitor(spark: SparkSession, data_dir: str, span_seconds: int = DAY) -> DataFrame:
    """The whole streaming job: one reading of the topic fills the alert sink, the warehouse,
    the totals log and the side table of late rows. Returns the control figures per bucket."""
    return control_figures(spark, _replayed(spark, data_dir, span_seconds, *MONITORED))
