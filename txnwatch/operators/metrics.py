"""Ingress totals per 6-hour event-time bucket and the append-only totals log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch import config
from txnwatch.functions.money import exact_amount, to_cents
from txnwatch.functions.time import bucket_start, ts_lit, utc

MICROS = 1_000_000
TOTALS = ["window_start", "window_end", "total_amount", "txn_count", "updated_at"]


def _end(start: str, seconds: int) -> F.Column:
    return F.timestamp_micros(F.unix_micros(F.col(start)) + F.lit(seconds * MICROS))


def ingress_totals(tx: DataFrame, updated_at, window_seconds: int = config.METRICS_WINDOW_SECONDS) -> DataFrame:
    """Amount total and row count per bucket with rows, fraud included.

    Null amounts count as rows but add nothing, as do NaN and infinities. The
    sum is exact (8 decimals) and rounded half up to cents. A total that the sink's money
    type cannot hold is null; ``oversized_totals`` reports such buckets.
    """
    return (
        tx.withColumn("window_start", bucket_start("event_time", window_seconds))
        .groupBy("window_start")
        .agg(F.sum(exact_amount("amount")).alias("total"), F.count(F.lit(1)).alias("txn_count"))
        .select(
            "window_start",
            _end("window_start", window_seconds).alias("window_end"),
            to_cents(F.coalesce(F.col("total"), F.lit(0))).alias("total_amount"),
            F.col("txn_count").cast("bigint").alias("txn_count"),
            ts_lit(updated_at).alias("updated_at"),
        )
    )


def oversized_totals(tx: DataFrame, window_seconds: int = config.METRICS_WINDOW_SECONDS) -> DataFrame:
    """Buckets whose total does not fit the totals log, with the exact total, and rows whose
    amount is too large for any total, each with the reason."""
    large = F.when(F.col("amount").isNotNull() & ~F.isnan("amount") & exact_amount("amount").isNull(), F.lit(1))
    sums = tx.groupBy(bucket_start("event_time", window_seconds).alias("window_start")).agg(
        F.sum(exact_amount("amount")).alias("exact_total"), F.count(large).alias("amounts_left_out")
    )
    reason = F.when(F.col("amounts_left_out") > 0, "amount_too_large").when(F.col("exact_total").isNotNull() & to_cents("exact_total").isNull(), "total_too_large")
    return sums.withColumn("reason", reason).where("reason is not null")


def latest_bucket_totals(log: DataFrame) -> DataFrame:
    """Current value of each bucket: the newest row (updated_at, then metric_id).

    An aggregate (``max_by``), not a window, so each task keeps one candidate
    per bucket before the shuffle.
    """
    cols = ["metric_id", "window_start", "window_end", "total_amount", "txn_count", "updated_at"]
    newest = log.groupBy("window_start", "window_end").agg(
        F.max_by(F.struct(*cols), F.struct("updated_at", "metric_id")).alias("r")
    )
    return newest.select(*[F.col("r").getField(c).alias(c) for c in cols])


def period_buckets(
    spark: SparkSession, start, end, window_seconds: int = config.METRICS_WINDOW_SECONDS
) -> DataFrame:
    """The buckets [b, b + window) tiling the period [start, end)."""
    s, e = utc(start), utc(end)
    step = F.expr(f"make_dt_interval(0, 0, 0, {window_seconds})")
    first = ts_lit(s)
    last = F.timestamp_micros(F.unix_micros(ts_lit(e)) - F.lit(window_seconds * MICROS))
    return (
        spark.range(1)
        .select(F.explode(F.sequence(first, last, step)).alias("window_start"))
        .where(F.col("window_start") < ts_lit(e))
        .select("window_start", _end("window_start", window_seconds).alias("window_end"))
    )


def missing_buckets(buckets: DataFrame, log: DataFrame) -> DataFrame:
    """Buckets with no totals row for exactly their bounds."""
    present = log.select("window_start", "window_end")
    return buckets.join(present, ["window_start", "window_end"], "left_anti")


def upsert_bucket_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per bucket: the incoming row where there is one, else the stored one."""
    incoming = incoming.select(*TOTALS)
    kept = stored.select(*TOTALS).join(incoming.select("window_start", "window_end"), ["window_start", "window_end"], "left_anti")
    return incoming.unionByName(kept)
