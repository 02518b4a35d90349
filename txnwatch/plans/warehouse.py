"""Warehouse and ingress-totals jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch import config, schemas
from txnwatch.functions.money import exact_amount, round_half_up
from txnwatch.functions.time import bucket_start
from txnwatch.operators import metrics, rules
from txnwatch.operators import reports as report_ops
from txnwatch.operators import warehouse as wh
from txnwatch.plans import common
from txnwatch.plans.rules import DEFAULT_DETECTED_AT
from txnwatch.session import pin_utc, run_dir
from txnwatch.sources.sinks import append_parquet
from txnwatch.sources.warehouse import range_scan, read_warehouse, write_warehouse


def validated_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Non-high-spend transactions written to the date/hour partitioned warehouse."""
    out = out_dir or run_dir(spark, "warehouse")
    write_warehouse(wh.validated(common.tx(spark, data_dir)), f"{out}/validated")
    return read_warehouse(spark, f"{out}/validated")


def validated_all_fraud(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Warehouse option keeping travel-flagged transactions out as well."""
    out = out_dir or run_dir(spark, "warehouse-all-fraud")
    tx = common.tx(spark, data_dir)
    travel_ids = rules.travel_tumbling(tx).select("txn_id")
    write_warehouse(wh.validated(tx, exclude_txn_ids=travel_ids), f"{out}/validated")
    return read_warehouse(spark, f"{out}/validated")


def ingress_totals(
    spark: SparkSession, data_dir: str, updated_at: str = DEFAULT_DETECTED_AT, out_dir: str | None = None
) -> DataFrame:
    """Amount total and count per 6-hour bucket, appended to the totals sink.

    Buckets with amounts or a total too large for it are written to ``total_rejects`` as well.
    """
    out = out_dir or run_dir(spark, "ingress-totals")
    tx = common.tx(spark, data_dir)
    append_parquet(metrics.ingress_totals(tx, updated_at), f"{out}/bucket_totals")
    append_parquet(metrics.oversized_totals(tx), f"{out}/total_rejects")
    return spark.read.schema(schemas.BUCKET_TOTALS).parquet(f"{out}/bucket_totals")


def message_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 6-hour bucket from raw messages: ingress, validated and high-spend totals.

    One aggregate with conditional sums; the difference always equals the
    high-spend total.
    """
    tx = common.tx(spark, data_dir)
    amt = exact_amount("amount")
    threshold = F.lit(config.HIGH_SPEND_THRESHOLD)
    zero = F.lit(0).cast(config.EXACT_SUM_TYPE)
    w = config.METRICS_WINDOW_SECONDS
    sums = (
        tx.withColumn("window_start", bucket_start("event_time", w))
        .groupBy("window_start")
        .agg(
            F.coalesce(F.sum(amt), zero).alias("ingress"),
            F.coalesce(F.sum(F.when(F.col("amount") <= threshold, amt)), zero).alias("validated"),
            F.coalesce(F.sum(F.when(F.col("amount") > threshold, amt)), zero).alias("high_spend"),
            F.count(F.lit(1)).alias("txn_count"),
        )
    )
    return sums.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(w * 1_000_000)).alias("window_end"),
        round_half_up("ingress").cast("double").alias("total_ingress_amount"),
        round_half_up("validated").cast("double").alias("validated_amount"),
        round_half_up(F.col("ingress") - F.col("validated")).cast("double").alias("difference"),
        round_half_up("high_spend").cast("double").alias("high_spend_amount"),
        F.col("txn_count").cast("bigint").alias("txn_count"),
    )


def message_category_report(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2026-03-20T12:00:00Z",
    detected_at: str = DEFAULT_DETECTED_AT,
) -> DataFrame:
    """Category report over the alert feed computed from the raw topic."""
    alerts = rules.fraud_alerts(common.tx(spark, data_dir), detected_at)
    return report_ops.fraud_by_category(alerts, as_of)


def warehouse_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: str = "2026-02-10T00:00:00Z",
    end: str = "2026-02-11T00:00:00Z",
) -> DataFrame:
    """Stored warehouse rows with start <= event_time < end, pruning date partitions."""
    pin_utc(spark)
    return range_scan(spark, common.validated_table_path(data_dir), start, end)


def warehouse_compact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the warehouse as few large files per (date, hour), rows stored twice dropped.

    The compacted copy is written to a new folder; readers switch to it only
    once it is complete, and the old files stay untouched.
    """
    pin_utc(spark)
    out = out_dir or run_dir(spark, "compact")
    stored = read_warehouse(spark, common.validated_table_path(data_dir))
    write_warehouse(wh.distinct_rows(stored), f"{out}/validated")
    return read_warehouse(spark, f"{out}/validated")


def warehouse_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (date, hour): rows, rows stored twice, amount total, misplaced rows."""
    pin_utc(spark)
    return wh.partition_audit(read_warehouse(spark, common.validated_table_path(data_dir)))


def bucket_totals_upsert(
    spark: SparkSession, data_dir: str, updated_at: str = DEFAULT_DETECTED_AT, out_dir: str | None = None
) -> DataFrame:
    """Merge newly computed bucket totals over the stored current values.

    The merged table is written as a new version and returned from it.
    """
    out = out_dir or run_dir(spark, "totals-upsert")
    stored = metrics.latest_bucket_totals(common.bucket_totals(spark, data_dir))
    incoming = metrics.ingress_totals(common.tx(spark, data_dir), updated_at)
    metrics.upsert_bucket_totals(stored, incoming).write.mode("overwrite").parquet(f"{out}/bucket_totals")
    return spark.read.schema(schemas.BUCKET_TOTALS).parquet(f"{out}/bucket_totals")
