"""Reconciliation and fraud-by-category reports, and their CSV lines.

Both reports take ``as_of`` explicitly, so any run time (or a whole period)
can be reproduced; the schedule only chooses the value.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch import config
from txnwatch.functions.money import exact_amount, round_half_up
from txnwatch.functions.text import csv_field, money_text
from txnwatch.functions.time import bucket_start, file_stamp, iso_utc_text, last_completed_bucket, ts_lit, utc
from txnwatch.operators.metrics import latest_bucket_totals, period_buckets
from txnwatch.operators.warehouse import in_time_range

RECONCILIATION_COLUMNS = ["window_start", "window_end", "total_ingress_amount", "validated_amount", "difference"]


def reconcile(
    spark: SparkSession,
    totals_log: DataFrame,
    warehouse: DataFrame,
    start,
    end,
    window_seconds: int = config.METRICS_WINDOW_SECONDS,
    with_presence: bool = False,
) -> DataFrame:
    """One row per bucket of [start, end): ingress total vs validated warehouse total.

    Ingress is the newest totals row for exactly the bucket's bounds, else 0.
    Validated is the exact sum of stored warehouse rows in [start, end),
    repeated rows included, else 0. difference = ingress - validated, from
    unrounded values; all three are rounded half up to cents.
    """
    buckets = period_buckets(spark, start, end, window_seconds)
    ingress = latest_bucket_totals(totals_log).select(
        "window_start", "window_end", F.col("total_amount").alias("ingress")
    )
    stored = (
        in_time_range(warehouse, start, end)
        .withColumn("window_start", bucket_start("event_time", window_seconds))
        .groupBy("window_start")
        .agg(F.sum(exact_amount("amount")).alias("validated"))
    )
    j = buckets.join(ingress, ["window_start", "window_end"], "left").join(stored, "window_start", "left")
    ingress_amt = F.coalesce(F.col("ingress").cast(config.EXACT_SUM_TYPE), F.lit(0).cast(config.EXACT_SUM_TYPE))
    validated_amt = F.coalesce(F.col("validated"), F.lit(0).cast(config.EXACT_SUM_TYPE))
    cols = [
        iso_utc_text("window_start").alias("window_start"),
        iso_utc_text("window_end").alias("window_end"),
        round_half_up(ingress_amt).cast("double").alias("total_ingress_amount"),
        round_half_up(validated_amt).cast("double").alias("validated_amount"),
        round_half_up(ingress_amt - validated_amt).cast("double").alias("difference"),
    ]
    if with_presence:
        cols.append(F.col("ingress").isNotNull().alias("ingress_present"))
    return j.select(*cols)


def reconciliation_report(
    spark: SparkSession,
    totals_log: DataFrame,
    warehouse: DataFrame,
    as_of,
    window_seconds: int = config.METRICS_WINDOW_SECONDS,
) -> DataFrame:
    """The scheduled report: the last completed bucket before ``as_of``, always one row."""
    start, end = last_completed_bucket(as_of, window_seconds)
    return reconcile(spark, totals_log, warehouse, start, end, window_seconds)


def reconcile_period(
    spark: SparkSession,
    totals_log: DataFrame,
    warehouse: DataFrame,
    start,
    end,
    window_seconds: int = config.METRICS_WINDOW_SECONDS,
) -> DataFrame:
    """Backfill: the reconciliation for every bucket of [start, end), with ``ingress_present``."""
    return reconcile(spark, totals_log, warehouse, start, end, window_seconds, with_presence=True)


def _category_totals(alerts: DataFrame, keys: list) -> DataFrame:
    return alerts.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("fraud_count"),
        F.coalesce(F.sum(F.col("amount").cast(config.EXACT_SUM_TYPE)), F.lit(0)).cast("double").alias("fraud_amount"),
    )


def fraud_by_category(
    alerts: DataFrame,
    as_of,
    lookback_seconds: int = config.CATEGORY_LOOKBACK_SECONDS,
    until=None,
) -> DataFrame:
    """Alert count and amount per merchant category for alerts with
    event_time >= as_of - lookback (no upper bound unless ``until``).

    Counts alerts, not transactions: replays and a transaction alerted under
    both rules count each time. Ordered by count, then amount, descending.
    """
    since = F.timestamp_micros(F.unix_micros(ts_lit(as_of)) - F.lit(lookback_seconds * 1_000_000))
    rows = alerts.where(F.col("event_time") >= since)
    if until is not None:
        rows = rows.where(F.col("event_time") < ts_lit(until))
    return _category_totals(rows, ["merchant_category"]).orderBy(
        F.desc("fraud_count"), F.desc("fraud_amount"), F.asc_nulls_last("merchant_category")
    )


def fraud_by_category_daily(alerts: DataFrame, first_day, last_day) -> DataFrame:
    """Backfill: the category report per UTC day with a closed 24-hour window."""
    start = utc(first_day)
    end = utc(last_day) + timedelta(days=1)
    rows = alerts.where((F.col("event_time") >= ts_lit(start)) & (F.col("event_time") < ts_lit(end)))
    rows = rows.withColumn("report_date", F.to_date(bucket_start("event_time", 86400)))
    return _category_totals(rows, ["report_date", "merchant_category"]).select(
        "report_date", "merchant_category", "fraud_count", "fraud_amount"
    )


# Report files.


def reconciliation_file_name(as_of, window_seconds: int = config.METRICS_WINDOW_SECONDS) -> str:
    start, end = last_completed_bucket(as_of, window_seconds)
    return f"reconciliation_{start.strftime('%Y%m%dT%H%M%SZ')}_{end.strftime('%Y%m%dT%H%M%SZ')}.csv"


def category_file_name(as_of) -> str:
    return f"fraud_by_category_{utc(as_of).date().isoformat()}.csv"


def _lines(spark: SparkSession, file_name: str, header: str, body: DataFrame) -> DataFrame:
    """Header line plus ``body`` (columns ``ord`` and ``line``) numbered from 2."""
    head = spark.range(1).select(F.lit(1).alias("line_no"), F.lit(header).alias("line"))
    numbered = body.select(
        (F.row_number().over(Window.orderBy("ord")) + 1).cast("int").alias("line_no"), "line"
    )
    return head.unionByName(numbered).select(
        F.lit(file_name).alias("file_name"), F.col("line_no").cast("int").alias("line_no"), "line"
    )


def reconciliation_lines(spark: SparkSession, report: DataFrame, file_name: str) -> DataFrame:
    """CSV lines of the reconciliation: header, then one unquoted row."""
    body = report.select(
        F.lit(0).alias("ord"),
        F.concat_ws(
            ",",
            "window_start",
            "window_end",
            money_text("total_ingress_amount"),
            money_text("validated_amount"),
            money_text("difference"),
        ).alias("line"),
    )
    return _lines(spark, file_name, ",".join(RECONCILIATION_COLUMNS), body)


def category_lines(spark: SparkSession, report: DataFrame, file_name: str) -> DataFrame:
    """CSV lines of the category report in report order; the header alone when empty.

    The report has one row per category, so numbering its lines in one
    ordered window is cheap.
    """
    ordered = report.select(
        F.struct(
            (-F.col("fraud_count")).alias("a"),
            (-F.col("fraud_amount")).alias("b"),
            F.col("merchant_category").alias("c"),
        ).alias("ord"),
        F.concat_ws(
            ",",
            csv_field("merchant_category"),
            F.col("fraud_count").cast("string"),
            money_text("fraud_amount"),
        ).alias("line"),
    )
    return _lines(spark, file_name, "merchant_category,fraud_count,fraud_amount", ordered)


__all__ = [
    "category_file_name",
    "category_lines",
    "file_stamp",
    "fraud_by_category",
    "fraud_by_category_daily",
    "reconcile",
    "reconcile_period",
    "reconciliation_file_name",
    "reconciliation_lines",
    "reconciliation_report",
]
