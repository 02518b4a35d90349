"""Rule and alert jobs over the transactions decoded from ``txn_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch import config, schemas
from txnwatch.operators import rules
from txnwatch.plans import common
from txnwatch.session import run_dir
from txnwatch.sources.sinks import append_parquet, split_checked

# Detection time stamped on alerts by the batch runs of the stored March topic.
DEFAULT_DETECTED_AT = "2026-04-01T00:00:00Z"


def high_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with amount strictly above 5000."""
    return rules.high_spend(common.tx(spark, data_dir), config.HIGH_SPEND_THRESHOLD)


def suspect_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, 10-minute bucket) groups with two or more countries."""
    return rules.suspect_windows(common.tx(spark, data_dir))


def suspect_windows_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch form of suspect windows: estimated distinct countries above one."""
    return rules.suspect_windows_sketch(common.tx(spark, data_dir))


def travel_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction of a suspect (user, 10-minute bucket) group."""
    return rules.travel_tumbling(common.tx(spark, data_dir))


def travel_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with a same-user, other-country transaction within 10 minutes either way."""
    return rules.travel_interval(common.tx(spark, data_dir))


def travel_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose user's previous transaction was in another country at most 10 minutes before."""
    return rules.travel_hops(common.tx(spark, data_dir))


def _alert_feed(spark: SparkSession, data_dir: str, detected_at: str) -> DataFrame:
    return rules.fraud_alerts(common.tx(spark, data_dir), detected_at)


def _deliver(spark: SparkSession, checked: DataFrame, out: str) -> DataFrame:
    """Write the checked feed once, then append accepted rows to the alert sink
    and rejected rows to the rejects table; returns the checked feed as written."""
    checked.write.mode("overwrite").parquet(f"{out}/feed")
    feed = spark.read.parquet(f"{out}/feed")
    accepted, rejected = split_checked(feed)
    append_parquet(accepted, f"{out}/alert_sink")
    append_parquet(rejected, f"{out}/alert_rejects")
    return feed


def fraud_alerts(
    spark: SparkSession, data_dir: str, detected_at: str = DEFAULT_DETECTED_AT, out_dir: str | None = None
) -> DataFrame:
    """The alert feed (both rules, one row per transaction and rule), delivered to
    the alert sink with sink-breaking rows routed to rejects."""
    out = out_dir or run_dir(spark, "alerts")
    feed = _deliver(spark, rules.check_alert_rows(_alert_feed(spark, data_dir, detected_at)), out)
    return feed.select(*config.ALERT_COLUMNS)


def alert_row_contract(
    spark: SparkSession, data_dir: str, detected_at: str = DEFAULT_DETECTED_AT, out_dir: str | None = None
) -> DataFrame:
    """The alert feed with ``reject_column``: passing rows to the sink, failing rows to rejects."""
    out = out_dir or run_dir(spark, "alert-contract")
    return _deliver(spark, rules.check_alert_rows(_alert_feed(spark, data_dir, detected_at)), out)


def alert_sink_append_file(
    spark: SparkSession, data_dir: str, detected_at: str = DEFAULT_DETECTED_AT, out_dir: str | None = None
) -> DataFrame:
    """The Parquet alert table after one delivery of the feed; rows it refuses are in the rejects table."""
    out = out_dir or run_dir(spark, "alert-sink")
    _deliver(spark, rules.check_alert_rows(_alert_feed(spark, data_dir, detected_at)), out)
    return spark.read.schema(schemas.ALERTS).parquet(f"{out}/alert_sink")


__all__ = [
    "alert_row_contract",
    "alert_sink_append_file",
    "fraud_alerts",
    "high_spend_alerts",
    "suspect_windows",
    "suspect_windows_approx",
    "travel_hops",
    "travel_interval",
    "travel_tumbling",
]
