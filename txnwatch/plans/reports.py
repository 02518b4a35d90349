"""Report and monitoring jobs over the stored sinks: ``bucket_totals``,
``validated_txns`` and ``alert_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch import config, schemas
from txnwatch.operators import alert_table, metrics, rules
from txnwatch.operators import reports as ops
from txnwatch.plans import common
from txnwatch.plans.rules import DEFAULT_DETECTED_AT
from txnwatch.session import pin_utc, run_dir
from txnwatch.sources.files import write_single_text_file
from txnwatch.sources.warehouse import read_warehouse

# Default run times and periods for the stored February sinks.
RECONCILIATION_AS_OF = "2026-02-15T09:41:00Z"
CATEGORY_AS_OF = "2026-02-20T12:00:00Z"
SCHEDULED_AS_OF = "2026-02-20T12:00:00Z"
PERIOD_START = "2026-02-01T00:00:00Z"
PERIOD_END = "2026-03-01T00:00:00Z"


def _warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_warehouse(spark, common.validated_table_path(data_dir))


def _reconciliation(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    return ops.reconciliation_report(spark, common.bucket_totals(spark, data_dir), _warehouse(spark, data_dir), as_of)


def _write_lines(spark: SparkSession, lines: DataFrame, reports_dir: str, file_name: str) -> DataFrame:
    """Write report lines as one file and return them (from a persisted copy)."""
    lines.write.mode("overwrite").parquet(f"{reports_dir}/_lines/{file_name}")
    stored = spark.read.schema(schemas.REPORT_LINES).parquet(f"{reports_dir}/_lines/{file_name}")
    write_single_text_file(stored, reports_dir, file_name)
    return stored


def reconciliation_report(
    spark: SparkSession, data_dir: str, as_of: str = RECONCILIATION_AS_OF, reports_dir: str | None = None
) -> DataFrame:
    """Ingress vs validated totals for the last completed 6-hour bucket, also
    written as reconciliation_<start>_<end>.csv."""
    out = reports_dir or run_dir(spark, "reports")
    report = _reconciliation(spark, data_dir, as_of)
    report.write.mode("overwrite").parquet(f"{out}/_reconciliation")
    report = spark.read.parquet(f"{out}/_reconciliation")
    name = ops.reconciliation_file_name(as_of)
    _write_lines(spark, ops.reconciliation_lines(spark, report, name), out, name)
    return report


def reconcile_backfill(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """The reconciliation for every 6-hour bucket of a period, with ``ingress_present``."""
    return ops.reconcile_period(spark, common.bucket_totals(spark, data_dir), _warehouse(spark, data_dir), start, end)


def reconciliation_csv(
    spark: SparkSession, data_dir: str, as_of: str = RECONCILIATION_AS_OF, reports_dir: str | None = None
) -> DataFrame:
    """Lines of the reconciliation file, as written."""
    out = reports_dir or run_dir(spark, "reports")
    name = ops.reconciliation_file_name(as_of)
    return _write_lines(spark, ops.reconciliation_lines(spark, _reconciliation(spark, data_dir, as_of), name), out, name)


def category_report(
    spark: SparkSession, data_dir: str, as_of: str = CATEGORY_AS_OF, reports_dir: str | None = None
) -> DataFrame:
    """Alert count and amount per category over the 24 hours before ``as_of``,
    also written as fraud_by_category_<date>.csv."""
    out = reports_dir or run_dir(spark, "reports")
    report = ops.fraud_by_category(common.alert_log(spark, data_dir), as_of)
    name = ops.category_file_name(as_of)
    _write_lines(spark, ops.category_lines(spark, report, name), out, name)
    return report


def category_report_backfill(
    spark: SparkSession, data_dir: str, first_day: str = "2026-02-01", last_day: str = "2026-02-28"
) -> DataFrame:
    """The category report for each UTC day of a period, closed 24-hour windows."""
    return ops.fraud_by_category_daily(common.alert_log(spark, data_dir), first_day, last_day)


def category_csv(
    spark: SparkSession, data_dir: str, as_of: str = CATEGORY_AS_OF, reports_dir: str | None = None
) -> DataFrame:
    """Lines of the category file, as written."""
    out = reports_dir or run_dir(spark, "reports")
    name = ops.category_file_name(as_of)
    report = ops.fraud_by_category(common.alert_log(spark, data_dir), as_of)
    return _write_lines(spark, ops.category_lines(spark, report, name), out, name)


def six_hour_reports(
    spark: SparkSession, data_dir: str, as_of: str = SCHEDULED_AS_OF, reports_dir: str | None = None
) -> DataFrame:
    """The scheduled run: reconciliation first, the category report only after it
    succeeded; returns the lines of both files."""
    out = reports_dir or run_dir(spark, "reports")
    first = reconciliation_csv(spark, data_dir, as_of, out)
    second = category_csv(spark, data_dir, as_of, out)
    return first.unionByName(second)


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts per rule."""
    return alert_table.counts_by_rule(common.alert_log(spark, data_dir))


def latest_alerts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most recently detected stored alerts."""
    return alert_table.latest(common.alert_log(spark, data_dir), k)


def latest_bucket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of each 6-hour bucket from the append-only totals log."""
    return metrics.latest_bucket_totals(common.bucket_totals(spark, data_dir))


def missing_buckets(spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Buckets of a period with no totals row."""
    buckets = metrics.period_buckets(spark, start, end)
    return metrics.missing_buckets(buckets, common.bucket_totals(spark, data_dir))


def alert_log_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert table as one row per (txn_id, fraud_type), first insertion kept."""
    return alert_table.first_inserted(common.alert_log(spark, data_dir))


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investigators' list: alerts of a user at most ten minutes apart, as one case."""
    return alert_table.cases(alert_log_dedupe(spark, data_dir))


def fraud_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transactions that raised an alert, per day and merchant category."""
    return alert_table.fraud_rates(_warehouse(spark, data_dir), common.alert_log(spark, data_dir))


def alert_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts failing a check, one row per failed check."""
    return alert_table.audit(common.alert_log(spark, data_dir))


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection latency quantiles per rule."""
    return alert_table.latency(common.alert_log(spark, data_dir))


def alert_sink_merge(
    spark: SparkSession, data_dir: str, detected_at: str = DEFAULT_DETECTED_AT, out_dir: str | None = None
) -> DataFrame:
    """Merge the new alert feed into the stored alert table, keyed by (txn_id, fraud_type).

    The merged table is written as a new version and returned from it.
    """
    out = out_dir or run_dir(spark, "alert-merge")
    stored = alert_table.first_inserted(common.alert_log(spark, data_dir))
    checked = rules.check_alert_rows(rules.fraud_alerts(common.tx(spark, data_dir), detected_at))
    incoming = checked.where(checked.reject_column.isNull()).select(*config.ALERT_COLUMNS)
    alert_table.merge_new(stored, incoming).write.mode("overwrite").parquet(f"{out}/alert_log")
    return spark.read.schema(schemas.ALERT_LOG).parquet(f"{out}/alert_log")
