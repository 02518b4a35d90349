"""Validated warehouse rows and their health checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch import config
from txnwatch.functions.money import exact_amount, round_half_up
from txnwatch.functions.time import partition_date, partition_hour, ts_lit

TX = list(config.TX_COLUMNS)
WAREHOUSE = list(config.WAREHOUSE_COLUMNS)


def with_partitions(tx: DataFrame) -> DataFrame:
    """Add the Hive partition columns: UTC date (yyyy-MM-dd) and hour (0-23)."""
    return tx.select(*TX, partition_date("event_time").alias("date"), partition_hour("event_time").alias("hour"))


def validated(
    tx: DataFrame,
    threshold: float = config.HIGH_SPEND_THRESHOLD,
    exclude_txn_ids: DataFrame | None = None,
) -> DataFrame:
    """Warehouse rows: transactions whose amount is a number at most ``threshold``.

    Null and NaN amounts are left out; exactly the threshold stays. With
    ``exclude_txn_ids`` (a one-column DataFrame of txn_id, e.g. travel alerts)
    those transactions are kept out too; a null txn_id never matches.
    """
    rows = tx.where(F.col("amount") <= F.lit(float(threshold)))
    if exclude_txn_ids is not None:
        rows = rows.join(exclude_txn_ids.select("txn_id").distinct(), "txn_id", "left_anti")
    return with_partitions(rows)


def in_time_range(rows: DataFrame, start, end) -> DataFrame:
    """Rows with start <= event_time < end, pruning date partitions first.

    The date predicate lets the scan skip partition folders (or row groups, for a
    flat file) before any row is read. It takes in one more day on either side, as
    a row may be filed under the date of its writer's time zone.
    """
    from txnwatch.functions.time import utc

    s, e = utc(start), utc(end)
    first_day = (s - timedelta(days=1)).strftime("%Y-%m-%d")
    last_day = (e + timedelta(days=1)).strftime("%Y-%m-%d")
    return rows.where(
        (F.col("date") >= F.lit(first_day))
        & (F.col("date") <= F.lit(last_day))
        & (F.col("event_time") >= ts_lit(s))
        & (F.col("event_time") < ts_lit(e))
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Rows stored twice dropped; all nine columns compared, nulls and NaN equal."""
    return rows.select(*WAREHOUSE).dropDuplicates()


def partition_audit(rows: DataFrame) -> DataFrame:
    """Per (date, hour): rows, repeated rows, exact amount total, misplaced rows.

    One aggregate over whole rows (copies combine map-side), then one per
    partition value.
    """
    copies = rows.select(*WAREHOUSE).groupBy(*WAREHOUSE)
    copies = copies.agg(F.count(F.lit(1)).alias("n"), F.sum(exact_amount("amount")).alias("sum"))
    misplaced = (partition_date("event_time") != F.col("date")) | (partition_hour("event_time") != F.col("hour"))
    return (
        copies.groupBy("date", "hour")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.sum("sum").alias("total"),
            F.sum(F.when(misplaced, F.col("n")).otherwise(F.lit(0))).alias("misplaced_rows"),
        )
        .select(
            "date",
            "hour",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("repeated_rows"),
            round_half_up(F.coalesce(F.col("total"), F.lit(0))).cast("double").alias("total_amount"),
            F.col("misplaced_rows").cast("bigint").alias("misplaced_rows"),
        )
    )
