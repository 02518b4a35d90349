"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch import schemas
from txnwatch.operators import ingest
from txnwatch.session import pin_utc
from txnwatch.sources.tables import read_table
from txnwatch.sources.topic import read_stored_topic


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_stored_topic(spark, data_dir)


def messages_to_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic as it is stored, for jobs that only deal it out to files before they decode it."""
    pin_utc(spark)
    return read_stored_topic(spark, data_dir, min_partitions=1)


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct message with a usable event time."""
    return ingest.parse(messages(spark, data_dir))


def tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction relation: parsed, first arrival per txn_id."""
    return ingest.transactions(messages(spark, data_dir))


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, "alert_log", schemas.ALERT_LOG)


def bucket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, "bucket_totals", schemas.BUCKET_TOTALS_LOG)


def validated_table_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/validated_txns.parquet"
