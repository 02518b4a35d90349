"""Operators checked against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from txnwatch.functions.text import money_text
from txnwatch.operators.ordering import prior_max
from txnwatch.sources.topic import read_stored_topic


def test_prior_max_equals_a_global_running_max(spark):
    rng = random.Random(7)
    base = datetime(2026, 3, 1)
    rows = []
    for i in range(400):
        # Arrivals cluster on a few seconds so slices hold ties and several rows.
        arrival = base + timedelta(seconds=rng.choice([0, 0, 1, 5, 3600, 3601, 7300]), microseconds=rng.randint(0, 3))
        rows.append((rng.randint(0, 2), i, arrival, base + timedelta(minutes=rng.randint(-60, 60))))
    df = spark.createDataFrame(rows, "p int, o long, arrival timestamp, v timestamp")
    got = {(r.p, r.o): r.prior_max for r in prior_max(df, "v", "arrival", ("p", "o")).collect()}
    w = Window.orderBy("arrival", "p", "o").rowsBetween(Window.unboundedPreceding, -1)
    want = {(r.p, r.o): r.m for r in df.select("p", "o", F.max("v").over(w).alias("m")).collect()}
    assert got == want


def test_money_text_is_shortest_round_trip(spark):
    values = [0.0, 5310.0, 14000.01, 0.5, 12345678.9, -3.1, 1999999.99, 10000000.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(money_text("x").alias("t")).collect()]
    assert got == ["0.0", "5310.0", "14000.01", "0.5", "12345678.9", "-3.1", "1999999.99", "10000000.0"]
    assert all(float(t) == v for t, v in zip(got, values))


def test_topic_in_one_row_group_is_read_by_every_core(spark, sf001, tmp_path):
    """Files are split by size, but a row group is read by one task."""
    stored = spark.read.parquet(f"{sf001}/txn_messages.parquet")
    stored.coalesce(1).write.parquet(f"{tmp_path}/txn_messages.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        read = read_stored_topic(spark, str(tmp_path))
        rows = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(rows) == stored.count()
    assert max(rows) * spark.sparkContext.defaultParallelism <= 2 * sum(rows)
