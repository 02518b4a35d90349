"""Laws that tie the jobs together."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.batch_cases import edge_messages
from txnwatch.operators import ingest, rules, warehouse
from txnwatch.plans import common
from txnwatch.plans import warehouse as warehouse_jobs
from txnwatch.session import run_dir
from txnwatch.streaming import outputs, replay


def test_reconciliation_difference_is_the_high_spend_total(spark, sf001):
    rows = warehouse_jobs.message_reconciliation(spark, sf001).collect()
    assert rows and all(r.difference == r.high_spend_amount for r in rows)


def test_interval_travel_contains_tumbling_travel(spark, sf001):
    tx = common.tx(spark, sf001)
    tumbling = rules.travel_tumbling(tx).where(F.col("country").isNotNull()).select("txn_id")
    interval = rules.travel_interval(tx).select("txn_id")
    assert tumbling.exceptAll(interval).count() == 0


def test_validated_high_spend_and_null_amounts_partition_tx(spark, sf001):
    tx = common.tx(spark, sf001)
    parts = (
        warehouse.validated(tx).count()
        + rules.high_spend(tx).count()
        + tx.where(F.col("amount").isNull()).count()
    )
    assert parts == tx.count()


def test_stream_alerts_equal_batch_alerts_on_one_batch(spark):
    messages = edge_messages(spark)
    batch = rules.fraud_alerts(ingest.transactions(messages), "2026-01-30T12:00:00Z")
    out = run_dir(spark, "one-batch-stream")
    replay.land(messages, f"{out}/topic")
    outputs.start(replay.read_stream(spark, f"{out}/topic"), out, [outputs.ALERTS]).awaitTermination()
    outputs.finish(spark, out, [outputs.ALERTS])
    stream = outputs.read_output(spark, out, outputs.ALERTS)
    key = ["txn_id", "event_time", "amount", "fraud_type"]
    assert sorted(tuple(r) for r in stream.select(*key).collect()) == sorted(
        tuple(r) for r in batch.select(*key).collect()
    )
