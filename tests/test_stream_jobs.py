"""Whole stream jobs over a tiny made-up topic table: landing, one span per
micro-batch, restart from a checkpoint, the four-output monitor, rejects."""

from __future__ import annotations

import os
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.stream_cases import stream_messages
from txnwatch import schemas
from txnwatch.plans import common, streams
from txnwatch.session import run_dir
from txnwatch.streaming import outputs, replay


@pytest.fixture(scope="module")
def topic_dir(spark):
    """A data folder holding only ``txn_messages``: the six-batch stream plus
    two made-up bad messages (not JSON, and dated a day after arrival)."""
    folder = tempfile.mkdtemp(prefix="stream-jobs-")
    msgs = stream_messages(spark)
    first = msgs.agg(F.min("broker_time")).first()[0]
    bad = spark.createDataFrame(
        [
            (1, 0, first + timedelta(seconds=30), b"ping"),
            (
                1,
                1,
                first + timedelta(seconds=40),
                b'{"txn_id":"z","user_id":"u5","event_time":"2026-02-01T12:00:00Z","amount":1.0,"country":"US"}',
            ),
        ],
        schemas.MESSAGES,
    )
    msgs.unionByName(bad).coalesce(1).write.parquet(os.path.join(folder, "txn_messages.parquet"))
    return folder


def ids(df) -> list:
    return sorted(r.txn_id for r in df.select("txn_id").collect())


SPAN = 600  # one made-up batch per micro-batch


@pytest.fixture(scope="module")
def sinks_of_one_run(spark, topic_dir):
    """Every output, filled by one reading of the topic."""
    folder = run_dir(spark, "all-outputs")
    wanted = (
        *streams.MONITORED, outputs.REJECTS, outputs.HIGH_SPEND_ALERTS, outputs.MICRO_BATCH_ALERTS,
        outputs.TRAVEL_INTERVAL_ALERTS, outputs.WAREHOUSE_ALL_FRAUD,
    )
    replay.land(common.messages(spark, topic_dir), f"{folder}/topic", SPAN)
    streams.run_stream(spark, folder, *wanted)
    outputs.finish(spark, folder, wanted)
    return folder


def test_every_output(spark, sinks_of_one_run):
    read = lambda output: outputs.read_output(spark, sinks_of_one_run, output)
    assert ids(read(outputs.TRANSACTIONS)) == ["a", "a", "b", "c", "d", "e", "f"]
    assert ids(read(outputs.WAREHOUSE)) == ["a", "a", "b", "c", "d", "e", "f"]
    assert ids(read(outputs.WAREHOUSE_ALL_FRAUD)) == ["a", "c", "d", "e", "f"]
    assert ids(read(outputs.LATE_ROWS)) == ["late"]
    assert ids(read(outputs.ALERTS)) == ids(read(outputs.TRAVEL_INTERVAL_ALERTS)) == ["a", "b"]
    assert read(outputs.MICRO_BATCH_ALERTS).count() == read(outputs.HIGH_SPEND_ALERTS).count() == 0
    assert sorted((r.msg_offset, r.reason) for r in read(outputs.REJECTS).collect()) == [(0, "not_json"), (1, "future_dated")]
    assert {r.window_start.hour: r.txn_count for r in read(outputs.INGRESS_TOTALS).collect()} == {12: 6, 18: 1}


def test_control_figures(spark, sinks_of_one_run):
    got = {r.window_start.hour: tuple(r)[2:] for r in streams.control_figures(spark, sinks_of_one_run).collect()}
    assert got == {12: (6, 60, 6, 60, 0, 2, 1), 18: (1, 10, 1, 10, 0, 0, 0)}


def test_resumed_run_equals_uninterrupted_run(spark, topic_dir, sinks_of_one_run):
    def key(df):
        return sorted((r.txn_id, r.event_time, r.fraud_type) for r in df.collect())

    whole = outputs.read_output(spark, sinks_of_one_run, outputs.ALERTS)
    assert key(streams.stream_resume(spark, topic_dir, SPAN, stop="2026-01-31T00:10:00Z")) == key(whole)


def test_unbounded_dedupe(spark, topic_dir):
    assert ids(streams.stream_dedupe_unbounded(spark, topic_dir, SPAN)) == ["a", "b", "c", "d", "e", "f"]


def test_monitor_job(spark, topic_dir):
    assert sum(r.txn_count for r in streams.stream_monitor(spark, topic_dir).collect()) == 7
