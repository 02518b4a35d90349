"""Replays of some stored days against a plain reading of the rules, cut into micro-batches
of different length, and stopped between two outputs."""

from __future__ import annotations

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from txnwatch import config, schemas
from txnwatch.operators import ingest
from txnwatch.plans import streams
from txnwatch.session import run_dir
from txnwatch.streaming import ingest as ingest_steps
from txnwatch.streaming import outputs, replay

KEYS = list(config.TX_COLUMNS)


@pytest.fixture(scope="module")
def days(spark, sf001):
    """Two days of the stored topic, some messages landed twice."""
    stored = spark.read.schema(schemas.MESSAGES).parquet(os.path.join(sf001, "txn_messages.parquet"))
    messages = stored.where("broker_time >= '2026-03-05' and broker_time < '2026-03-07'")
    return messages.union(messages.where("msg_offset % 50 = 0"))


@pytest.fixture(scope="module")
def expected(days):
    """(kept rows, late rows), message by message."""
    minutes = lambda n: timedelta(minutes=n)
    rows = [r for r in ingest.parse(days).collect() if r.event_time - r.broker_time <= minutes(10)]
    rows.sort(key=lambda r: (r.broker_time, r.topic_partition, r.msg_offset))
    kept, late, seen, last = [], [], None, {}
    for r in rows:
        if seen is not None and r.event_time < seen - minutes(15):
            late.append(r)
        elif seen is None or r.txn_id not in last or last[r.txn_id] < seen - minutes(30):
            kept.append(r)
            last[r.txn_id] = max(r.event_time, last.get(r.txn_id, r.event_time))
        seen = r.event_time if seen is None else max(seen, r.event_time)
    return kept, late


def travel(kept):
    """Rows of (user, 10-minute bucket) groups with two countries."""
    group = lambda r: (r.user_id, int(r.event_time.timestamp()) // 600)
    countries = {}
    for r in kept:
        if r.user_id is not None and r.country is not None:
            countries.setdefault(group(r), set()).add(r.country)
    return [r for r in kept if r.user_id is not None and len(countries.get(group(r), ())) > 1]


def near_travel(kept):
    """Rows with a partner of another country at most ten minutes away."""
    by_user = {}
    for r in kept:
        if r.user_id is not None and r.country is not None:
            by_user.setdefault(r.user_id, []).append(r)
    close = lambda a, b: a.country != b.country and abs(a.event_time - b.event_time) <= timedelta(minutes=10)
    return [r for rows in by_user.values() for r in rows if any(close(r, s) for s in rows)]


def keyed(rows, *more):
    return sorted((str(r.txn_id), r.event_time, *(getattr(r, m) for m in more)) for r in rows)


@pytest.mark.parametrize("span", [12 * 3600, replay.DAY])
def test_every_span_gives_the_rows_of_a_plain_reading(spark, days, expected, span):
    kept, late = expected
    folder = run_dir(spark, "replayed-days")
    replay.land(days, f"{folder}/topic", span)
    wanted = (*streams.MONITORED, outputs.TRAVEL_INTERVAL_ALERTS, outputs.WAREHOUSE_ALL_FRAUD)
    streams.run_stream(spark, folder, *wanted)
    outputs.finish(spark, folder, wanted)
    read = lambda output: outputs.read_output(spark, folder, output).collect()
    assert kept and late
    assert sorted(map(repr, read(outputs.TRANSACTIONS))) == sorted(repr(type(r)(**{c: r[c] for c in KEYS})) for r in kept)
    assert sorted((r.topic_partition, r.msg_offset) for r in read(outputs.LATE_ROWS)) == sorted((r.topic_partition, r.msg_offset) for r in late)
    alerts = read(outputs.ALERTS)
    assert keyed(r for r in alerts if r.fraud_type == config.IMPOSSIBLE_TRAVEL) == keyed(travel(kept))
    assert keyed(r for r in alerts if r.fraud_type == config.HIGH_SPEND) == keyed(r for r in kept if r.amount is not None and not r.amount <= 5000)
    assert keyed(read(outputs.TRAVEL_INTERVAL_ALERTS)) == keyed(near_travel(kept))
    flagged = {(r.txn_id, r.event_time) for r in travel(kept)}
    valid = [r for r in kept if r.amount is not None and r.amount <= 5000]
    assert keyed(read(outputs.WAREHOUSE)) == keyed(valid)
    assert keyed(read(outputs.WAREHOUSE_ALL_FRAUD)) == keyed(r for r in valid if (r.txn_id, r.event_time) not in flagged)
    figures = streams.control_figures(spark, folder).collect()
    assert sum(r.txn_count for r in figures) == len(kept) and sum(r.late_count for r in figures) == len(late)
    assert sum(r.validated_count for r in figures) == len(valid)
    for r in figures:
        nulls = sum(k.amount is None and r.window_start <= k.event_time < r.window_end for k in kept)
        assert r.txn_count == r.validated_count + r.high_spend_count + nulls


def test_stop_between_two_outputs(spark, days):
    """The second output fails once. After a restart both hold every row once."""
    folder, failed = run_dir(spark, "stopped"), []
    replay.land(days, f"{folder}/topic")

    def fails_once(batch, carried):
        if batch.closed_before is not None and not failed:
            failed.append(True)
            raise RuntimeError("made up for the test")
        return outputs.INGRESS_TOTALS.rows(batch, carried)

    weak = outputs.Output("totals", schemas.BUCKET_TOTALS, fails_once, outputs.OPEN_TOTALS)
    wanted = (outputs.TRANSACTIONS, weak)
    with pytest.raises(Exception, match="made up for the test"):
        streams.run_stream(spark, folder, *wanted)
    streams.run_stream(spark, folder, *wanted)
    outputs.finish(spark, folder, wanted)
    rows = outputs.read_output(spark, folder, outputs.TRANSACTIONS)
    totals = outputs.read_output(spark, folder, weak)
    assert failed and rows.count() == rows.dropDuplicates(["txn_id", "event_time"]).count()
    assert totals.count() == totals.select("window_start").distinct().count()
    assert totals.groupBy().sum("txn_count").first()[0] == rows.count()


def test_a_large_span_is_landed_for_many_tasks(spark, sf001, tmp_path):
    """One task reads a row group, so a file that holds a month must have several."""
    stored = spark.read.schema(schemas.MESSAGES).parquet(os.path.join(sf001, "txn_messages.parquet"))
    replay.land(stored, str(tmp_path), 100 * replay.DAY, files_per_span=1)
    groups = [pq.ParquetFile(f).num_row_groups for f in tmp_path.glob("span=*/file=*/*.parquet")]
    assert groups and max(groups) > 1


def test_only_repeated_ids_are_sorted(spark):
    """Ids made up for the test: one stands twice, null stands twice, one was kept before."""
    ids = lambda *names: spark.createDataFrame([(n,) for n in names], "txn_id string")
    once, more = ingest_steps.by_occurrence(ids("a", "b", "b", "c", None, None), ids("c", "d"))
    assert [r.txn_id for r in once.collect()] == ["a"]
    assert sorted(str(r.txn_id) for r in more.collect()) == ["None", "None", "b", "b", "c"]
