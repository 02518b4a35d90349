"""Rule edges on a hand-made batch."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.batch_cases import edge_messages
from txnwatch.operators import ingest, metrics, reports, rules, warehouse


@pytest.fixture(scope="module")
def tx(spark):
    return ingest.transactions(edge_messages(spark)).cache()


def ids(df) -> list:
    return sorted(r.txn_id for r in df.select("txn_id").collect())


def test_parse_drops_bad_time_and_non_json(spark):
    parsed = ingest.parse(edge_messages(spark))
    assert parsed.count() == 13
    assert "t13" not in ids(parsed)


def test_first_arrival_keeps_one_copy(tx):
    assert tx.count() == 12
    assert ids(tx).count("t08") == 1


def test_quarantine_reasons(spark):
    q = {r.msg_offset: r.reason for r in ingest.quarantine(edge_messages(spark)).collect()}
    assert q == {13: "bad_event_time", 14: "not_json"}


def test_high_spend_is_strictly_above(tx):
    assert ids(rules.high_spend(tx)) == ["t06", "t07"]


def test_travel_tumbling_uses_bucket_edges_and_offsets(tx):
    assert ids(rules.travel_tumbling(tx)) == ["t01", "t02", "t07", "t08"]


def test_travel_interval_crosses_bucket_edges(tx):
    assert ids(rules.travel_interval(tx)) == ["t01", "t02", "t03", "t04", "t07", "t08", "t09", "t10"]


def test_alert_feed_has_one_row_per_rule(tx):
    alerts = rules.fraud_alerts(tx, "2026-01-30T12:00:00Z").collect()
    assert len(alerts) == 6
    assert sorted((a.txn_id, a.fraud_type) for a in alerts if a.txn_id == "t07") == [
        ("t07", "HIGH_SPEND"),
        ("t07", "IMPOSSIBLE_TRAVEL"),
    ]


def test_validated_rows(tx):
    assert ids(warehouse.validated(tx)) == ["t01", "t02", "t03", "t04", "t05", "t08", "t09", "t10", "t12"]
    travel = rules.travel_tumbling(tx).select("txn_id")
    assert ids(warehouse.validated(tx, exclude_txn_ids=travel)) == ["t03", "t04", "t05", "t09", "t10", "t12"]


def test_partition_columns(tx):
    row = warehouse.validated(tx).where("txn_id = 't08'").first()
    assert (row.date, row.hour) == ("2026-01-30", 2)


def test_ingress_totals(tx):
    got = {
        r.window_start.hour: (r.total_amount, r.txn_count)
        for r in metrics.ingress_totals(tx, "2026-01-31T00:00:00Z").collect()
    }
    assert got == {0: (Decimal("19310.01"), 11), 6: (Decimal("70.00"), 1)}


def test_category_report_counts_alerts(spark, tx):
    alerts = rules.fraud_alerts(tx, "2026-01-30T12:00:00Z")
    got = [tuple(r) for r in reports.fraud_by_category(alerts, "2026-01-30T06:00:00Z").collect()]
    assert got == [
        ("travel", 2, 18000.0),
        ("electronics", 1, 5000.01),
        ("grocery", 1, 100.0),
        ("fuel", 1, 50.0),
        ("gaming", 1, 10.0),
    ]


def test_travel_hops_pairs_previous_transaction(tx):
    hops = {(r.prev_txn_id, r.txn_id): r.gap_seconds for r in rules.travel_hops(tx).collect()}
    assert hops[("t03", "t04")] == 30.0
    assert hops[("t09", "t10")] == 600.0
    assert ("t01", "t02") in hops and ("t07", "t08") in hops


def test_reconciliation_of_the_batch(spark, tx):
    alerts_free = warehouse.validated(tx)
    log = metrics.ingress_totals(tx, "2026-01-30T06:30:00Z").selectExpr("1 AS metric_id", "*")
    # A made-up older row with another total for the same bucket: the newest row wins.
    older = log.selectExpr(
        "0 AS metric_id", "window_start", "window_end", "CAST(1 AS DECIMAL(18,2)) AS total_amount",
        "txn_count", "updated_at - INTERVAL 1 HOUR AS updated_at",
    )
    row = reports.reconciliation_report(spark, log.unionByName(older), alerts_free, "2026-01-30T06:00:00Z").first()
    assert tuple(row) == ("2026-01-30T00:00:00Z", "2026-01-30T06:00:00Z", 19310.01, 5310.0, 14000.01)


def test_reconciliation_without_data_is_one_zero_row(spark, tx):
    empty_log = metrics.ingress_totals(tx, "2026-01-31T00:00:00Z").selectExpr("1 AS metric_id", "*").limit(0)
    row = reports.reconciliation_report(spark, empty_log, warehouse.validated(tx).limit(0), "2026-02-01T03:00:00Z")
    assert [tuple(r) for r in row.collect()] == [("2026-01-31T18:00:00Z", "2026-02-01T00:00:00Z", 0.0, 0.0, 0.0)]
