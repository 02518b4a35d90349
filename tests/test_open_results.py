"""Jobs whose exact rows are open: checked by their laws over sf0.01."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from txnwatch import config
from txnwatch.plans import reports, rules
from txnwatch.plans import common


def test_latest_alerts_are_the_newest(spark, sf001):
    got = reports.latest_alerts(spark, sf001).collect()
    assert len(got) == 5
    cutoff = min(r.detected_at for r in got)
    ids = [r.alert_id for r in got]
    newer_left = common.alert_log(spark, sf001).where(~F.col("alert_id").isin(ids) & (F.col("detected_at") > cutoff))
    assert newer_left.count() == 0


def test_alert_latency_within_rank_error(spark, sf001):
    got = {r.fraud_type: r for r in reports.alert_latency(spark, sf001).collect()}
    log = common.alert_log(spark, sf001)
    for fraud_type, row in got.items():
        lat = sorted(
            (r.detected_at - r.event_time).total_seconds()
            for r in log.where(F.col("fraud_type") == fraud_type).collect()
        )
        n = len(lat)
        assert row.n_alerts == n
        assert math.isclose(row.max_seconds, lat[-1], abs_tol=1e-6)
        for q, value in ((0.5, row.p50_seconds), (0.95, row.p95_seconds)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lat) if math.isclose(v, value, abs_tol=1e-6)]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_sketch_matches_exact_suspect_windows(spark, sf001):
    exact = {(r.user_id, r.window_start): r.n_countries for r in rules.suspect_windows(spark, sf001).collect()}
    est = {(r.user_id, r.window_start): r.n_countries_est for r in rules.suspect_windows_approx(spark, sf001).collect()}
    assert set(exact) == set(est)
    for k, n in exact.items():
        if n < 10:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.06 * n


def test_alert_merge_keeps_stored_rows_and_is_idempotent(spark, sf001):
    from txnwatch.operators import alert_table

    merged = reports.alert_sink_merge(spark, sf001)
    stored = alert_table.first_inserted(common.alert_log(spark, sf001))
    top = stored.agg(F.max("alert_id")).first()[0]
    assert merged.select("txn_id", "fraud_type").distinct().count() == merged.count()
    assert_same_rows(merged.where(F.col("alert_id") <= top).collect(), stored.collect(), "stored rows")
    again = alert_table.merge_new(merged, merged.where(F.col("alert_id") > top).drop("alert_id"))
    assert again.count() == merged.count()
