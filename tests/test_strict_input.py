"""Strict decoding, exact sums, reruns and hosts outside UTC. All rows are made up."""

from __future__ import annotations

import os
import subprocess
import sys
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from txnwatch import schemas
from txnwatch.operators import alert_table, ingest, metrics, warehouse
from txnwatch.sources.warehouse import read_warehouse, write_warehouse

WHEN = datetime(2026, 3, 1, 5, 10, tzinfo=timezone.utc)
HEAD = '{"txn_id": "a", "event_time": "2026-03-01T05:10:00Z", "amount": '


@pytest.mark.parametrize(
    ("value", "accepted", "amount"),
    [
        (f'{HEAD}"NaN"}}'.encode(), True, float("nan")),
        (f'{HEAD}"12.5"}}'.encode(), True, None),
        (f'{HEAD}true}}'.encode(), True, None),
        (f'{HEAD}{{"x": 1}}}}'.encode(), True, None),
        (f'{HEAD}1e21, "memo": {{"a": "}} {{"}}}}'.encode(), True, 1e21),
        (HEAD.replace('"', "'").encode() + b"1}", False, None),
        (f"[{HEAD}1}}]".encode(), False, None),
        (f"{HEAD}1}},{HEAD}1}}".encode(), False, None),
        (b"", False, None),
        (f'{HEAD}"Infinity"}}'.encode(), True, None),
        (f"{HEAD}NaN}}".encode(), True, float("nan")),
        (f"{HEAD}12.5}}  ".encode(), True, 12.5),
        (f"{HEAD}1}} tail".encode(), False, None),
        (f"{HEAD}1}}{{}}".encode(), False, None),
        (f"{HEAD}1}}]".encode(), False, None),
        (HEAD.encode() + b'1, "city": "\xff\xfe"}', False, None),
    ],
)
def test_strict_decoding(spark, value, accepted, amount):
    df = spark.createDataFrame([(0, 1, WHEN, value)], "topic_partition int, msg_offset long, broker_time timestamp, value binary")
    row = ingest.decode(df).first()
    assert row.is_object == accepted
    assert row.amount == amount or amount != amount and row.amount != row.amount


def stored_row(txn, when, amount=1.0):
    return (txn, "u", when, "food", amount, "DE", "Ulm", when.strftime("%Y-%m-%d"), when.hour)


STORED = "txn_id string, user_id string, event_time timestamp, merchant_category string, amount double, country string, city string, date string, hour int"


def test_rerun_replaces_a_row_that_moved(spark, tmp_path):
    for hour in (5, 9):
        write_warehouse(spark.createDataFrame([stored_row("a", WHEN.replace(hour=hour))], STORED), str(tmp_path / "w"))
    assert [(r.txn_id, r.hour) for r in read_warehouse(spark, str(tmp_path / "w")).collect()] == [("a", 9)]


def test_audit_sum_keeps_eight_decimals(spark):
    rows = [stored_row("a", WHEN, 0.00499996)] * 1 + [stored_row("b", WHEN, 0.00000004)]
    assert warehouse.partition_audit(spark.createDataFrame(rows, STORED)).first().total_amount == 0.01


def test_reconciliation_does_not_depend_on_the_host(small_reports):
    assert small_reports("UTC") == small_reports("America/New_York")


@pytest.fixture
def small_reports():
    code = (
        "import os\nfrom pyspark.sql import SparkSession\nfrom txnwatch.plans import reports\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.sql.shuffle.partitions', '2').getOrCreate()\n"
        "print('ROW', reports.reconciliation_report(s, os.environ['TEST_DATA_DIR'] + '/sf0.01').first())"
    )

    def run(zone: str) -> str:
        done = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": zone}, capture_output=True, text=True, timeout=120)
        return next(line for line in done.stdout.splitlines() if line.startswith("ROW"))

    return run


ALERT = "alert_id long, txn_id string, user_id string, event_time timestamp, merchant_category string, amount decimal(18,2), country string, city string, fraud_type string, detected_at timestamp"


def alert(n, txn, minute, amount, country, rule, user="u"):
    return (n, txn, user, WHEN.replace(minute=minute), "food", Decimal(amount), country, "x", rule, WHEN)


def test_cases_and_rates(spark):
    alerts = [
        alert(1, "a", 9, "6000.00", "DE", "HIGH_SPEND"),
        alert(2, "a", 9, "6000.00", "DE", "IMPOSSIBLE_TRAVEL"),
        alert(3, "b", 19, "5.00", "FR", "IMPOSSIBLE_TRAVEL"),
        alert(4, "c", 30, "7.00", "FR", "IMPOSSIBLE_TRAVEL"),
        alert(5, "d", 30, "8.00", "FR", "HIGH_SPEND", "v"),
    ]
    log = spark.createDataFrame(alerts, ALERT)
    rows = [tuple(r)[3:] for r in alert_table.cases(log).orderBy("user_id", "case_start").collect()]
    assert rows == [(3, 2, 2, True, True, Decimal("6005.00")), (1, 1, 1, False, True, Decimal("7.00")), (1, 1, 1, True, False, Decimal("8.00"))]
    stored = spark.createDataFrame([stored_row("b", WHEN), stored_row("e", WHEN), stored_row("e", WHEN), stored_row(None, WHEN)], STORED)
    (row,) = alert_table.fraud_rates(stored, log).collect()
    assert tuple(row)[1:] == ("food", 5, 4, 0.8)


def test_json_lines_follow_the_rules_of_the_topic(spark, tmp_path):
    # Made-up lines: one transaction, an array of them, and one with text after the object.
    from txnwatch.operators.ingest import decode
    from txnwatch.sources.jsonlines import read_lines

    line = '{"txn_id":"%s","user_id":"u","event_time":"2026-03-01T00:00:00Z","amount":1.0}'
    folder = tmp_path / "file=2026030100-000"
    folder.mkdir()
    (folder / "part-0.txt").write_text("\n".join([line % "a", f"[{line % 'b'}]", line % "c" + " tail"]))
    rows = decode(read_lines(spark, str(tmp_path)), keep=("file",)).where("event_time is not null").collect()
    assert [(r.txn_id, r.file) for r in rows] == [("a", "2026030100-000")]


@pytest.mark.parametrize(("amounts", "total", "reason"), [((1e21, 5.0), None, "total_too_large"), ((1e17, 1e17), None, "total_too_large"), ((1e31, 5.0), 5, "amount_too_large"), ((1.0, float("nan")), 1, None)])
def test_large_amounts_are_reported(spark, amounts, total, reason):
    """No amount stops the totals, and none goes missing without a word."""
    tx = spark.createDataFrame([stored_row(str(i), WHEN, a) for i, a in enumerate(amounts)], STORED)
    row = metrics.ingress_totals(tx, WHEN).first()
    assert (row.total_amount, row.txn_count) == (total, 2)
    assert [r.reason for r in metrics.oversized_totals(tx).collect()] == ([reason] if reason else [])


def test_range_scan_finds_rows_filed_under_a_neighbouring_date(spark):
    late = datetime(2026, 3, 1, 23, 30, tzinfo=timezone.utc)
    filed = ("a", "u", late, "food", 1.0, "DE", "Ulm", "2026-03-02", 1)
    rows = spark.createDataFrame([filed], STORED)
    assert warehouse.in_time_range(rows, "2026-03-01T18:00:00Z", "2026-03-02T00:00:00Z").count() == 1
    assert warehouse.in_time_range(rows, "2026-03-01T12:00:00Z", "2026-03-01T18:00:00Z").count() == 0


def test_common_amounts_are_read_once_as_plain_numbers(spark):
    """Reading each amount with its JSON type is slow. Uncommon ones still are read so."""
    texts = ["5.5", "0", "-0.0", "1e400", "NaN", '"NaN"', '"Infinity"', '"5"', "true", "null", "123456789012345678901234567890"]
    rows = [(0, i, None, ('{"txn_id":"a","event_time":"2026-03-01","amount":%s}' % t).encode()) for i, t in enumerate(texts)]
    decoded = ingest.decode(spark.createDataFrame(rows, schemas.MESSAGES))
    amounts = [str(r.amount) for r in decoded.orderBy("msg_offset").collect()]
    assert amounts == ["5.5", "0.0", "0.0", "inf", "nan", "nan", "None", "None", "None", "None", "1.2345678901234568e+29"]
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert "amount,DoubleType" in plan.split("from_json(")[1]
