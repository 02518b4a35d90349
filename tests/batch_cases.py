"""A small batch of made-up payment messages covering the rule edges:
thresholds, bucket edges, zone offsets, a resend, a null amount, an
unparseable time and a value that is not JSON."""

from __future__ import annotations

from datetime import datetime, timedelta

EDGE_MESSAGES = [
    '{"txn_id":"t01","user_id":"u1","event_time":"2026-01-30T00:01:00Z","merchant_category":"grocery","amount":100.0,"country":"US","city":"New York"}',
    '{"txn_id":"t02","user_id":"u1","event_time":"2026-01-30T00:09:59.999Z","merchant_category":"fuel","amount":50.0,"country":"GB","city":"London"}',
    '{"txn_id":"t03","user_id":"u2","event_time":"2026-01-30T00:19:30Z","merchant_category":"grocery","amount":20.0,"country":"US","city":"New York"}',
    '{"txn_id":"t04","user_id":"u2","event_time":"2026-01-30T00:20:00Z","merchant_category":"travel","amount":30.0,"country":"DE","city":"Berlin"}',
    '{"txn_id":"t05","user_id":"u3","event_time":"2026-01-30T01:00:00Z","merchant_category":"electronics","amount":5000.0,"country":"US","city":"New York"}',
    '{"txn_id":"t06","user_id":"u3","event_time":"2026-01-30T01:01:00Z","merchant_category":"electronics","amount":5000.01,"country":"US","city":"San Francisco"}',
    '{"txn_id":"t07","user_id":"u4","event_time":"2026-01-30T02:00:00.123456Z","merchant_category":"travel","amount":9000.0,"country":"FR","city":"Paris"}',
    '{"txn_id":"t08","user_id":"u4","event_time":"2026-01-30T07:35:00+05:30","merchant_category":"gaming","amount":10.0,"country":"IN","city":"Bengaluru"}',
    '{"txn_id":"t08","user_id":"u4","event_time":"2026-01-30T07:35:00+05:30","merchant_category":"gaming","amount":10.0,"country":"IN","city":"Bengaluru"}',
    '{"txn_id":"t09","user_id":"u5","event_time":"2026-01-30T03:00:00Z","merchant_category":"fuel","amount":40.0,"country":"SG","city":"Singapore"}',
    '{"txn_id":"t10","user_id":"u5","event_time":"2026-01-30T03:10:00Z","merchant_category":"fuel","amount":60.0,"country":"AU","city":"Sydney"}',
    '{"txn_id":"t11","user_id":"u6","event_time":"2026-01-30T04:00:00Z","merchant_category":"utilities","country":"AE","city":"Dubai"}',
    '{"txn_id":"t12","user_id":"u7","event_time":"2026-01-30T06:00:00Z","merchant_category":"fashion","amount":70.0,"country":"BR","city":"Sao Paulo"}',
    '{"txn_id":"t13","user_id":"u8","event_time":"junk","merchant_category":"fuel","amount":9999.0,"country":"US","city":"New York"}',
    "{not json",
]


def edge_messages(spark):
    """The batch as topic messages on one partition, arriving after every event."""
    base = datetime(2026, 1, 30, 12, 0, 0)
    rows = [(0, i, base + timedelta(seconds=i), v.encode("utf-8")) for i, v in enumerate(EDGE_MESSAGES)]
    from txnwatch import schemas

    return spark.createDataFrame(rows, schemas.MESSAGES)
