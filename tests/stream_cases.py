"""A made-up stream of six micro-batches (one 10-minute arrival span each):
a travel pair split across batches, a resend, a watermark move, a late row,
and a txn_id reused after its dedupe state expired."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

BATCHES = [
    [("a", "u1", "12:01", "US")],
    [("b", "u1", "12:03", "GB"), ("a", "u1", "12:01", "US")],
    [("c", "u2", "13:00", "US")],
    [("d", "u2", "13:01", "US")],
    [("late", "u3", "12:02", "US"), ("e", "u2", "13:02", "US")],
    [("a", "u1", "13:03", "US"), ("f", "u9", "19:00", "US")],
]


def stream_messages(spark):
    """The batches as topic messages; batch i arrives in the i-th 10-minute span
    after 2026-01-31 00:00, so event times are hours behind arrival but within
    the skew limit."""
    from txnwatch import schemas

    base = datetime(2026, 1, 31, 0, 0, 0)
    rows = []
    offset = 0
    for i, batch in enumerate(BATCHES):
        for j, (txn, user, hhmm, country) in enumerate(batch):
            payload = {
                "txn_id": txn, "user_id": user, "event_time": f"2026-01-30T{hhmm}:00Z",
                "merchant_category": "fuel", "amount": 10.0, "country": country, "city": "x",
            }
            rows.append((0, offset, base + timedelta(minutes=10 * i, seconds=j), json.dumps(payload).encode()))
            offset += 1
    return spark.createDataFrame(rows, schemas.MESSAGES)
