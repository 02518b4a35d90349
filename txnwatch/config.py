"""Defaults of the monitor: thresholds, durations and sink names."""

from __future__ import annotations

# Rule parameters.
HIGH_SPEND_THRESHOLD = 5000.0
TRAVEL_WINDOW = "10 minutes"
TRAVEL_WINDOW_SECONDS = 600

# Event-time handling.
WATERMARK_DELAY = "15 minutes"
WATERMARK_DELAY_SECONDS = 900
SKEW_LIMIT_SECONDS = 600
STREAM_BATCH_SPAN_SECONDS = 600

# Totals and reports.
METRICS_WINDOW = "6 hours"
METRICS_WINDOW_SECONDS = 6 * 3600
CATEGORY_LOOKBACK_SECONDS = 24 * 3600

# Sink table rules: money is stored as NUMERIC(18,2).
MONEY_TYPE = "decimal(18,2)"
# Sums are carried with 8 decimals so totals do not depend on partitioning.
EXACT_SUM_TYPE = "decimal(30,8)"

FRAUD_TYPES = ("HIGH_SPEND", "IMPOSSIBLE_TRAVEL")
HIGH_SPEND = "HIGH_SPEND"
IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"

# Column order of the alert sink table.
ALERT_COLUMNS = (
    "txn_id",
    "user_id",
    "event_time",
    "merchant_category",
    "amount",
    "country",
    "city",
    "fraud_type",
    "detected_at",
)

TX_COLUMNS = ("txn_id", "user_id", "event_time", "merchant_category", "amount", "country", "city")
WAREHOUSE_COLUMNS = TX_COLUMNS + ("date", "hour")
