"""Reference SQL (DuckDB dialect) for the warehouse and totals jobs; see ``ingest_sql``."""

from txnwatch.plans.ingest_sql import DECODED_MESSAGES_CTE
from txnwatch.plans.rules_sql import RULES_CTE

WAREHOUSE_COLS = (
    "txn_id, user_id, event_time, merchant_category, amount, country, city, "
    "strftime(event_time, '%Y-%m-%d') AS date, CAST(hour(event_time) AS INTEGER) AS hour"
)

VALIDATED_ROWS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT {WAREHOUSE_COLS} FROM tx WHERE amount <= 5000
"""

VALIDATED_WITHOUT_ANY_FRAUD = f"""
WITH {RULES_CTE}
SELECT {WAREHOUSE_COLS} FROM tx v
WHERE amount <= 5000 AND NOT EXISTS (SELECT 1 FROM travel t WHERE t.txn_id = v.txn_id)
"""

INGRESS_TOTALS = f"""
WITH {DECODED_MESSAGES_CTE},
b AS (SELECT *, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 21600000000) AS window_start FROM tx)
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end,
       CAST(round(coalesce(sum(TRY_CAST(amount AS DECIMAL(28,8))), 0), 2) AS DECIMAL(18,2)) AS total_amount,
       count(*) AS txn_count, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS updated_at
FROM b GROUP BY window_start
"""

MESSAGE_RECONCILIATION = f"""
WITH {DECODED_MESSAGES_CTE},
b AS (SELECT *, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 21600000000) AS window_start,
             TRY_CAST(amount AS DECIMAL(28,8)) AS amt FROM tx),
s AS (
    SELECT window_start,
           coalesce(sum(amt), 0) AS ingress,
           coalesce(sum(amt) FILTER (WHERE amount <= 5000), 0) AS validated,
           coalesce(sum(amt) FILTER (WHERE amount > 5000), 0) AS high_spend,
           count(*) AS txn_count
    FROM b GROUP BY window_start
)
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end,
       CAST(round(ingress, 2) AS DOUBLE) AS total_ingress_amount,
       CAST(round(validated, 2) AS DOUBLE) AS validated_amount,
       CAST(round(ingress - validated, 2) AS DOUBLE) AS difference,
       CAST(round(high_spend, 2) AS DOUBLE) AS high_spend_amount,
       txn_count
FROM s
"""

MESSAGE_CATEGORY_REPORT = f"""
WITH {RULES_CTE}
SELECT merchant_category, count(*) AS fraud_count,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(28,8))), 0) AS DOUBLE) AS fraud_amount
FROM alerts
WHERE event_time >= TIMESTAMPTZ '2026-03-19 12:00:00+00'
GROUP BY merchant_category
ORDER BY fraud_count DESC, fraud_amount DESC
"""

WAREHOUSE_RANGE = """
SELECT * FROM validated_txns
WHERE event_time >= TIMESTAMPTZ '2026-02-10 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-02-11 00:00:00+00'
"""

WAREHOUSE_DISTINCT_ROWS = "SELECT DISTINCT * FROM validated_txns"

WAREHOUSE_PARTITION_HEALTH = """
WITH copies AS (
    SELECT txn_id, user_id, event_time, merchant_category, amount, country, city, date, hour, count(*) AS n
    FROM validated_txns
    GROUP BY ALL
)
SELECT date, hour, sum(n) AS n_rows, sum(n) - count(*) AS repeated_rows,
       CAST(round(coalesce(sum(TRY_CAST(amount AS DECIMAL(28,8)) * n), 0), 2) AS DOUBLE) AS total_amount,
       coalesce(sum(n) FILTER (WHERE strftime(event_time, '%Y-%m-%d') <> date OR hour(event_time) <> hour), 0)
           AS misplaced_rows
FROM copies
GROUP BY date, hour
"""

BUCKET_TOTALS_AFTER_UPSERT = f"""
WITH {DECODED_MESSAGES_CTE},
b AS (SELECT *, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 21600000000) AS window_start FROM tx),
incoming AS (
    SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end,
           CAST(round(coalesce(sum(TRY_CAST(amount AS DECIMAL(28,8))), 0), 2) AS DECIMAL(18,2)) AS total_amount,
           count(*) AS txn_count, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS updated_at
    FROM b GROUP BY window_start
),
stored AS (
    SELECT window_start, window_end, total_amount, txn_count, updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY window_start, window_end
                                       ORDER BY updated_at DESC, metric_id DESC) AS rn
          FROM bucket_totals)
    WHERE rn = 1
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.window_start = s.window_start AND i.window_end = s.window_end)
"""
