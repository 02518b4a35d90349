"""Reference SQL (DuckDB dialect) for the rule and alert jobs; see ``ingest_sql``."""

from txnwatch.plans.ingest_sql import DECODED_MESSAGES_CTE

TX_COLS = "txn_id, user_id, event_time, merchant_category, amount, country, city"

# Rule outputs over tx: high spend, suspect (user, 10-minute bucket) groups,
# tumbling travel, pairwise interval travel.
RULES_CTE = f"""
{DECODED_MESSAGES_CTE},
high AS (
    SELECT {TX_COLS}, 'HIGH_SPEND' AS fraud_type FROM tx WHERE amount > 5000
),
bucketed AS (
    SELECT *, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 600000000) AS window_start
    FROM tx WHERE user_id IS NOT NULL
),
suspect AS (
    SELECT user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
           count(DISTINCT country) AS n_countries, count(*) AS n_txns
    FROM bucketed GROUP BY user_id, window_start
    HAVING count(DISTINCT country) >= 2
),
travel AS (
    SELECT {TX_COLS}, 'IMPOSSIBLE_TRAVEL' AS fraud_type
    FROM bucketed b
    WHERE EXISTS (SELECT 1 FROM suspect s WHERE s.user_id = b.user_id AND s.window_start = b.window_start)
),
alerts AS (
    SELECT txn_id, user_id, event_time, merchant_category, TRY_CAST(amount AS DECIMAL(18,2)) AS amount,
           country, city, fraud_type, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS detected_at
    FROM (SELECT * FROM high UNION ALL SELECT * FROM travel)
)
"""

HIGH_SPEND_ALERTS = f"WITH {RULES_CTE} SELECT * FROM high"

SUSPECT_WINDOWS = f"WITH {RULES_CTE} SELECT * FROM suspect"

TRAVEL_TUMBLING = f"WITH {RULES_CTE} SELECT * FROM travel"

TRAVEL_INTERVAL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT {TX_COLS}, 'IMPOSSIBLE_TRAVEL' AS fraud_type
FROM tx r
WHERE r.user_id IS NOT NULL AND r.country IS NOT NULL
  AND EXISTS (
      SELECT 1 FROM tx s
      WHERE s.user_id = r.user_id AND s.country IS NOT NULL AND s.country <> r.country
        AND abs(epoch_us(s.event_time) - epoch_us(r.event_time)) <= 600000000)
"""

TRAVEL_HOPS = f"""
WITH {DECODED_MESSAGES_CTE},
ordered AS (
    SELECT user_id, txn_id, event_time, country,
           lag(txn_id) OVER w AS prev_txn_id,
           lag(event_time) OVER w AS prev_event_time,
           lag(country) OVER w AS prev_country
    FROM tx
    WHERE user_id IS NOT NULL AND country IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, txn_id NULLS LAST)
)
SELECT user_id, txn_id, event_time, country, prev_txn_id, prev_event_time, prev_country,
       (epoch_us(event_time) - epoch_us(prev_event_time)) / 1e6 AS gap_seconds
FROM ordered
WHERE prev_event_time IS NOT NULL AND prev_country <> country
  AND epoch_us(event_time) - epoch_us(prev_event_time) <= 600000000
"""

FRAUD_ALERTS = f"WITH {RULES_CTE} SELECT * FROM alerts"

CHECKED_ALERT_ROWS = f"""
WITH {RULES_CTE}
SELECT *,
       CASE WHEN txn_id IS NULL THEN 'txn_id'
            WHEN user_id IS NULL THEN 'user_id'
            WHEN event_time IS NULL THEN 'event_time'
            WHEN merchant_category IS NULL THEN 'merchant_category'
            WHEN amount IS NULL THEN 'amount'
            WHEN country IS NULL THEN 'country'
            WHEN city IS NULL THEN 'city'
            WHEN fraud_type IS NULL OR fraud_type NOT IN ('HIGH_SPEND', 'IMPOSSIBLE_TRAVEL') THEN 'fraud_type'
            WHEN detected_at IS NULL THEN 'detected_at' END AS reject_column
FROM alerts
"""

ALERT_TABLE_AFTER_DELIVERY = f"SELECT * EXCLUDE (reject_column) FROM ({CHECKED_ALERT_ROWS}) WHERE reject_column IS NULL"
