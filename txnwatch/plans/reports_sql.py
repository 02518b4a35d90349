"""Reference SQL (DuckDB dialect) for the report and monitoring jobs; see ``ingest_sql``."""

NEWEST_BUCKET_TOTALS = """
SELECT metric_id, window_start, window_end, total_amount, txn_count, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, window_end
                                   ORDER BY updated_at DESC, metric_id DESC) AS rn
      FROM bucket_totals)
WHERE rn = 1
"""


def _reconciliation(buckets_sql: str, with_presence: bool) -> str:
    presence = ", ing.total_amount IS NOT NULL AS ingress_present" if with_presence else ""
    return f"""
WITH buckets AS ({buckets_sql}),
newest AS ({NEWEST_BUCKET_TOTALS}),
val AS (
    SELECT b.s, sum(TRY_CAST(v.amount AS DECIMAL(28,8))) AS validated
    FROM buckets b JOIN validated_txns v ON v.event_time >= b.s AND v.event_time < b.e
    GROUP BY b.s
)
SELECT strftime(b.s, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       strftime(b.e, '%Y-%m-%dT%H:%M:%SZ') AS window_end,
       CAST(round(coalesce(CAST(ing.total_amount AS DECIMAL(28,8)), 0), 2) AS DOUBLE) AS total_ingress_amount,
       CAST(round(coalesce(val.validated, 0), 2) AS DOUBLE) AS validated_amount,
       CAST(round(coalesce(CAST(ing.total_amount AS DECIMAL(28,8)), 0) - coalesce(val.validated, 0), 2) AS DOUBLE)
           AS difference{presence}
FROM buckets b
LEFT JOIN newest ing ON ing.window_start = b.s AND ing.window_end = b.e
LEFT JOIN val ON val.s = b.s
"""


RECONCILIATION_AT_0941 = _reconciliation(
    "SELECT TIMESTAMPTZ '2026-02-15 00:00:00+00' AS s, TIMESTAMPTZ '2026-02-15 06:00:00+00' AS e", False
)

FEBRUARY_BUCKETS = (
    "SELECT s, s + INTERVAL 6 HOUR AS e FROM generate_series(TIMESTAMPTZ '2026-02-01 00:00:00+00', "
    "TIMESTAMPTZ '2026-02-28 18:00:00+00', INTERVAL 6 HOUR) t(s)"
)

RECONCILIATION_FEBRUARY = _reconciliation(FEBRUARY_BUCKETS, True)

CATEGORY_REPORT_0220 = """
SELECT merchant_category, count(*) AS fraud_count,
       CAST(sum(CAST(amount AS DECIMAL(28,8))) AS DOUBLE) AS fraud_amount
FROM alert_log
WHERE event_time >= TIMESTAMPTZ '2026-02-19 12:00:00+00'
GROUP BY merchant_category
ORDER BY fraud_count DESC, fraud_amount DESC
"""

CATEGORY_BY_DAY_FEBRUARY = """
SELECT CAST(event_time AS DATE) AS report_date, merchant_category, count(*) AS fraud_count,
       CAST(sum(CAST(amount AS DECIMAL(28,8))) AS DOUBLE) AS fraud_amount
FROM alert_log
WHERE event_time >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-01 00:00:00+00'
GROUP BY ALL
"""

ALERTS_PER_RULE = """
SELECT fraud_type, count(*) AS alert_count FROM alert_log GROUP BY fraud_type ORDER BY alert_count DESC
"""

BUCKETS_WITHOUT_TOTALS = f"""
WITH buckets AS ({FEBRUARY_BUCKETS})
SELECT s AS window_start, e AS window_end FROM buckets b
WHERE NOT EXISTS (SELECT 1 FROM bucket_totals t WHERE t.window_start = b.s AND t.window_end = b.e)
"""

FIRST_INSERTED_ALERTS = """
SELECT alert_id, txn_id, user_id, event_time, merchant_category, amount, country, city, fraud_type, detected_at
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id, fraud_type ORDER BY alert_id) AS rn FROM alert_log)
WHERE rn = 1
"""

FAILED_ALERT_CHECKS = """
WITH travel AS (
    SELECT *, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 600000000) AS window_start
    FROM alert_log WHERE fraud_type = 'IMPOSSIBLE_TRAVEL'
),
per_group AS (
    SELECT user_id, window_start, count(DISTINCT country) AS n FROM travel GROUP BY ALL
)
SELECT a.alert_id, a.txn_id, 'replayed' AS check_name FROM alert_log a
WHERE EXISTS (SELECT 1 FROM alert_log b WHERE b.txn_id = a.txn_id AND b.fraud_type = a.fraud_type
              AND b.alert_id < a.alert_id)
UNION ALL
SELECT alert_id, txn_id, 'not_above_threshold' FROM alert_log WHERE fraud_type = 'HIGH_SPEND' AND amount <= 5000
UNION ALL
SELECT alert_id, txn_id, 'event_after_detection' FROM alert_log WHERE event_time > detected_at
UNION ALL
SELECT t.alert_id, t.txn_id, 'lone_travel' FROM travel t
JOIN per_group g ON g.user_id = t.user_id AND g.window_start = t.window_start
WHERE g.n <= 1
"""

RECONCILIATION_FILE_0941 = f"""
WITH r AS ({RECONCILIATION_AT_0941})
SELECT 'reconciliation_20260215T000000Z_20260215T060000Z.csv' AS file_name, 1 AS line_no,
       'window_start,window_end,total_ingress_amount,validated_amount,difference' AS line
UNION ALL
SELECT 'reconciliation_20260215T000000Z_20260215T060000Z.csv', 2,
       concat_ws(',', window_start, window_end, CAST(total_ingress_amount AS VARCHAR),
                 CAST(validated_amount AS VARCHAR), CAST(difference AS VARCHAR))
FROM r
"""


def _category_file(as_of_minus_day: str, file_name: str) -> str:
    return f"""
WITH r AS (
    SELECT merchant_category, count(*) AS fraud_count,
           CAST(sum(CAST(amount AS DECIMAL(28,8))) AS DOUBLE) AS fraud_amount
    FROM alert_log WHERE event_time >= TIMESTAMPTZ '{as_of_minus_day}'
    GROUP BY merchant_category
)
SELECT '{file_name}' AS file_name, 1 AS line_no, 'merchant_category,fraud_count,fraud_amount' AS line
UNION ALL
SELECT '{file_name}',
       CAST(1 + row_number() OVER (ORDER BY fraud_count DESC, fraud_amount DESC, merchant_category) AS INTEGER),
       concat_ws(',',
                 CASE WHEN regexp_matches(merchant_category, '[,"\\r\\n]')
                      THEN '"' || replace(merchant_category, '"', '""') || '"' ELSE merchant_category END,
                 CAST(fraud_count AS VARCHAR), CAST(fraud_amount AS VARCHAR))
FROM r
"""


CATEGORY_FILE_0220 = _category_file("2026-02-19 12:00:00+00", "fraud_by_category_2026-02-20.csv")

SCHEDULED_REPORT_FILES_0220 = (
    _reconciliation(
        "SELECT TIMESTAMPTZ '2026-02-20 06:00:00+00' AS s, TIMESTAMPTZ '2026-02-20 12:00:00+00' AS e", False
    )
)
SCHEDULED_REPORT_FILES_0220 = f"""
WITH r AS ({SCHEDULED_REPORT_FILES_0220})
SELECT 'reconciliation_20260220T060000Z_20260220T120000Z.csv' AS file_name, 1 AS line_no,
       'window_start,window_end,total_ingress_amount,validated_amount,difference' AS line
UNION ALL
SELECT 'reconciliation_20260220T060000Z_20260220T120000Z.csv', 2,
       concat_ws(',', window_start, window_end, CAST(total_ingress_amount AS VARCHAR),
                 CAST(validated_amount AS VARCHAR), CAST(difference AS VARCHAR))
FROM r
UNION ALL
SELECT * FROM ({CATEGORY_FILE_0220})
"""
