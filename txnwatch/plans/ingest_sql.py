"""Reference SQL (DuckDB dialect) stating what the ingest jobs return.

Each constant is a whole query over the stored tables, registered as views
under their table names, in a UTC session. The tests run them and compare
with the Spark jobs; they are written for clarity, not speed (the travel SQL
compares every pair of a user's rows).
"""

# Messages decoded: JSON-object values only, the payload fields, the
# event-time text and the instant it names (ISO-8601 forms only).
DECODED_MESSAGES_CTE = r"""
msg AS (
    SELECT topic_partition, msg_offset, broker_time, decode(value) AS raw
    FROM txn_messages
),
obj AS (
    SELECT *, CASE WHEN raw IS NOT NULL AND json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS js
    FROM msg
),
decoded AS (
    SELECT topic_partition, msg_offset, broker_time, raw,
           js IS NOT NULL AS is_object,
           json_extract_string(js, '$.event_time') AS event_time_text,
           json_extract_string(js, '$.txn_id') AS txn_id,
           json_extract_string(js, '$.user_id') AS user_id,
           json_extract_string(js, '$.merchant_category') AS merchant_category,
           CASE WHEN json_type(js, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(js, '$.amount') AS DOUBLE) END AS amount,
           json_extract_string(js, '$.country') AS country,
           json_extract_string(js, '$.city') AS city
    FROM obj
),
timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(event_time_text,
                     '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?')
                THEN try_cast(event_time_text AS TIMESTAMPTZ) END AS event_time
    FROM decoded
),
parsed AS (
    SELECT DISTINCT ON (topic_partition, msg_offset)
           topic_partition, msg_offset, broker_time, txn_id, user_id, event_time,
           merchant_category, amount, country, city
    FROM timed
    WHERE event_time IS NOT NULL
),
tx AS (
    SELECT txn_id, user_id, event_time, merchant_category, amount, country, city
    FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY broker_time, topic_partition, msg_offset) AS rn
        FROM parsed
    )
    WHERE rn = 1
)
"""

PARSED_TRANSACTIONS = f"WITH {DECODED_MESSAGES_CTE} SELECT * FROM parsed"

FIRST_ARRIVAL_TRANSACTIONS = f"WITH {DECODED_MESSAGES_CTE} SELECT * FROM tx"

EVENT_TIME_PARSES = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, event_time_text, event_time
FROM timed WHERE is_object
"""

QUARANTINED_MESSAGES = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, broker_time,
       CASE WHEN NOT is_object THEN 'not_json'
            WHEN event_time_text IS NULL THEN 'no_event_time'
            ELSE 'bad_event_time' END AS reason,
       raw
FROM timed
WHERE NOT is_object OR event_time IS NULL
"""

FUTURE_DATED_MESSAGES = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic_partition, msg_offset, broker_time, txn_id, event_time,
       (epoch_us(event_time) - epoch_us(broker_time)) / 1e6 AS ahead_seconds
FROM parsed
WHERE (epoch_us(event_time) - epoch_us(broker_time)) / 1e6 > 600
"""

LATE_MESSAGES = f"""
WITH {DECODED_MESSAGES_CTE},
kept AS (
    SELECT * FROM parsed WHERE (epoch_us(event_time) - epoch_us(broker_time)) / 1e6 <= 600
),
seen AS (
    SELECT *, max(event_time) OVER (ORDER BY broker_time, topic_partition, msg_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
    FROM kept
)
SELECT topic_partition, msg_offset, broker_time, txn_id, event_time,
       (epoch_us(seen_max) - epoch_us(event_time)) / 1e6 AS behind_seconds
FROM seen
WHERE (epoch_us(seen_max) - epoch_us(event_time)) / 1e6 > 900
"""

DUPLICATE_DELIVERIES = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT txn_id, count(*) AS copies,
       count(DISTINCT row(user_id, event_time, merchant_category, amount, country, city)) AS variants,
       min(broker_time) AS first_arrival, max(broker_time) AS last_arrival,
       count(DISTINCT row(user_id, event_time, merchant_category, amount, country, city)) > 1 AS conflicting
FROM parsed
WHERE txn_id IS NOT NULL
GROUP BY txn_id
HAVING count(*) >= 2
"""

DEAD_LETTERS_PER_DAY = f"""
WITH q AS ({QUARANTINED_MESSAGES})
SELECT CAST(broker_time AS DATE) AS arrival_date, reason, count(*) AS messages,
       min(broker_time) AS first_arrival, max(broker_time) AS last_arrival
FROM q GROUP BY ALL
"""
