"""Operations on the stored alert table, which is written at least once.

The table has a surrogate key (``alert_id``, rising with insertion) and may
hold a batch of alerts twice after a replay. These operators read it as one
row per (txn_id, fraud_type), audit it against the rules, monitor it, and
merge new alerts into it idempotently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch import config
from txnwatch.functions.time import bucket_start, seconds_between

ALERT_LOG_COLUMNS = ["alert_id", *config.ALERT_COLUMNS]


def first_inserted(alert_log: DataFrame) -> DataFrame:
    """One row per (txn_id, fraud_type): the stored row with the smallest alert_id."""
    rest = [c for c in ALERT_LOG_COLUMNS if c not in ("txn_id", "fraud_type")]
    kept = alert_log.groupBy("txn_id", "fraud_type").agg(
        F.min_by(F.struct(*rest), F.col("alert_id")).alias("r")
    )
    return kept.select(
        F.col("r.alert_id").alias("alert_id"),
        "txn_id",
        *[F.col(f"r.{c}").alias(c) for c in config.ALERT_COLUMNS if c not in ("txn_id", "fraud_type", "detected_at")],
        "fraud_type",
        F.col("r.detected_at").alias("detected_at"),
    ).select(*ALERT_LOG_COLUMNS)


def audit(
    alert_log: DataFrame,
    threshold: float = config.HIGH_SPEND_THRESHOLD,
    window_seconds: int = config.TRAVEL_WINDOW_SECONDS,
) -> DataFrame:
    """One row per (stored alert, failed check).

    Checks: ``replayed`` (an earlier alert_id has the same txn_id and rule),
    ``not_above_threshold`` (HIGH_SPEND at or below the threshold),
    ``event_after_detection`` and ``lone_travel`` (an IMPOSSIBLE_TRAVEL row whose
    user and 10-minute bucket hold one country among the table's travel rows).
    """
    # Smallest alert_id per key from a map-side aggregate, joined back on the
    # key: a key replayed very often is combined per task, not sorted in one.
    first_ids = alert_log.groupBy("txn_id", "fraud_type").agg(F.min("alert_id").alias("_first_id"))
    base = alert_log.join(first_ids, ["txn_id", "fraud_type"])

    travel = alert_log.where(F.col("fraud_type") == config.IMPOSSIBLE_TRAVEL).withColumn(
        "window_start", bucket_start("event_time", window_seconds)
    )
    countries = (
        travel.groupBy("user_id", "window_start", "country")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id", "window_start")
        .agg(F.count("country").alias("n_countries"))
    )
    lone = travel.join(countries, ["user_id", "window_start"], "left").where(
        F.coalesce(F.col("n_countries"), F.lit(0)) <= 1
    )

    checks = [
        base.where(F.col("alert_id") > F.col("_first_id")).select("alert_id", "txn_id", F.lit("replayed").alias("check_name")),
        alert_log.where(
            (F.col("fraud_type") == config.HIGH_SPEND) & (F.col("amount") <= F.lit(threshold).cast(config.MONEY_TYPE))
        ).select("alert_id", "txn_id", F.lit("not_above_threshold").alias("check_name")),
        alert_log.where(F.col("event_time") > F.col("detected_at")).select(
            "alert_id", "txn_id", F.lit("event_after_detection").alias("check_name")
        ),
        lone.select("alert_id", "txn_id", F.lit("lone_travel").alias("check_name")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def counts_by_rule(alert_log: DataFrame) -> DataFrame:
    """Stored alerts per rule, replays included, most frequent first."""
    return (
        alert_log.groupBy("fraud_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("alert_count"))
        .orderBy(F.desc("alert_count"), "fraud_type")
    )


def latest(alert_log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recently detected alerts (a distributed top-k)."""
    return alert_log.select(*ALERT_LOG_COLUMNS).orderBy(F.desc("detected_at"), F.desc("alert_id")).limit(k)


def latency(alert_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Detection latency per rule: count, approximate p50/p95 and exact maximum.

    ``percentile_approx`` with accuracy 10000 keeps the rank error under 0.01%
    of the count, and merges map-side like the other aggregates.
    """
    lat = seconds_between("detected_at", "event_time")
    return (
        alert_log.withColumn("latency", lat)
        .groupBy("fraud_type")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_alerts"),
            F.percentile_approx("latency", [0.5, 0.95], accuracy).alias("q"),
            F.max("latency").alias("max_seconds"),
        )
        .select(
            "fraud_type",
            "n_alerts",
            F.col("q")[0].alias("p50_seconds"),
            F.col("q")[1].alias("p95_seconds"),
            "max_seconds",
        )
    )


def merge_new(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Idempotent upsert keyed by (txn_id, fraud_type).

    Stored keys keep their row and alert_id; new keys get fresh, unique ids
    above the largest stored one (from ``monotonically_increasing_id``, so no
    task has to number all new rows). Merging the same rows again adds nothing.
    """
    new = incoming.select(*config.ALERT_COLUMNS).join(
        stored.select("txn_id", "fraud_type"), ["txn_id", "fraud_type"], "left_anti"
    ).dropDuplicates(["txn_id", "fraud_type"])
    top = stored.agg(F.coalesce(F.max("alert_id"), F.lit(0)).alias("m")).first()["m"]
    with_ids = new.withColumn("alert_id", (F.lit(top) + 1 + F.monotonically_increasing_id()).cast("bigint"))
    return stored.select(*ALERT_LOG_COLUMNS).unionByName(with_ids.select(*ALERT_LOG_COLUMNS))


def cases(alerts: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Each user's alerts that follow one another by at most ``gap_seconds``, as one case.

    Alerts of one time slot of that length always belong together, so cases are made
    of slots: only a row per user and slot is put in order, however busy the user.
    ``total_amount`` counts each transaction once, with its largest amount.
    """
    slot = F.floor(F.unix_micros("event_time") / (gap_seconds * 1_000_000))
    rows = alerts.withColumn("slot", slot)
    slots = rows.groupBy("user_id", "slot").agg(F.min("event_time").alias("low"), F.max("event_time").alias("high"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    apart = F.unix_micros("low") - F.unix_micros(F.lag("high").over(in_order))
    opens = F.when(apart.isNull() | (apart > gap_seconds * 1_000_000), F.col("low"))
    slots = slots.withColumn("opens", opens).withColumn("case_start", F.max("opens").over(in_order))
    rows = rows.join(slots.select("user_id", "slot", "case_start"), ["user_id", "slot"])
    case = ["user_id", "case_start"]
    countries = rows.groupBy(*case).agg(F.count_distinct("country").alias("n_countries"))
    per_txn = rows.groupBy(*case, "txn_id").agg(
        F.max("event_time").alias("high"),
        F.count(F.lit(1)).alias("n"),
        F.max("amount").alias("amount"),
        *[F.max(F.col("fraud_type") == rule).alias(rule.lower()) for rule in ("HIGH_SPEND", "IMPOSSIBLE_TRAVEL")],
    )
    whole = per_txn.groupBy(*case).agg(
        F.max("high").alias("case_end"),
        F.sum("n").alias("n_alerts"),
        F.count(F.lit(1)).alias("n_txns"),
        F.max("high_spend").alias("high_spend"),
        F.max("impossible_travel").alias("impossible_travel"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )
    return whole.join(countries, case).select(
        *case, "case_end", "n_alerts", "n_txns", "n_countries", "high_spend", "impossible_travel", "total_amount"
    )


def fraud_rates(stored: DataFrame, alerts: DataFrame) -> DataFrame:
    """Share of transactions with an alert, per UTC day and merchant category.

    A transaction counts once per group, however often it is stored or alerted.
    """
    day = F.to_date(bucket_start("event_time", 86400)).alias("report_date")
    each = [df.select(day, "merchant_category", "txn_id", F.lit(n).alias("fraud")) for n, df in enumerate((stored, alerts))]
    keys = ["report_date", "merchant_category"]
    per_txn = each[0].union(each[1]).where("txn_id is not null").groupBy(*keys, "txn_id").agg(F.max("fraud").alias("fraud"))
    counts = per_txn.groupBy(*keys).agg(F.count(F.lit(1)).alias("txn_count"), F.sum("fraud").cast("bigint").alias("fraud_count"))
    return counts.withColumn("fraud_rate", F.col("fraud_count") / F.col("txn_count"))
