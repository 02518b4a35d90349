"""Fraud rules over transactions (tx) and the alert feed they form.

* High spend: amount strictly above the threshold (NaN is above every number,
  null never is).
* Impossible travel, tumbling: every transaction of a (user, 10-minute bucket)
  group that used two or more countries.
* Impossible travel, interval: a transaction with a same-user transaction from
  another country within ten minutes either way, bucket edges ignored.
* Travel hops: a transaction whose user's previous transaction was in another
  country at most ten minutes earlier.

No rule builds pairs of transactions. Travel works from per-(user, bucket,
country) aggregates that are combined map-side, so a very busy user (a shared
corporate card) costs one small group per bucket instead of one huge task, and
the only join of full rows is an equi-join on (user, bucket), which adaptive
execution splits when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch import config
from txnwatch.functions.money import to_cents
from txnwatch.functions.time import bucket_start, seconds_between, ts_lit

TX = list(config.TX_COLUMNS)
MICROS = 1_000_000


def _shift(ts: str, seconds: int) -> F.Column:
    return F.timestamp_micros(F.unix_micros(F.col(ts)) + F.lit(seconds * MICROS))


def high_spend(tx: DataFrame, threshold: float = config.HIGH_SPEND_THRESHOLD) -> DataFrame:
    """Transactions above ``threshold`` on the unrounded amount, labelled HIGH_SPEND.

    NaN is asked for by name, as column statistics leave it out: by them alone, a cached
    block whose other amounts are small would be skipped.
    """
    return tx.where(F.isnan("amount") | (F.col("amount") > F.lit(float(threshold)))).select(
        *TX, F.lit(config.HIGH_SPEND).alias("fraud_type")
    )


def country_groups(tx: DataFrame, window_seconds: int = config.TRAVEL_WINDOW_SECONDS) -> DataFrame:
    """Per (user_id, window_start, country): row count and first/last event time.

    Rows without a user are left out; a null country is its own group (it is
    counted as a transaction but never as a country).
    """
    return (
        tx.where(F.col("user_id").isNotNull())
        .withColumn("window_start", bucket_start("event_time", window_seconds))
        .groupBy("user_id", "window_start", "country")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def suspect_windows(tx: DataFrame, window_seconds: int = config.TRAVEL_WINDOW_SECONDS) -> DataFrame:
    """(user, bucket) groups whose non-null countries hold two or more distinct values."""
    groups = country_groups(tx, window_seconds)
    return (
        groups.groupBy("user_id", "window_start")
        .agg(F.count("country").alias("n_countries"), F.sum("n").alias("n_txns"))
        .where(F.col("n_countries") >= 2)
        .select(
            "user_id",
            "window_start",
            _shift("window_start", window_seconds).alias("window_end"),
            F.col("n_countries").cast("bigint").alias("n_countries"),
            F.col("n_txns").cast("bigint").alias("n_txns"),
        )
    )


def suspect_windows_sketch(
    tx: DataFrame, window_seconds: int = config.TRAVEL_WINDOW_SECONDS, lg_config_k: int = 12
) -> DataFrame:
    """Sketch form of ``suspect_windows``: estimated distinct countries, kept above one.

    HLL sketches with 2^12 buckets (relative standard error about 1.6%) are
    mergeable, so the estimate combines map-side. Small counts are held as an
    exact coupon list, so groups with a few countries are counted exactly. The
    value is prefixed because the sketch skips empty strings, which are
    countries here.
    """
    keyed = tx.where(F.col("user_id").isNotNull()).withColumn(
        "window_start", bucket_start("event_time", window_seconds)
    )
    country = F.when(F.col("country").isNotNull(), F.concat(F.lit("c:"), F.col("country")))
    est = keyed.groupBy("user_id", "window_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(country, lg_config_k)).alias("n_countries_est")
    )
    return est.where(F.col("n_countries_est") > 1).select(
        "user_id",
        "window_start",
        _shift("window_start", window_seconds).alias("window_end"),
        F.col("n_countries_est").cast("bigint").alias("n_countries_est"),
    )


def travel_tumbling(tx: DataFrame, window_seconds: int = config.TRAVEL_WINDOW_SECONDS) -> DataFrame:
    """Every transaction of a suspect (user, bucket) group, labelled IMPOSSIBLE_TRAVEL."""
    keys = suspect_windows(tx, window_seconds).select("user_id", "window_start")
    return (
        tx.where(F.col("user_id").isNotNull())
        .withColumn("window_start", bucket_start("event_time", window_seconds))
        .join(keys, ["user_id", "window_start"], "left_semi")
        .select(*TX, F.lit(config.IMPOSSIBLE_TRAVEL).alias("fraud_type"))
    )


def _bucket_summaries(tx: DataFrame, gap_seconds: int) -> DataFrame:
    """Per (user, bucket of width ``gap``): smallest and largest country, the two
    countries seen last (by their latest time) and the two seen first (by their
    earliest time). Built from ``country_groups``, whose rows per bucket are
    bounded by the number of countries."""
    groups = country_groups(tx.where(F.col("country").isNotNull()), gap_seconds)
    by_bucket = Window.partitionBy("user_id", "window_start")
    ranked = groups.withColumn(
        "rank_last", F.row_number().over(by_bucket.orderBy(F.desc("last_time"), "country"))
    ).withColumn("rank_first", F.row_number().over(by_bucket.orderBy("first_time", "country")))

    def pick(rank: str, k: int, col: str) -> F.Column:
        return F.max(F.when(F.col(rank) == k, F.col(col)))

    return ranked.groupBy("user_id", "window_start").agg(
        F.min("country").alias("c_min"),
        F.max("country").alias("c_max"),
        pick("rank_last", 1, "country").alias("last1_c"),
        pick("rank_last", 1, "last_time").alias("last1_t"),
        pick("rank_last", 2, "country").alias("last2_c"),
        pick("rank_last", 2, "last_time").alias("last2_t"),
        pick("rank_first", 1, "country").alias("first1_c"),
        pick("rank_first", 1, "first_time").alias("first1_t"),
        pick("rank_first", 2, "country").alias("first2_c"),
        pick("rank_first", 2, "first_time").alias("first2_t"),
    )


def travel_interval(tx: DataFrame, gap_seconds: int = config.TRAVEL_WINDOW_SECONDS) -> DataFrame:
    """Transactions with a same-user transaction from another non-null country
    within ``gap`` either way (inclusive), labelled IMPOSSIBLE_TRAVEL.

    With buckets exactly ``gap`` wide, a partner lies in the row's own bucket
    (always close enough) or in an adjacent one. From the previous bucket the
    best partner is its latest country other than the row's; from the next
    bucket, its earliest. Each bucket's summary is sent to itself and its two
    neighbours, then joined to the rows on (user, bucket).
    """
    s = _bucket_summaries(tx, gap_seconds)
    cols = ("c_min", "c_max", "last1_c", "last1_t", "last2_c", "last2_t", "first1_c", "first1_t", "first2_c", "first2_t")
    roles = {
        0: ("c_min", "c_max"),
        gap_seconds: ("last1_c", "last1_t", "last2_c", "last2_t"),
        -gap_seconds: ("first1_c", "first1_t", "first2_c", "first2_t"),
    }

    def role(shift: int, keep: tuple) -> F.Column:
        return F.struct(
            _shift("window_start", shift).alias("window_start"),
            *[(F.col(c) if c in keep else F.lit(None).cast(s.schema[c].dataType)).alias(c) for c in cols],
        )

    # Each summary goes to its own bucket and its two neighbours in one pass.
    sent = s.select("user_id", F.explode(F.array(*[role(k, v) for k, v in roles.items()])).alias("r"))
    neighbourhood = sent.groupBy("user_id", F.col("r.window_start").alias("window_start")).agg(
        *[F.max(f"r.{c}").alias(c) for c in cols]
    )
    rows = tx.where(F.col("user_id").isNotNull() & F.col("country").isNotNull()).withColumn(
        "window_start", bucket_start("event_time", gap_seconds)
    )
    j = rows.join(neighbourhood, ["user_id", "window_start"])
    c = F.col("country")
    lo = F.timestamp_micros(F.unix_micros("event_time") - F.lit(gap_seconds * MICROS))
    hi = F.timestamp_micros(F.unix_micros("event_time") + F.lit(gap_seconds * MICROS))
    prev_t = F.when(F.col("last1_c") != c, F.col("last1_t")).otherwise(F.col("last2_t"))
    next_t = F.when(F.col("first1_c") != c, F.col("first1_t")).otherwise(F.col("first2_t"))
    flagged = (
        (F.col("c_min") != c)
        | (F.col("c_max") != c)
        | F.coalesce(prev_t >= lo, F.lit(False))
        | F.coalesce(next_t <= hi, F.lit(False))
    )
    return j.where(flagged).select(*TX, F.lit(config.IMPOSSIBLE_TRAVEL).alias("fraud_type"))


def travel_hops(
    tx: DataFrame, gap_seconds: int = config.TRAVEL_WINDOW_SECONDS, slice_seconds: int = 60
) -> DataFrame:
    """Each transaction whose user's previous transaction (by event time, then
    txn_id, nulls last) was in another country at most ``gap`` earlier.

    The predecessor is found inside one-minute (user, slice) partitions with
    ``lag``; the first row of a slice takes the last row of the user's previous
    non-empty slice, found from per-slice aggregates. No partition holds a
    whole user, only one minute of them.
    """
    rows = tx.where(F.col("user_id").isNotNull() & F.col("country").isNotNull()).withColumn(
        "_slice", F.floor(F.unix_micros("event_time") / F.lit(slice_seconds * MICROS))
    )
    order = [F.col("event_time"), F.col("txn_id").asc_nulls_last()]
    sort_key = F.struct(F.col("event_time"), F.col("txn_id").isNull(), F.col("txn_id"))
    entry = F.struct(
        F.col("txn_id").alias("txn_id"), F.col("event_time").alias("event_time"), F.col("country").alias("country")
    )

    in_slice = Window.partitionBy("user_id", "_slice").orderBy(*order)
    rows = rows.withColumn("_prev", F.lag(entry).over(in_slice))

    last_of_slice = rows.groupBy("user_id", "_slice").agg(F.max_by(entry, sort_key).alias("_last"))
    prev_slice = last_of_slice.select(
        "user_id",
        "_slice",
        F.lag("_last").over(Window.partitionBy("user_id").orderBy("_slice")).alias("_prev_slice_last"),
    )
    j = rows.join(prev_slice, ["user_id", "_slice"], "left").withColumn(
        "p", F.coalesce(F.col("_prev"), F.col("_prev_slice_last"))
    )
    gap = seconds_between(F.col("event_time"), F.col("p.event_time"))
    return j.where(
        F.col("p").isNotNull() & (F.col("p.country") != F.col("country")) & (gap <= F.lit(float(gap_seconds)))
    ).select(
        "user_id",
        "txn_id",
        "event_time",
        "country",
        F.col("p.txn_id").alias("prev_txn_id"),
        F.col("p.event_time").alias("prev_event_time"),
        F.col("p.country").alias("prev_country"),
        gap.alias("gap_seconds"),
    )


def to_alert_rows(flagged: DataFrame, detected_at) -> DataFrame:
    """Shape labelled transactions as sink rows: amount to cents, detection time."""
    detected = ts_lit(detected_at) if not isinstance(detected_at, F.Column) else detected_at
    return flagged.select(
        "txn_id",
        "user_id",
        "event_time",
        "merchant_category",
        to_cents("amount").alias("amount"),
        "country",
        "city",
        "fraud_type",
        detected.alias("detected_at"),
    )


def fraud_alerts(
    tx: DataFrame,
    detected_at,
    threshold: float = config.HIGH_SPEND_THRESHOLD,
    window_seconds: int = config.TRAVEL_WINDOW_SECONDS,
    travel: str = "tumbling",
) -> DataFrame:
    """Both rules as one alert feed, one row per (transaction, rule).

    tx has one row per txn_id, so the union needs no further dedupe.
    """
    rule = travel_tumbling if travel == "tumbling" else travel_interval
    alerts = high_spend(tx, threshold).unionByName(rule(tx, window_seconds))
    return to_alert_rows(alerts, detected_at)


def reject_column() -> F.Column:
    """Name of the first sink column a row breaks, in sink order; null when it passes."""
    checks = [F.when(F.col(c).isNull(), F.lit(c)) for c in config.ALERT_COLUMNS if c != "fraud_type"]
    fraud_type_check = F.when(
        F.col("fraud_type").isNull() | ~F.col("fraud_type").isin(*config.FRAUD_TYPES), F.lit("fraud_type")
    )
    ordered = checks[:7] + [fraud_type_check] + checks[7:]
    return F.coalesce(*ordered)


def check_alert_rows(alerts: DataFrame) -> DataFrame:
    """Alert rows with ``reject_column`` added (amount already in sink form, so a
    null, NaN or oversized amount fails on amount)."""
    return alerts.withColumn("reject_column", reject_column())
