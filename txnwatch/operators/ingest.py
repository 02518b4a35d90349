"""Ingest: raw topic messages to typed, unique transactions.

Steps, each its own function so that batch and streaming jobs share them:

1. ``decode``        value bytes -> payload fields, with the event-time text
                     parsed and a flag for values that are JSON objects.
2. ``parse``         keep messages with a usable event time (the tx fields).
3. ``quarantine``    the messages ``parse`` drops, with the reason.
4. ``first_arrival`` one row per txn_id: the copy that reached the broker first.

Skew guard and late-row listing (``future_dated``, ``late``) and the
duplicate-delivery report work on the parsed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch import config, schemas
from txnwatch.functions.time import parse_instant, seconds_between
from txnwatch.operators.ordering import prior_max
from txnwatch.sources.topic import distinct_messages

POSITION = ("topic_partition", "msg_offset", "broker_time")
ARRIVAL_ORDER = ("broker_time", "topic_partition", "msg_offset")
TX = config.TX_COLUMNS


JSON_SPACE = " \t\r\n"


def is_one_object(raw: F.Column) -> F.Column:
    """Whether a text begins as a JSON object and has nothing after it.

    If the first closing brace is also the last sign, nothing can follow. Other texts are
    parsed as first of two elements, and the value must leave that array whole. Bare NaN and
    Infinity, which the array's reader does not know, are read as numbers.
    """
    ends_once = lambda text: text.startswith("{") & (F.instr(text, "}") == F.length(text))
    text = F.trim(raw, F.lit(JSON_SPACE))
    plain = F.regexp_replace(raw, r":\s*[+-]?(NaN|Infinity|INF)", ":0")
    whole = F.json_array_length(F.concat(F.lit("["), plain, F.lit(",0]"))) == 2
    # Trimming is slow, and few texts need it.
    trimmed = text.startswith("{") & (ends_once(text) | F.coalesce(whole, F.lit(False)))
    return F.when(ends_once(raw), True).otherwise(trimmed)


def decode(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each message: position columns, ``raw`` text, ``is_object``,
    ``event_time_text``, ``event_time`` and the six other payload fields.

    ``from_json`` ignores extra keys, decodes escapes and keeps strings exactly. The amount is
    read with its JSON type: a number counts, and so does NaN, bare or quoted; any other text
    is null. Values that are not valid UTF-8, not JSON, no objects, or go on after the object
    are no JSON objects; text in single quotes is not JSON.
    """
    raw = F.col("value").cast("string")
    strict = {"columnNameOfCorruptRecord": schemas.CORRUPT_FIELD, "allowSingleQuotes": "false"}

    def with_typed(p: F.Column) -> F.Column:
        # Reading an amount with its JSON type is slow, so only a message whose amount is no
        # common number, or that does not fit the plain payload, is read again that way.
        amount = p.getField("amount")
        fits = p.getField(schemas.CORRUPT_FIELD).isNull() & (amount.isNull() | ((amount != 0) & (F.abs(amount) < float("inf"))))
        return F.struct(p.alias("p"), F.when(~fits, F.from_json(raw, schemas.WIRE_PAYLOAD, strict)).alias("typed"))

    # The parse sits in a one-row generator: the optimizer cannot push a later
    # filter on the parsed fields beneath it, which would parse each value twice.
    parsed = F.inline(F.transform(F.array(F.from_json(raw, schemas.PLAIN_PAYLOAD, strict)), with_typed))
    df = messages.select(*POSITION, *keep, "value", parsed)

    def read(name: str) -> F.Column:
        return F.when(F.col("typed").isNull(), F.col("p").getField(name)).otherwise(F.col("typed").getField(name))

    readable = F.col("p").isNotNull() & read(schemas.CORRUPT_FIELD).isNull()
    is_object = F.coalesce(readable & F.is_valid_utf8(raw) & is_one_object(raw), F.lit(False))
    # The same for the checks, apart from the parse, which runs as slower code.
    checked = F.struct(is_object.alias("is_object"), parse_instant(read("event_time")).alias("instant"))
    df = df.select("*", F.inline(F.array(checked)))

    def field(name: str):
        return F.when(F.col("is_object"), read(name))

    typed = F.col("typed").getField("amount")
    number = F.try_variant_get(typed, "$", "double")
    other = F.schema_of_variant(typed).isin("STRING", "BOOLEAN")
    amount = F.when(F.col("typed").isNull(), F.col("p").getField("amount")).otherwise(F.when(~other | F.isnan(number), number))

    return df.select(
        *POSITION,
        *keep,
        raw.alias("raw"),
        "is_object",
        field("event_time").alias("event_time_text"),
        F.when(F.col("is_object"), F.col("instant")).alias("event_time"),
        field("txn_id").alias("txn_id"),
        field("user_id").alias("user_id"),
        field("merchant_category").alias("merchant_category"),
        F.when(F.col("is_object"), amount).alias("amount"),
        field("country").alias("country"),
        field("city").alias("city"),
    )


def parse(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed rows of the messages that carry a usable event time.

    Columns: position, broker_time and the seven transaction fields. With
    ``distinct`` a message landed twice yields one row; the filter runs before
    that shuffle.
    """
    rows = decode(messages).where(F.col("event_time").isNotNull()).select(*POSITION, *TX)
    return distinct_messages(rows) if distinct else rows


def parse_event_times(messages: DataFrame) -> DataFrame:
    """Per JSON-object message: its event_time text and the instant it parses to."""
    rows = decode(messages).where(F.col("is_object"))
    return distinct_messages(rows.select("topic_partition", "msg_offset", "event_time_text", "event_time"))


def reject_reason() -> F.Column:
    return (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("event_time_text").isNull(), F.lit("no_event_time"))
        .when(F.col("event_time").isNull(), F.lit("bad_event_time"))
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Dead letters: every message ``parse`` drops, with the reason and raw text."""
    rows = decode(messages).withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())
    return distinct_messages(rows.select(*POSITION, "reason", "raw"))


def quarantine_by_day(dead_letters: DataFrame) -> DataFrame:
    """Dead letters per UTC arrival day and reason, with the first and last arrival."""
    from txnwatch.functions.time import bucket_start

    return (
        dead_letters.withColumn("arrival_date", F.to_date(bucket_start("broker_time", 86400)))
        .groupBy("arrival_date", "reason")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("messages"),
            F.min("broker_time").alias("first_arrival"),
            F.max("broker_time").alias("last_arrival"),
        )
    )


def first_arrival(parsed: DataFrame) -> DataFrame:
    """One row per txn_id: the copy that arrived first (broker_time, partition, offset).

    Later repeats are dropped whether they resend, correct or reuse the id;
    null ids form one group. An aggregate (``min_by``) rather than a window,
    so each task combines its copies before the shuffle.
    """
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    fields = F.struct(*[F.col(c) for c in TX if c != "txn_id"])
    kept = parsed.groupBy("txn_id").agg(F.min_by(fields, arrival).alias("t"))
    return kept.select("txn_id", *[F.col("t").getField(c).alias(c) for c in TX if c != "txn_id"]).select(*TX)


def transactions(messages: DataFrame) -> DataFrame:
    """Raw messages to tx: parsed, without unusable times, first arrival per txn_id.

    Copies of one message collapse in the same aggregate, so the whole ingest
    is one shuffle on txn_id.
    """
    return first_arrival(parse(messages, distinct=False))


def future_dated(parsed: DataFrame, skew_limit_seconds: int = config.SKEW_LIMIT_SECONDS) -> DataFrame:
    """Parsed rows dated more than the skew limit after their arrival."""
    ahead = seconds_between("event_time", "broker_time")
    return (
        parsed.withColumn("ahead_seconds", ahead)
        .where(F.col("ahead_seconds") > F.lit(float(skew_limit_seconds)))
        .select(*POSITION, "txn_id", "event_time", "ahead_seconds")
    )


def not_future_dated(parsed: DataFrame, skew_limit_seconds: int = config.SKEW_LIMIT_SECONDS) -> DataFrame:
    return parsed.where(seconds_between("event_time", "broker_time") <= F.lit(float(skew_limit_seconds)))


def late(
    parsed: DataFrame,
    delay_seconds: int = config.WATERMARK_DELAY_SECONDS,
    skew_limit_seconds: int = config.SKEW_LIMIT_SECONDS,
    stage_dir: str | None = None,
) -> DataFrame:
    """Rows an event-time watermark of ``delay`` would drop, in arrival order.

    A row is late when its event time is more than ``delay`` behind the
    largest event time of all rows that arrived before it. Future-dated rows
    neither count nor move the maximum. The running maximum reads its input
    twice; with ``stage_dir`` the five columns it needs are written there once,
    so the raw messages are parsed once.
    """
    kept = not_future_dated(parsed, skew_limit_seconds).select(*POSITION, "txn_id", "event_time")
    if stage_dir is not None:
        kept.write.mode("errorifexists").parquet(stage_dir)
        kept = parsed.sparkSession.read.schema(kept.schema).parquet(stage_dir)
    with_max = prior_max(kept, "event_time", "broker_time", ("topic_partition", "msg_offset"), out="seen_max")
    behind = seconds_between("seen_max", "event_time")
    return (
        with_max.withColumn("behind_seconds", behind)
        .where(F.col("behind_seconds") > F.lit(float(delay_seconds)))
        .select(*POSITION, "txn_id", "event_time", "behind_seconds")
    )


def duplicate_deliveries(parsed: DataFrame) -> DataFrame:
    """Transaction ids delivered in two or more messages, resends vs conflicting copies.

    Two aggregates: per (txn_id, content) then per txn_id, both combined
    map-side. Nulls compare equal and NaN equals NaN in grouping.
    """
    content = [c for c in TX if c != "txn_id"]
    per_variant = (
        parsed.where(F.col("txn_id").isNotNull())
        .groupBy("txn_id", *content)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("broker_time").alias("first_arrival"),
            F.max("broker_time").alias("last_arrival"),
        )
    )
    return (
        per_variant.groupBy("txn_id")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("variants"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "txn_id",
            F.col("copies").cast("bigint").alias("copies"),
            F.col("variants").cast("bigint").alias("variants"),
            "first_arrival",
            "last_arrival",
            (F.col("variants") > 1).alias("conflicting"),
        )
    )


def encode(tx: DataFrame) -> DataFrame:
    """Transactions as unkeyed JSON messages (the wire format the monitor reads).

    event_time is ISO-8601 UTC with 'Z', microseconds only when non-zero;
    null fields are left out.
    """
    from txnwatch.functions.time import iso_utc_text

    payload = F.struct(
        F.col("txn_id"),
        F.col("user_id"),
        iso_utc_text("event_time").alias("event_time"),
        F.col("merchant_category"),
        F.col("amount"),
        F.col("country"),
        F.col("city"),
    )
    return tx.select(F.to_json(payload).alias("value"))
