"""Streaming ingest that gives the same transactions however the topic is cut into micro-batches.

Spark's own watermark moves once per micro-batch, so what it drops depends on their size.
Here every message is judged by the messages that arrived before it, in this micro-batch or
an earlier one: it is late when an event time more than 15 minutes later has been seen, and
a repeat when a kept copy of its transaction is at most 30 minutes behind the latest event
time. Between micro-batches only the latest event time and the ids that can still matter are
carried, as a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch import config
from txnwatch.functions.time import seconds_between
from txnwatch.operators.ingest import ARRIVAL_ORDER, POSITION, TX, decode, reject_reason
from txnwatch.operators.ordering import prior_max
from txnwatch.sources.topic import distinct_messages

MICROS = 1_000_000
#: A kept transaction is remembered while it is this close to the latest event time.
REMEMBERED_SECONDS = 2 * config.WATERMARK_DELAY_SECONDS
#: Carried between micro-batches: kept ids, and in one row without a time the latest event time.
CARRIED = T.StructType(
    [T.StructField("txn_id", T.StringType()), T.StructField("kept_time", T.TimestampType()), T.StructField("seen_micros", T.LongType())]
)


def classified(messages: DataFrame, skew_limit_seconds: int = config.SKEW_LIMIT_SECONDS) -> DataFrame:
    """Decoded messages; ``reason`` tells why one cannot be used: unreadable, or dated ahead."""
    ahead = seconds_between("event_time", "broker_time") > F.lit(float(skew_limit_seconds))
    reason = F.coalesce(reject_reason(), F.when(ahead, F.lit("future_dated")))
    return decode(messages).select(*POSITION, *TX, reason.alias("reason"), "raw")


def rejects(decoded: DataFrame) -> DataFrame:
    """Messages that the stream cannot use, once each."""
    return distinct_messages(decoded.where(F.col("reason").isNotNull()).select(*POSITION, "reason", "raw"))


def arrivals(decoded: DataFrame) -> DataFrame:
    """Usable transactions, one row per message."""
    return distinct_messages(decoded.where(F.col("reason").isNull()).select(*POSITION, *TX))


def with_lateness(rows: DataFrame, seen_micros: int | None, delay_seconds: int = config.WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Add ``seen``, the latest event time (in microseconds) of all earlier arrivals, and ``late``."""
    rows = prior_max(rows, "event_time", "broker_time", ("topic_partition", "msg_offset"), out="seen", coarse_seconds=None)
    seen = F.greatest(F.unix_micros("seen"), F.lit(seen_micros).cast("long"))
    behind = F.col("seen") - F.unix_micros("event_time") > delay_seconds * MICROS
    return rows.select(*POSITION, *TX, seen.alias("seen")).withColumn("late", F.coalesce(behind, F.lit(False)))


def by_occurrence(rows: DataFrame, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows whose id occurs once, in ``rows`` and ``known`` together, and the others.

    Counting ids is cheap beside sorting whole rows by id, which only repeated ids need.
    """
    ids = rows.select("txn_id")
    ids = ids if known is None else ids.unionByName(known.select("txn_id"))
    repeated = ids.groupBy("txn_id").count().where("count > 1").select(F.col("txn_id").alias("repeated_id"))
    same = F.col("txn_id").eqNullSafe(F.col("repeated_id"))
    return rows.join(repeated, same, "left_anti"), rows.join(repeated, same, "left_semi")


def without_repeats(rows: DataFrame, carried: DataFrame, remembered_seconds: int = REMEMBERED_SECONDS) -> DataFrame:
    """Rows that repeat no kept one."""
    single, several = by_occurrence(rows, carried.where("kept_time is not null"))
    return single.select(*POSITION, *TX).unionByName(_folded(several, carried, remembered_seconds))


def _folded(rows: DataFrame, carried: DataFrame, remembered_seconds: int) -> DataFrame:
    """Rows that repeat no kept one, by a fold over each id's copies in order of arrival.

    Of copies that arrived while the latest event time stood still only the first can be
    kept, so the others go before the fold, combined within each task. A very common id
    then costs one entry for each advance of that time, not one for each copy.
    """
    row = F.struct(*ARRIVAL_ORDER, *[c for c in TX if c != "txn_id"])
    first = rows.groupBy("txn_id", "seen").agg(F.min_by(row, F.struct(*ARRIVAL_ORDER)).alias("row"))
    known = carried.where("kept_time is not null").select("txn_id", F.lit(None).cast("long").alias("seen"), F.lit(None).cast(first.schema["row"].dataType).alias("row"), F.unix_micros("kept_time").alias("kept"))
    copies = first.withColumn("kept", F.lit(None).cast("long")).unionByName(known).groupBy("txn_id")
    entry = F.when(F.col("row").isNotNull(), F.struct("row", "seen"))
    copies = copies.agg(F.max("kept").alias("kept"), F.sort_array(F.collect_list(entry)).alias("copies"))
    rows_type = f"array<{first.schema['row'].dataType.simpleString()}>"

    def judge(state, copy):
        repeat = F.coalesce(state["kept"] >= copy["seen"] - remembered_seconds * MICROS, F.lit(False))
        after = F.struct(
            F.greatest(state["kept"], F.unix_micros(copy["row"]["event_time"])).alias("kept"),
            F.concat(state["rows"], F.array(copy["row"])).cast(rows_type).alias("rows"),
        )
        return F.when(repeat, state).otherwise(after)

    start = F.struct(F.col("kept"), F.array().cast(rows_type).alias("rows"))
    kept = copies.select("txn_id", F.explode(F.aggregate("copies", start, judge, lambda state: state["rows"])).alias("r"))
    return kept.select("txn_id", "r.*").select(*POSITION, *TX)


def first_of_each_id(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows whose id was never kept before; of several in this micro-batch the first to arrive."""
    row = F.struct(*POSITION, *[c for c in TX if c != "txn_id"])
    single, several = by_occurrence(rows)
    first = several.groupBy("txn_id").agg(F.min_by(row, F.struct(*ARRIVAL_ORDER)).alias("r")).select("txn_id", "r.*")
    first = single.select(*POSITION, *TX).unionByName(first.select(*POSITION, *TX))
    known = known.select(F.col("txn_id").alias("known_id"))
    return first.join(known, F.col("txn_id").eqNullSafe(F.col("known_id")), "left_anti")
