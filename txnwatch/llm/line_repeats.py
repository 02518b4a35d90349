"""Passages of whole lines that stand earlier in the corpus, removed by DataFrame operations.

A passage is the shortest run of lines from a given line on, or up to a given line,
that holds enough words. Any longer run that stands earlier is covered by such
passages to both its ends: those that begin at its lines reach its first line, and
those that end at its lines reach its last. The smallest line hash of each passage is
its fingerprint, so equal passages always share one. Passages whose fingerprint stands
at two places or more are compared in full with their first occurrence, and all lines
that later passages cover go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnwatch.session import run_dir

KEY = ("_id", "_hash")


def _passages(docs: DataFrame, min_words: int) -> DataFrame:
    """The shortest passages of at least ``min_words`` words from each line on and up to each.

    Ordered by the words before each line, the passage that begins at a line is a range
    frame: all lines that begin less than ``min_words`` words later. Ordered by the words
    up to each line's end, so is the passage that ends at it. One that is the shortest
    both ways is given once.
    """
    lines = (
        docs.select(*KEY, F.posexplode(F.split("_text", "\n")).alias("line", "content"))
        .select(*KEY, "line", F.xxhash64("content").alias("hash"), F.regexp_count("content", F.lit(r"\S+")).alias("words"))
        .where("words > 0")
        .distinct()
    )
    in_order = Window.partitionBy(*KEY).orderBy("line")
    lines = lines.withColumn("upto", F.sum("words").over(in_order)).withColumn("before", F.col("upto") - F.col("words"))
    ahead = Window.partitionBy(*KEY).orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy(*KEY).orderBy("upto").rangeBetween(1 - min_words, 0)

    def passage(frame: WindowSpec) -> Column:
        return F.struct(
            F.min("line").over(frame).alias("line"),
            F.max("line").over(frame).alias("last"),
            F.min(F.struct("hash", "line")).over(frame).alias("least"),
            F.xxhash64(F.collect_list("hash").over(frame)).alias("passage"),
            F.sum("words").over(frame).alias("words"),
        )

    both = lines.select(*KEY, F.col("words").alias("own"), passage(ahead).alias("ahead"), passage(behind).alias("behind"))
    # Without its last line, a passage that is the shortest from its first line on is too short.
    full = F.when(F.col("ahead.words") >= min_words, F.col("ahead")), F.when(F.col("behind.words") - F.col("own") >= min_words, F.col("behind"))
    return both.select(*KEY, F.inline(F.array_compact(F.array(*full)))).drop("words")


def without_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 50,
    removed_column: str | None = None,
) -> DataFrame:
    """The documents without the lines of runs of ``min_words`` words or more that stand earlier.

    Earlier means a smaller id, or an earlier line of the same document. The first
    occurrence of a run stays, shorter repeats stay, and so does a document that
    loses all its lines, with an empty text. ``removed_column`` names a further
    column with the number of lines removed.

    A null or empty text stays as it is; null ids come before all others. Rows that
    are equal in id and text count as one document and stay equal. Any other
    columns pass through unchanged, whatever their names.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "line-repeats")
    keyed = docs.select(F.struct("*").alias("_row"), F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    keyed = keyed.withColumn("_hash", F.xxhash64("_text"))

    _passages(keyed, min_words).write.parquet(f"{folder}/passages")
    passages = spark.read.parquet(f"{folder}/passages")
    place = F.struct(*KEY, F.col("least.line"))
    repeated = (
        passages.groupBy(F.col("least.hash").alias("mark"))
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first <> last")
        .select("mark")
    )
    likely = passages.join(repeated, passages["least.hash"] == repeated["mark"], "left_semi")
    first = (
        likely.groupBy("passage")
        .agg(F.min(F.struct(*KEY, "line")).alias("first"), F.count("*").alias("times"))
        .where("times > 1")
        .select("passage", "first")
    )
    covered = (
        likely.join(first, "passage")
        .where(F.struct(*KEY, "line") > F.col("first"))
        .select(*KEY, F.explode(F.sequence("line", "last")).alias("line"))
        .distinct()
    )
    in_order = Window.partitionBy(*KEY).orderBy("line")
    runs = (
        covered.withColumn("run", F.col("line") - F.row_number().over(in_order))
        .groupBy(*KEY, "run")
        .agg(F.min("line").alias("low"), F.max("line").alias("high"))
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    )
    runs = runs.select(F.col("_id").alias("run_id"), F.col("_hash").alias("run_hash"), "runs")
    joined = keyed.join(runs, F.col("_id").eqNullSafe(F.col("run_id")) & (F.col("_hash") == F.col("run_hash")), "left")
    kept = F.filter(
        F.split("_text", "\n"), lambda _, i: ~F.exists("runs", lambda r: (i >= r["low"]) & (i <= r["high"]))
    )
    text = F.when(F.col("runs").isNull(), F.col("_text")).otherwise(F.array_join(kept, "\n"))
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["high"] - r["low"] + 1)
    columns = [text.alias(c) if c == text_column else F.col("_row")[c].alias(c) for c in docs.columns]
    if removed_column:
        columns.append(F.coalesce(removed, F.lit(0)).alias(removed_column))
    return joined.select(columns)
