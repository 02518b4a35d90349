"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """Smallest vertex id reachable from each vertex.

    ``edges`` has two long columns ``a`` and ``b``; direction does not matter,
    loops, repeats and nulls are ignored. Returns ``id`` and ``component`` for
    every vertex that has an edge to another one.

    Every round joins each vertex to the smallest neighbour it knows, first
    over all its neighbours and then over the smaller ones, which halves the
    depth of the trees. Only minima are gathered per vertex, so a vertex with
    very many neighbours costs no more memory than any other. Rounds are written
    to ``folder``, a shared one, so a lost executor costs one round at most.
    """

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    down = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down = saved(down, "edges")
    step, before = 0, None
    while True:
        step += 1
        # Larger neighbours of each vertex move to its smallest neighbour.
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("v"), F.least("a", "m").alias("m"))
        up = down.join(least, F.col("b") == F.col("v")).select("a", F.col("m").alias("b"))
        # Then every vertex hands its smallest parent to its other parents.
        best = up.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "v")
        moved = up.join(best, F.col("a") == F.col("v")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = saved(best.select(F.col("v").alias("a"), F.col("m").alias("b")).union(moved).distinct(), f"round-{step}")
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            members = down.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return members.union(down.select("b", "b").distinct())
        before = now
