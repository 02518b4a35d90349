"""Running maximum over arrival order, computed without a global sort.

A plain ``max(...) OVER (ORDER BY arrival)`` moves every row into one task.
Here rows are cut into fine arrival slices (1 second by default): a window
inside each slice gives the maximum of earlier rows in the slice, and a
two-level prefix over the per-slice maxima (coarse slices of one hour, then
fine slices within each hour) gives the maximum of all earlier slices. Only
the per-slice aggregates, whose count is bounded by the time span and not by
the row count, are ever ordered together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def prior_max(
    df: DataFrame,
    value: str,
    time_col: str,
    tie_cols: Sequence[str] = (),
    out: str = "prior_max",
    fine_seconds: int = 1,
    coarse_seconds: int | None = 3600,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly earlier in
    (``time_col``, ``tie_cols``) order; null for the first row.

    With ``coarse_seconds=None`` the slices' maxima are ordered in one go, which
    is quicker for inputs that span a day or so.
    """
    us = F.unix_micros(F.col(time_col))
    rows = df.withColumn("_fine", F.floor(us / F.lit(fine_seconds * MICROS))).withColumn(
        "_coarse", F.floor(us / F.lit((coarse_seconds or 1) * MICROS))
    )
    earlier = Window.unboundedPreceding

    slices = rows.groupBy("_coarse", "_fine").agg(F.max(value).alias("_slice_max"))
    if coarse_seconds is None:
        before = F.max("_slice_max").over(Window.orderBy("_fine").rowsBetween(earlier, -1))
        return _with_prior(rows, slices.select("_fine", before.alias("_before_slice")), value, time_col, tie_cols, out)
    coarse = slices.groupBy("_coarse").agg(F.max("_slice_max").alias("_coarse_max"))
    coarse = coarse.select(
        "_coarse",
        F.max("_coarse_max").over(Window.orderBy("_coarse").rowsBetween(earlier, -1)).alias("_before_coarse"),
    )
    fine = slices.select(
        "_coarse",
        "_fine",
        F.max("_slice_max")
        .over(Window.partitionBy("_coarse").orderBy("_fine").rowsBetween(earlier, -1))
        .alias("_before_fine"),
    )
    before_slice = fine.join(coarse, "_coarse").select(
        "_fine", F.greatest("_before_fine", "_before_coarse").alias("_before_slice")
    )

    return _with_prior(rows, before_slice, value, time_col, tie_cols, out)


def _with_prior(rows: DataFrame, before_slice: DataFrame, value: str, time_col: str, tie_cols: Sequence[str], out: str) -> DataFrame:
    """The maximum of earlier rows from those in the same slice and from all slices before it."""
    order = [F.col(time_col)] + [F.col(c) for c in tie_cols]
    in_slice = Window.partitionBy("_fine").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_slice", F.max(value).over(in_slice))
    return (
        rows.join(before_slice, "_fine", "left")
        .withColumn(out, F.greatest("_in_slice", "_before_slice"))
        .drop("_fine", "_coarse", "_in_slice", "_before_slice")
    )
