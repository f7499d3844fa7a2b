"""Top-k lists and ranks that never move a whole table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, key: str, k: int, rank_col: str = "rank",
          largest: bool = True, extra: list[str] | None = None) -> DataFrame:
    """``(rank, key, measure, *extra)`` for the ``k`` rows with the largest measure.

    With ``largest=False`` the smallest measures come first. Ties on the measure go to the
    smaller key (binary string order, which is code point order). Null keys are not ranked.
    Each task keeps only its own top ``k`` before the final merge, so at most ``k`` rows per
    task cross the network; the row numbers are then given to those ``k`` rows alone.
    """
    order = [F.desc(measure) if largest else F.asc(measure), F.asc(key)]
    best = df.where(F.col(key).isNotNull()).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col),
                       F.col(key), *[F.col(c) for c in (extra or [])], F.col(measure))


def rank_lookup(df: DataFrame, measure: str, rank_col: str, by: str | None = None) -> DataFrame:
    """``([by,] measure, rank_col)``: for each distinct value, 1 plus the rows with a larger value.

    Rather than ordering every row in one task, the distinct measure values are counted
    (a table no longer than the number of distinct values, which for a count is at most
    about the square root of twice its total) and ranked by a running sum over that
    histogram, separately for each value of ``by``.
    """
    keys = ([by] if by else []) + [measure]
    histogram = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    window = Window.partitionBy(by) if by else Window
    above = window.orderBy(F.desc(measure)).rowsBetween(Window.unboundedPreceding, -1)
    return histogram.select(
        *[F.col(k) for k in keys],
        (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("bigint").alias(rank_col))
