"""Places of rows in an order, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.graphs import saved

_PART = 33  # monotonically_increasing_id keeps the number of the partition from this bit on


def ranked(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with ``rank`` (from 0, by ``order`` among rows of the same ``group``) and the group's ``size``.

    Rows are cut into ranges of (group, order), so a group of any size is spread over many tasks. Each
    range is numbered on its own; what stands before it is added from counts, of which there are no
    more than ranges and groups together. Nulls are a group, and come first in an order. Pass narrow
    rows from a saved table: choosing the ranges reads them once more.
    """
    placed = saved(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", _PART)
    runs = placed.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_group", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_n").over(Window.partitionBy("_group")).alias("size"))
    return placed.join(saved(runs, "ranges"), F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part"))).select(
        *df.columns, (F.col("_at") + F.col("_shift")).alias("rank"), "size")
