"""What was valid when: the history of each id as periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def favourite_history(records: DataFrame) -> DataFrame:
    """``(id, favNumber, name, valid_from, valid_to)``: the periods in which an id's values stayed the same.

    A record is valid from its ``file_time`` until a later one says something else; ``valid_to`` is null for
    the period still valid. Of records with the same time the one with the last file name counts, then the
    greatest number, then the last name, nulls lowest. Only one record for each id and time is put in order, so repeats
    and resent files add nothing to an id's share of the work. Records without an id are left out.
    """
    times = records.where(F.col("id").isNotNull()).groupBy("id", "file_time").agg(
        F.max(F.struct("file_name", "favNumber", "name")).alias("last"))
    by_time = Window.partitionBy("id").orderBy("file_time")
    values = times.select("id", "file_time", F.struct("last.favNumber", "last.name").alias("now"))
    changes = values.withColumn("before", F.lag("now").over(by_time)).where("NOT (before <=> now)")
    return changes.select("id", "now.favNumber", "now.name", F.col("file_time").alias("valid_from"),
                          F.lead("file_time").over(by_time).alias("valid_to"))


def valid_at(questions: DataFrame, history: DataFrame, time_col: str) -> DataFrame:
    """``questions`` with the ``favNumber`` and ``name`` that were valid for their ``id`` at ``time_col``.

    Nulls where nothing was known yet. Questions and periods of an id are put in one order by time, and
    each question takes the last period before it: no question meets all periods of its id.
    """
    asked = questions.select("id", F.col(time_col).alias("time"), F.lit(1).alias("asks"), F.struct(*questions.columns).alias("question"))
    periods = history.select("id", F.col("valid_from").alias("time"), F.lit(0).alias("asks"), F.struct("favNumber", "name").alias("value"))
    order = Window.partitionBy("id").orderBy("time", "asks").rowsBetween(Window.unboundedPreceding, 0)
    both = asked.unionByName(periods, allowMissingColumns=True)
    return both.withColumn("value", F.last("value", ignorenulls=True).over(order)).where("asks = 1").select("question.*", "value.favNumber", "value.name")
