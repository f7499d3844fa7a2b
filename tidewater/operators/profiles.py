"""Column profiles: gaps, distinct values, range and most frequent value of every column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profiles(table: DataFrame, name: str) -> DataFrame:
    """``(table_name, column_name, rows, nulls, blanks, distinct_values, smallest, largest, top_value, top_count)``.

    All columns are profiled in one pass: each row gives one value per column, and equal values are counted
    in each task before they are shuffled. Whole numbers are compared by size; dates and text in
    the order of their written form. ``blanks`` counts text that is empty or only spaces. Of equally
    frequent values the smallest is the top value. A column without values has nulls and zeros.
    """
    def cell(field: T.StructField):
        number = F.col(field.name) if isinstance(field.dataType, T.IntegralType) else F.lit(None)
        blank = F.trim(field.name) == "" if isinstance(field.dataType, T.StringType) else F.lit(False)
        return F.struct(F.lit(field.name).alias("column_name"), number.cast("bigint").alias("number"),
                        F.col(field.name).cast("string").alias("text"), F.coalesce(blank, F.lit(False)).alias("blank"))

    names = table.sparkSession.createDataFrame([(c, None, None, False, 0) for c in table.columns],
                                               "column_name string, number bigint, text string, blank boolean, times bigint")
    values = table.select(F.explode(F.array(*map(cell, table.schema.fields))).alias("v")).select("v.*")
    values = values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("times"))
    value, known = F.struct("number", "text"), F.col("text").isNotNull()
    profiles = values.unionByName(names).groupBy("column_name").agg(
        F.sum("times").alias("rows"), F.sum(F.when(known, 0).otherwise(F.col("times"))).alias("nulls"),
        F.sum(F.when(F.col("blank"), F.col("times")).otherwise(0)).alias("blanks"), F.count("text").alias("distinct_values"),
        F.min(F.when(known, value))["text"].alias("smallest"), F.max(F.when(known, value))["text"].alias("largest"),
        F.min(F.when(known, F.struct((-F.col("times")).alias("rank"), "number", "text"))).alias("top"))
    return profiles.select(F.lit(name).alias("table_name"), "column_name", "rows", "nulls", "blanks", "distinct_values", "smallest", "largest",
                           F.col("top.text").alias("top_value"), F.coalesce(-F.col("top.rank"), F.lit(0)).alias("top_count"))
