"""Sums and arithmetic over one integer column, widened so nothing wraps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numeric import plus_one, square, square_udf


def increment(df: DataFrame, col: str, out: str = "value_plus_one") -> DataFrame:
    """Append ``out = col + 1`` in 64 bits."""
    return df.withColumn(out, plus_one(F.col(col)))


def square_native(df: DataFrame, col: str, out: str = "value_squared_with_function") -> DataFrame:
    """Append ``out = col * col`` computed by a native 64-bit expression."""
    return df.withColumn(out, square(F.col(col)))


def square_with_udf(df: DataFrame, col: str, out: str = "value_squared_with_udf") -> DataFrame:
    """Append ``out = col * col`` computed by a row-wise Python function."""
    return df.withColumn(out, square_udf(F.col(col)))


def incremented_values(df: DataFrame, col: str) -> DataFrame:
    """``(value, value_plus_one)`` for every row; null stays null."""
    return df.select(F.col(col).alias("value"), plus_one(F.col(col)).alias("value_plus_one"))


def sum_values(df: DataFrame, col: str) -> DataFrame:
    """One row, ``total``: the 64-bit sum of the non-null values, null when there are none."""
    return df.agg(F.sum(F.col(col).cast("bigint")).alias("total"))


def sum_incremented(df: DataFrame, col: str) -> DataFrame:
    """One row, ``total``: the sum after adding one to each non-null value."""
    return df.agg(F.sum(plus_one(F.col(col))).alias("total"))


def squared_values(df: DataFrame, col: str) -> DataFrame:
    """``(value, value_squared_with_udf, value_squared_with_function)`` for every row.

    The first square comes from row-wise Python code, the second from a native expression;
    both are 64-bit and always equal.
    """
    value = F.col(col)
    return df.select(value.alias("value"),
                     square_udf(value).alias("value_squared_with_udf"),
                     square(value).alias("value_squared_with_function"))


def sum_of_squares_check(squares: DataFrame) -> DataFrame:
    """One row: both square totals as exact ``decimal(38,0)`` sums, and whether they agree."""
    exact = "decimal(38,0)"
    totals = squares.agg(
        F.sum(F.col("value_squared_with_udf").cast(exact)).alias("udf_total"),
        F.sum(F.col("value_squared_with_function").cast(exact)).alias("native_total"))
    return totals.select(F.col("udf_total").cast(exact).alias("udf_total"),
                         F.col("native_total").cast(exact).alias("native_total"),
                         F.col("udf_total").eqNullSafe(F.col("native_total")).alias("totals_agree"))
