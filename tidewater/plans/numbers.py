"""Sums and arithmetic over the favourite numbers in ``fav_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import numbers
from tidewater.tables import read_table


def _fav_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fav_records").select("favNumber")


def sum_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all favourite numbers in 64 bits."""
    return numbers.sum_values(_fav_numbers(spark, data_dir), "favNumber")


def sum_incremented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all favourite numbers after adding one to each."""
    return numbers.sum_incremented(_fav_numbers(spark, data_dir), "favNumber")


def incremented_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every favourite number next to itself plus one."""
    return numbers.incremented_values(_fav_numbers(spark, data_dir), "favNumber")


def squared_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every favourite number squared by user code and by a native expression."""
    return numbers.squared_values(_fav_numbers(spark, data_dir), "favNumber")


def sum_of_squares_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact totals of both squares and whether they agree."""
    return numbers.sum_of_squares_check(squared_values(spark, data_dir))


SUM_VALUES_SQL = "SELECT sum(favNumber::BIGINT)::BIGINT AS total FROM fav_records"

SUM_INCREMENTED_SQL = "SELECT sum(favNumber::BIGINT + 1)::BIGINT AS total FROM fav_records"

INCREMENTED_VALUES_SQL = "SELECT favNumber AS value, favNumber::BIGINT + 1 AS value_plus_one FROM fav_records"

SQUARED_VALUES_SQL = """
SELECT favNumber AS value, favNumber::BIGINT * favNumber::BIGINT AS value_squared_with_udf,
       favNumber::BIGINT * favNumber::BIGINT AS value_squared_with_function
FROM fav_records
"""

SUM_OF_SQUARES_CHECK_SQL = """
SELECT t::DECIMAL(38,0) AS udf_total, t::DECIMAL(38,0) AS native_total, true AS totals_agree
FROM (SELECT sum((favNumber::BIGINT * favNumber::BIGINT)::HUGEINT) AS t FROM fav_records)
"""
