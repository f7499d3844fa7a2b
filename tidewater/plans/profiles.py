"""A first look at the tables before they are used."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import profiles
from tidewater.tables import read_table

PROFILED_TABLES = ["people", "organisations", "memberships", "departments", "employees", "salaries", "project_assignments", "employee_ages"]


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, distinct values, range and most frequent value of every column of the people, organisation and workforce tables."""
    return reduce(DataFrame.unionByName, (profiles.column_profiles(read_table(spark, data_dir, name), name) for name in PROFILED_TABLES))
