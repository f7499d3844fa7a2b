"""Small tables built from values held by the caller."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_values(spark: SparkSession, values: Iterable, schema: StructType | str) -> DataFrame:
    """A distributed, typed table from rows or scalars held in the caller's process.

    Meant for parameters and lookup lists; data that grows belongs in files.
    Scalars are wrapped as one-column rows.
    """
    rows = [v if isinstance(v, (tuple, list, dict)) else (v,) for v in values]
    return spark.createDataFrame(rows, schema)
