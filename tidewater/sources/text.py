"""Plain text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _require_path(path: str | None) -> str:
    if path is None:
        raise ValueError("a path is required")
    return path


def without_return(lines: DataFrame) -> DataFrame:
    """Drop one carriage return from the end of every ``value``."""
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def scan_text(spark: SparkSession, path: str, keep_returns: bool = False) -> DataFrame:
    """Every line of every file under ``path`` as a ``value`` string, blank lines included.

    Only a line feed ends a line. One carriage return before it is dropped unless
    ``keep_returns`` is set; others stay in the line. Sub-folders are read too, and no
    partition columns are added. Large files are split across tasks.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(_require_path(path))
    return lines if keep_returns else without_return(lines)
