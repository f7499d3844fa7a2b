"""Saving results as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the saved table.

    The path must not exist yet, so nothing already stored is ever replaced. Reading the
    saved table back cuts the lineage: later steps start from the files, and a lost
    executor costs a re-read instead of a recomputation.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
