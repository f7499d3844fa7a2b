"""Keeping every core busy when an input arrives in too few pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread round-robin over ``min_partitions`` tasks when it has fewer.

    ``min_partitions`` defaults to the cluster's default parallelism. A large input already
    arrives in many splits and is returned unchanged, so no shuffle is added at scale; a
    small input stored in one block (one Parquet row group) is spread before costly per-row
    work such as tokenising, which would otherwise run in a single task.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(wanted) if df.rdd.getNumPartitions() < wanted else df
