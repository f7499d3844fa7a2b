"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tidewater.sources.text import without_return

LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _reader(spark: SparkSession, max_files_per_trigger: int | None) -> DataStreamReader:
    """A reader that looks up the files of a batch in a few tasks for each core.

    By default Spark takes a task for each file, up to 10,000, and starting them takes far longer than the
    look-up, for each batch and at each restart. A session with its own setting keeps it.
    """
    if spark.conf.get(LOOKUP_TASKS, None) is None:
        spark.conf.set(LOOKUP_TASKS, str(max(100, 4 * spark.sparkContext.defaultParallelism)))
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def stream_json_files(spark: SparkSession, path: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded table of the elements of JSON-array files arriving in ``path``.

    Files present at the start count; each file is read once. The declared schema avoids
    inference, which a stream cannot do anyway.
    """
    return _reader(spark, max_files_per_trigger).schema(schema).option("multiLine", "true").json(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 keep_returns: bool = False) -> DataFrame:
    """Unbounded ``value`` table of the lines of text files arriving in ``path``.

    Lines end as in ``scan_text``: at line feeds only, without one carriage return before it
    unless ``keep_returns`` is set. Blank lines are empty strings.
    """
    lines = _reader(spark, max_files_per_trigger).option("lineSep", "\n").text(path)
    return lines if keep_returns else without_return(lines)
