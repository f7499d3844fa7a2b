"""Streaming sinks: appended row feeds and published tables of running results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming.published import Publisher

# Run until everything that has arrived is processed, then stop; the next start resumes.
AVAILABLE_NOW = {"availableNow": True}
BUCKETS = 16


def _writer(stream: DataFrame, checkpoint: str, trigger: dict | None, name: str | None):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    return writer.queryName(name) if name else writer


def stream_append(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Append every new row, unchanged, to the Parquet table at ``sink``.

    The sink's commit log makes each micro-batch land exactly once, also when a batch is
    retried after a failure; readers of ``sink`` see only committed files.
    """
    return (_writer(stream, checkpoint, trigger, name).format("parquet").outputMode("append")
            .start(sink))


def stream_result(result: DataFrame, table: str, checkpoint: str, keys: list[str], trigger: dict | None = None,
                  name: str | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Keep the whole running result, one row for each value of ``keys``, published at ``table``.

    After every micro-batch the rows that it changed replace those with the same keys; only their
    buckets are written. ``read_published`` reads the newest version and never finds a gap or half an update.
    Take so many ``buckets`` that one holds about 100 MB; a table keeps the number it began with.
    The running state lives in the checkpoint.
    """
    return (_writer(result, checkpoint, trigger, name).outputMode("update")
            .foreachBatch(Publisher(table).update(keys, buckets)).start())


def stream_distinct_count(seen: DataFrame, table: str, checkpoint: str, column: str, trigger: dict | None = None,
                          name: str | None = None) -> StreamingQuery:
    """Keep the number of distinct rows of a stream published at ``table``, as one row with ``column``.

    ``seen`` holds the batch times at which each value came first and last (see ``first_seen``): where
    they are equal the value is new, and only these are counted and added to the number so far.
    """
    return (_writer(seen.where("first_seen = last_seen"), checkpoint, trigger, name).outputMode("update")
            .foreachBatch(Publisher(table).add(column)).start())
