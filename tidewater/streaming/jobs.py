"""The streaming jobs: record and line feeds, running counts, and a fan-out of both.

Each job returns its running query (or queries). With the default trigger a job processes
whatever has arrived and stops; started again with the same checkpoint it carries on with
the files that arrived since, without reading any file twice. Pass
``trigger={"processingTime": "1 minute"}`` to keep a job running, and ``max_files`` to bound
how many new files one micro-batch takes on when a backlog has built up.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import words
from tidewater.schemas import FAV_RECORD
from tidewater.streaming.sinks import stream_append, stream_distinct_count, stream_result
from tidewater.streaming.sources import stream_json_files, stream_lines


def running_count(stream: DataFrame, key: str) -> DataFrame:
    """Running number of rows per ``key`` value since the stream began; null is one group.

    Rows are counted within each task before the state update, so a very common key adds
    one row per task to the shuffle. Without event time no row is ever late and the state
    keeps one row per distinct key.
    """
    return stream.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def first_seen(stream: DataFrame, key: str) -> DataFrame:
    """``(key, first_seen, last_seen)``: the times of the first and last batch that brought each value."""
    return stream.select(key, F.current_timestamp().alias("at")).groupBy(key).agg(
        F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))


def fav_records_feed(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Append every favourite-number record of the arriving JSON files to ``sink``."""
    records = stream_json_files(spark, source, FAV_RECORD, max_files)
    return stream_append(records, sink, checkpoint, trigger)


def fav_number_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                      trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Running count of records per ``favNumber`` (null is one group), published after each batch."""
    counts = running_count(stream_json_files(spark, source, FAV_RECORD, max_files), "favNumber")
    return stream_result(counts, table, checkpoint, ["favNumber"], trigger)


def fav_stream_fan_out(spark: SparkSession, source: str, sink: str, table: str, feed_checkpoint: str,
                       counts_checkpoint: str, trigger: dict | None = None,
                       max_files: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Run the record feed and the running counts side by side over one folder.

    The two queries keep separate checkpoints, so either can be stopped and restarted on
    its own.
    """
    feed = fav_records_feed(spark, source, sink, feed_checkpoint, trigger, max_files)
    counts = fav_number_counts(spark, source, table, counts_checkpoint, trigger, max_files)
    return feed, counts


def text_lines_feed(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Append every line of the arriving text files to ``sink`` as ``value``."""
    return stream_append(stream_lines(spark, source, max_files), sink, checkpoint, trigger)


def stream_word_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                       trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Running, case-sensitive counts of raw tokens of the arriving lines, as ``(value, count)``.

    Lines are split by the same ``tokenize`` step as the batch word counts.
    """
    lines = stream_lines(spark, source, max_files)
    tokens = words.tokenize(lines).withColumnRenamed("word", "value")
    return stream_result(running_count(tokens, "value"), table, checkpoint, ["value"], trigger)


def stream_vocabulary_size(spark: SparkSession, source: str, table: str, checkpoint: str,
                           trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Running ``vocabulary_size`` of the arriving text files, published as one number after each batch.

    The state holds every distinct token once, so repeated lines and files change nothing; a batch
    adds the number of its new tokens to the number so far.
    """
    tokens = words.vocabulary_tokens(stream_lines(spark, source, max_files, keep_returns=True))
    return stream_distinct_count(first_seen(tokens, "word"), table, checkpoint, "vocabulary_size", trigger)


def latest_favourites(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Latest favourite number and name of every id, as ``(id, favNumber, name, file_time)``.

    ``records`` is a stream with these columns and ``file_name``. The record with the greatest
    ``file_time`` counts, whenever it arrives; ties go to the last file name, then the greatest
    number, then the last name, nulls lowest. Records without an id are left out.
    """
    newest = F.max(F.struct("file_time", "file_name", "favNumber", "name")).alias("newest")
    latest = records.where(F.col("id").isNotNull()).groupBy("id").agg(newest)
    return stream_result(latest.select("id", "newest.favNumber", "newest.name", "newest.file_time"), table, checkpoint, ["id"], trigger)


def arrival_bursts(records: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                   gap: datetime.timedelta = datetime.timedelta(hours=24), late: str = "3 days") -> StreamingQuery:
    """Append the bursts of every id to ``sink`` once they are over, as ``(id, burst_start, burst_end, records)``.

    ``records`` is a stream with ``id`` and ``file_time``. A burst ends where nothing comes for ``gap``. It is over, and
    leaves the running state, when records ``late`` by that much can no longer join it; later ones are
    dropped. ``open_bursts`` reads those not over yet. Records without an id are left out.
    """
    # Spark joins a record that comes exactly at a session's end, where a new burst should start.
    session = F.session_window("file_time", f"{gap // datetime.timedelta(microseconds=1) - 1} microseconds")
    bursts = (records.where(F.col("id").isNotNull()).withWatermark("file_time", late).groupBy("id", session)
              .agg(F.min("file_time").alias("burst_start"), F.max("file_time").alias("burst_end"), F.count(F.lit(1)).alias("records")))
    return stream_append(bursts.select("id", "burst_start", "burst_end", "records"), sink, checkpoint, trigger)


def open_bursts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The bursts that a stopped ``arrival_bursts`` job still waits to see the end of."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.id", F.col("value.min").alias("burst_start"), F.col("value.max").alias("burst_end"), F.col("value.count").alias("records"))
