"""Structured Streaming jobs over folders where files keep arriving.

Sources read each new file once and remember what they read in the query's checkpoint, so a
stopped job resumes where it left off. Row feeds append to a Parquet table (exactly once,
through the sink's commit log); running counts keep their state in the checkpoint and
publish the rows that changed after every micro-batch.
"""

from tidewater.streaming.jobs import (arrival_bursts, fav_number_counts, fav_records_feed, fav_stream_fan_out,
                                      latest_favourites, open_bursts, running_count, stream_vocabulary_size,
                                      stream_word_counts, text_lines_feed)
from tidewater.streaming.published import read_published
from tidewater.streaming.sinks import stream_append, stream_distinct_count, stream_result
from tidewater.streaming.sources import stream_json_files, stream_lines

__all__ = [
    "fav_number_counts", "fav_records_feed", "fav_stream_fan_out", "running_count", "stream_word_counts",
    "text_lines_feed", "latest_favourites", "stream_vocabulary_size", "stream_append", "stream_result",
    "stream_distinct_count", "read_published", "arrival_bursts", "open_bursts",
    "stream_json_files", "stream_lines",
]
