"""Questions about delivered record files: what came again, and what is the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import history, records
from tidewater.session import fresh_dir
from tidewater.streaming import jobs
from tidewater.streaming.published import read_published
from tidewater.tables import read_table


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record files that were delivered again under another name."""
    return records.resent_files(read_table(spark, data_dir, "fav_records"), ["id", "favNumber", "name"])


def _record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = read_table(spark, data_dir, "fav_records").schema
    # A stream reads folders, and a table of one file only by a pattern.
    return spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/fav_record[s].parquet")


def latest_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest favourite number and name of every id, kept up to date from the stream of records."""
    work = fresh_dir(spark, "latest_favourites")
    jobs.latest_favourites(_record_stream(spark, data_dir), f"{work}/latest", f"{work}/checkpoint").awaitTermination()
    return read_published(spark, f"{work}/latest")


def favourite_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id's favourite number and name over time, as periods."""
    return history.favourite_history(read_table(spark, data_dir, "fav_records"))


def arrival_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of records per id from the stream of records, those still open at its end included."""
    work = fresh_dir(spark, "arrival_bursts")
    jobs.arrival_bursts(_record_stream(spark, data_dir), f"{work}/bursts", f"{work}/checkpoint").awaitTermination()
    still_open = jobs.open_bursts(spark, f"{work}/checkpoint")
    return spark.read.schema(still_open.schema).parquet(f"{work}/bursts").unionByName(still_open)


RESENT_FILES_SQL = """
WITH f AS (SELECT file_name, min(file_time) AS file_time,
                  list_sort(list(DISTINCT {'i': id, 'f': favNumber, 'n': name})) AS content
           FROM fav_records GROUP BY file_name),
     o AS (SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY file_time, file_name) AS original_file FROM f)
SELECT file_name, file_time AT TIME ZONE 'UTC' AS file_time, original_file, len(content)::BIGINT AS records FROM o WHERE file_name <> original_file
"""

LATEST_FAVOURITES_SQL = """
SELECT id, favNumber, name, file_time AT TIME ZONE 'UTC' AS file_time FROM fav_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fav_records.file_time DESC, file_name DESC, favNumber DESC NULLS LAST,
                                                    name DESC NULLS LAST) = 1
"""

FAVOURITE_HISTORY_SQL = """
WITH t AS (SELECT id, file_time, max({'f': file_name, 'n': coalesce(favNumber, -2147483648)::BIGINT - (favNumber IS NULL)::INT,
                                      'm': name IS NOT NULL, 's': coalesce(name, '')}) AS last
           FROM fav_records WHERE id IS NOT NULL GROUP BY ALL),
     v AS (SELECT id, file_time, nullif(last.n, -2147483649)::INT AS favNumber, CASE WHEN last.m THEN last.s END AS name,
                  row_number() OVER w AS i, lag(nullif(last.n, -2147483649)) OVER w AS old_number,
                  lag(CASE WHEN last.m THEN last.s END) OVER w AS old_name
           FROM t WINDOW w AS (PARTITION BY id ORDER BY file_time))
SELECT id, favNumber, name, file_time AT TIME ZONE 'UTC' AS valid_from,
       lead(file_time) OVER (PARTITION BY id ORDER BY file_time) AT TIME ZONE 'UTC' AS valid_to
FROM v WHERE i = 1 OR favNumber IS DISTINCT FROM old_number OR name IS DISTINCT FROM old_name
"""

ARRIVAL_BURSTS_SQL = """
WITH r AS (SELECT id, file_time, coalesce(file_time - lag(file_time) OVER (PARTITION BY id ORDER BY file_time) >= INTERVAL 24 HOUR, true) AS opens
           FROM fav_records WHERE id IS NOT NULL),
     b AS (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY file_time) AS burst FROM r)
SELECT id, min(file_time) AT TIME ZONE 'UTC' AS burst_start, max(file_time) AT TIME ZONE 'UTC' AS burst_end, count(*)::BIGINT AS records
FROM b GROUP BY id, burst
"""
