"""Published tables: running results that can be read at any moment while they are updated.

A table's rows lie in buckets by a hash of their keys. A version of the table is one small note that
names the folder of every bucket. An update writes new folders for the buckets it changes, then the
note of the next version; nothing that a reader may be using is moved or written again. What a newer
version has replaced is removed after a while, if it was written by the same run.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sources.files import children, exists, read_note, remove, write_note

_BUCKET = "_bucket"


@dataclass
class Version:
    """``folders`` has the path of each bucket below the table; ``query`` and ``batch`` tell who published it last."""

    number: int = 0
    query: str = ""
    batch: int = -1
    buckets: int = 1
    columns: str = ""
    folders: dict[str, str] = field(default_factory=dict)

    def rows(self, spark: SparkSession, table: str, buckets: list[str] | None = None) -> DataFrame:
        """The rows of some buckets; of all by default."""
        schema = StructType.fromJson(json.loads(self.columns))
        paths = [f"{table}/{path}" for bucket, path in self.folders.items() if buckets is None or bucket in buckets]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def latest_version(spark: SparkSession, table: str) -> Version | None:
    notes = children(spark, f"{table}/versions") if exists(spark, f"{table}/versions") else []
    return Version(**json.loads(read_note(spark, notes[-1]))) if notes else None


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of a published table. Later updates do not change what is read."""
    table = table.rstrip("/")
    if not (version := latest_version(spark, table)):
        raise FileNotFoundError(f"nothing has been published at {table} yet")
    return version.rows(spark, table)


def _run_through(batch: DataFrame) -> None:
    """Compute a batch whose rows are not needed: the query's state moves on only if all of it is."""
    batch.write.format("noop").mode("overwrite").save()


class Publisher:
    """Publishes the batches of one streaming query at ``table``.

    A batch that is run again after a failure changes nothing. A query with a new checkpoint starts
    the table afresh. Readers have ``keep_seconds`` to finish with a version that was replaced.
    """

    def __init__(self, table: str, keep_seconds: float = 600):
        self.table, self.keep_seconds = table.rstrip("/"), keep_seconds
        self.made: set[str] = set()
        self.replaced: list[tuple[float, str]] = []

    def before(self, spark: SparkSession, batch: int) -> tuple[Version, bool]:
        """What the table holds of this query, and whether ``batch`` is in it already."""
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")  # stays the same as long as the checkpoint does
        found = latest_version(spark, self.table) or Version()
        if found.query != query:
            return Version(found.number, query), False
        return found, found.batch >= batch

    def publish(self, rows: DataFrame, before: Version, batch: int, buckets: int, touched: list[str]) -> None:
        """Put ``rows``, which have their bucket in ``_bucket``, in the place of the ``touched`` buckets."""
        spark, mark = rows.sparkSession, f"rows/{before.number + 1:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(_BUCKET).parquet(f"{self.table}/{mark}")
        written = {bucket: f"{mark}/{_BUCKET}={bucket}" for bucket in touched}
        after = Version(before.number + 1, before.query, batch, buckets, rows.drop(_BUCKET).schema.json(), before.folders | written)
        note = f"versions/{after.number:012d}.json"
        write_note(spark, f"{self.table}/{note}", json.dumps(asdict(after)))
        old = [path for bucket, path in before.folders.items() if after.folders[bucket] != path]
        self.replaced += [(time.monotonic(), path) for path in (*old, f"versions/{before.number:012d}.json") if path in self.made]
        self.made |= {note, *written.values()}
        while self.replaced and self.replaced[0][0] + self.keep_seconds <= time.monotonic():
            remove(spark, f"{self.table}/{self.replaced.pop(0)[1]}")

    def update(self, keys: list[str], buckets: int):
        """A batch function that takes changed rows: each replaces the row with the same keys, or is new."""

        def publish(batch: DataFrame, number: int) -> None:
            spark = batch.sparkSession
            before, done = self.before(spark, number)
            if done:
                _run_through(batch)
                return
            count = before.buckets if before.folders else buckets
            changed = batch.withColumn(_BUCKET, F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")).persist()
            try:
                touched = [str(r[0]) for r in changed.select(_BUCKET).distinct().collect()]  # at most ``buckets`` numbers
                both = changed.withColumn("_new", F.lit(True))
                if kept := [b for b in touched if b in before.folders]:
                    old = before.rows(spark, self.table, kept)
                    both = both.unionByName(old.withColumn(_BUCKET, F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")).withColumn("_new", F.lit(False)))
                # Dealt by bucket, rows need no second shuffle to meet those with their keys or to be written.
                merged = both.repartition(_BUCKET).groupBy(_BUCKET, *keys).agg(F.max_by(F.struct(*batch.columns), "_new").alias("row"))
                self.publish(merged.select(_BUCKET, "row.*"), before, number, count, touched)
            finally:
                changed.unpersist()
        return publish

    def add(self, column: str):
        """A batch function that takes rows counted for the first time: the table is their number so far."""

        def publish(batch: DataFrame, number: int) -> None:
            spark = batch.sparkSession
            before, done = self.before(spark, number)
            if done:
                _run_through(batch)
                return
            so_far = before.rows(spark, self.table).first()[0] if before.folders else 0
            total = batch.agg((F.count("*") + so_far).alias(column), F.lit(0).alias(_BUCKET))
            self.publish(total, before, number, 1, ["0"])
        return publish
