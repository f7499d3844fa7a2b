"""JSON documents stored as top-level arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.sources.text import _require_path


def scan_json_multiline(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """One row per element of the top-level JSON array in each file, nesting kept.

    A multi-line document cannot be split, so each file is one task: scale comes from the
    number of files. Passing ``schema`` skips the inference pass over every file; missing
    fields and JSON nulls read as null, and arrays keep their element order.
    """
    reader = spark.read.option("multiLine", "true").option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(_require_path(path))
