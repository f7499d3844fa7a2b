"""Typed records: renaming, binding to a record type, filtering, and people's ages."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.dates import age_on


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` and rename them to its values."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def as_record(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns to a record type by name.

    Every field of ``schema`` must be a column of ``df``; a missing one raises instead of
    being filled with nulls. Columns are reordered and cast to the record's types.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the record type: {missing}")
    return df.to(schema)


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` as a literal, case-sensitive substring.

    Null values are dropped. The predicate stays a column expression, so it is pushed into
    the scan.
    """
    return df.where(F.col(col).contains(text))


def with_age(people: DataFrame, as_of: datetime.date, birth_date: str = "birth_date",
             out: str = "age") -> DataFrame:
    """Append the age in completed years on ``as_of``."""
    return people.withColumn(out, age_on(F.col(birth_date), as_of))


def age_total_by_job(people: DataFrame, as_of: datetime.date) -> DataFrame:
    """``(job_title, people, age_total)`` per job title as stored; null titles form one group."""
    return (with_age(people.select("job_title", "birth_date"), as_of)
            .groupBy("job_title")
            .agg(F.count(F.lit(1)).alias("people"), F.sum(F.col("age").cast("bigint")).alias("age_total")))


def resent_files(records: DataFrame, content: list[str], file_name: str = "file_name", file_time: str = "file_time") -> DataFrame:
    """Files whose set of distinct records equals that of an earlier file, with the earliest such file.

    Sets are compared by their size and two sums of record hashes, so neither the order nor the
    repeats of records matter and no file is gathered in one place. Nulls equal nulls. Output
    ``(file_name, file_time, original_file, records)``, the time being the file's earliest.
    """
    values = [part for c in content for part in (F.col(c), F.col(c).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).alias(f"hash{seed}") for seed in (1, 2)]
    key = ["records", "hash1", "hash2"]
    files = (records.groupBy(F.col(file_name).alias("file_name"), *content).agg(F.min(file_time).alias("time"))
             .groupBy("file_name").agg(F.min("time").alias("file_time"), F.count(F.lit(1)).alias("records"), *sums))
    originals = files.groupBy(*key).agg(F.min(F.struct("file_time", "file_name")).alias("first"))
    return (files.join(originals, key).where("file_name <> first.file_name")
            .select("file_name", "file_time", F.col("first.file_name").alias("original_file"), "records"))
