"""CSV files: raw, by header, or with a declared schema and a quarantine for bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.sources.text import _require_path

# Standard CSV: fields are quoted with double quotes, a quote inside a field is doubled,
# and text keeps its leading and trailing spaces.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false",
               # Without a set format Spark guesses, and takes 1990 or a date with trailing text for a date.
               "dateFormat": "yyyy-MM-dd"}

# Column that receives the raw text of a record that does not fit the declared schema.
CORRUPT_COLUMN = "_corrupt_record"

# Columns of checked records: whether a record fits its types, and the text of one that does not.
ACCEPTED = "accepted"
RAW_RECORD = "raw_record"


def _reader(spark: SparkSession):
    # Sub-folders are read too, and their names never become partition columns.
    return spark.read.options(**CSV_OPTIONS).option("recursiveFileLookup", "true")


def scan_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Every record as strings ``_c0``, ``_c1``, ...; a header line is an ordinary row.

    Surrounding quotes are removed and empty fields read as null.
    """
    return _reader(spark).csv(_require_path(path))


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """String columns named by the first line of each file; empty fields read as null."""
    return _reader(spark).option("header", "true").csv(_require_path(path))


def scan_csv_schema(spark: SparkSession, path: str, schema: StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """Columns typed by position with ``schema``; the header line is skipped.

    In the default ``PERMISSIVE`` mode a field that does not parse becomes null and extra
    columns are ignored, so a short schema reads only the leading columns.
    """
    return (_reader(spark).option("header", "true").option("mode", mode)
            .schema(schema).csv(_require_path(path)))


def csv_record_count(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``records``: the non-blank CSV records of all files, header lines included."""
    return scan_csv_raw(spark, path).agg(F.count(F.lit(1)).alias("records"))


def scan_csv_typed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one of the known exports (``people``, ``organisations``, ``memberships``) typed.

    Columns are typed by position with the table's declared schema; fields that do not parse
    read as null. Use ``load_typed_csv`` to mark such records instead.
    """
    from tidewater import schemas
    declared = {"people": schemas.PEOPLE_CSV, "organisations": schemas.ORGANISATIONS_CSV,
                "memberships": schemas.MEMBERSHIPS_CSV}
    if table not in declared:
        raise ValueError(f"no declared schema for {table!r}; known: {sorted(declared)}")
    return scan_csv_schema(spark, path, declared[table])


def load_typed_csv(spark: SparkSession, path: str, schema: StructType,
                   required: list[str] | None = None) -> DataFrame:
    """Read CSV with a header and a declared schema, marking bad records.

    A record is bad when a field does not parse as its declared type or a ``required`` column is
    empty. Output: the declared columns, ``accepted``, and ``raw_record``, a bad record's text.
    Empty text fields read as null.
    """
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT_COLUMN, StringType())])
    parsed = (_reader(spark).option("header", "true").option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
              .schema(with_corrupt).csv(_require_path(path)))
    columns = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
               for f in schema.fields]
    accepted = F.col(CORRUPT_COLUMN).isNull()
    for column in required or []:
        accepted = accepted & F.col(column).isNotNull()
    text = F.coalesce(CORRUPT_COLUMN, F.to_csv(F.struct(*schema.names), CSV_OPTIONS))
    return (parsed.select(*columns, CORRUPT_COLUMN).withColumn(ACCEPTED, accepted)
            .withColumn(RAW_RECORD, F.when(~F.col(ACCEPTED), text)).drop(CORRUPT_COLUMN))


def typed_records(raw: DataFrame, types: dict[str, str]) -> DataFrame:
    """``raw`` text columns cast to ``types``, with ``accepted`` and ``raw_record`` as in ``load_typed_csv``."""
    typed = {c: F.try_to_date(c, "yyyy-MM-dd") if t == "date" else F.col(c).try_cast(t) for c, t in types.items()}
    accepted = F.lit(True)
    for column, value in typed.items():
        accepted = accepted & (F.col(column).isNull() | value.isNotNull())
    return raw.select(*[value.alias(c) for c, value in typed.items()], accepted.alias(ACCEPTED),
                      F.when(~accepted, F.to_csv(F.struct(*types), CSV_OPTIONS)).alias(RAW_RECORD))
