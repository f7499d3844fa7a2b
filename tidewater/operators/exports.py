"""Checking single CSV records of the known exports and naming their faults."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater import schemas
from tidewater.sources.csv import ACCEPTED, RAW_RECORD


@dataclass(frozen=True)
class Export:
    """An export's field names in order, its typed columns, and the fields that must not be empty."""

    fields: tuple[str, ...]
    schema: StructType
    required: tuple[str, ...]


EXPORTS = {
    "people": Export(("Index", "User Id", "First Name", "Last Name", "Sex", "Email", "Phone", "Date of birth", "Job Title"),
                     schemas.PEOPLE_CSV, ("Index", "User Id")),
    "organisations": Export(("Index", "Organization Id", "Name", "Website", "Country", "Description", "Founded", "Industry",
                             "Number of employees"), schemas.ORGANISATIONS_CSV, ("Index", "Organization Id")),
}

# A comma and the field behind it: quoted, with doubled quotes inside, or up to the next comma.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
# How a value of each type is written.
_WRITTEN = {"bigint": r"^-?[0-9]+\z", "int": r"^-?[0-9]+\z", "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"}


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(r'(?s)^".*"\z'), inner).otherwise(field)


def checked_records(records: DataFrame, export: Export) -> DataFrame:
    """The typed columns of every record that is not blank, with ``accepted`` and, for a bad one,
    ``record_id``, its text as ``raw_record`` and the ``reasons``.

    A record with another number of fields has that one reason. Numbers are ASCII digits with an
    optional minus that fit their type, dates are real days written yyyy-MM-dd; nothing is trimmed.
    """
    split = (records.where(F.trim("record") != "")
             .select("record_id", "record", F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(_FIELD), 1).alias("f")))
    texts = split.select("record_id", "record", F.size("f").alias("n"),
                         *[_unquoted(F.get("f", F.lit(i))).alias(f"f{i}") for i in range(len(export.fields))])
    values, faults = [], []
    for i, (name, column) in enumerate(zip(export.fields, export.schema.fields, strict=True)):
        text, kind = F.col(f"f{i}"), column.dataType.simpleString()
        value = F.when(text.rlike(_WRITTEN[kind]), text.try_cast(kind)) if kind in _WRITTEN else F.nullif(text, F.lit(""))
        values.append(value.alias(column.name))
        if name in export.required:
            faults.append(F.when(text == "", f"missing {name}"))
        if kind in _WRITTEN:
            faults.append(F.when((text != "") & value.isNull(), f"bad {name}"))
    reasons = F.when(F.col("n") != len(export.fields), F.array(F.lit("wrong field count"))).otherwise(F.array_compact(F.array(*faults)))
    typed = texts.select(*values, "record_id", "record", reasons.alias("reasons")).withColumn(ACCEPTED, F.size("reasons") == 0)
    return typed.withColumn(RAW_RECORD, F.when(~F.col(ACCEPTED), F.col("record"))).drop("record")
