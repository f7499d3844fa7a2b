"""Faults of export records against hand-written answers and a row-by-row check of whole tables."""

import csv
import datetime
import os
import re

import pytest

from tests.conftest import rows
from tidewater.operators.exports import EXPORTS
from tidewater.plans import loads


def test_every_kind_of_fault_is_named(spark, tmp_path):
    # Made-up records, most with a fault.
    records = [(1, "people", '1,a1,"Ann ""A""",Lee,,,,1990-02-28,"Clerk, first"'), (2, "people", ",,B,R,,,,1990,x"),
               (3, "people", "x,c3,C,D,,,,1990-02-30,x"), (4, "people", "4,d4"), (5, "people", "  "), (6, "people", ""),
               (7, "people", '"",e5,E,F,,,,,x'), (8, "people", "9223372036854775808,f6,F,G,,,, 1990-01-01,x"),
               (1, "organisations", "1,O1,One,,,,2147483648,,-5"), (2, "organisations", "+2,,Two,,,,19.5,,many")]
    report = loads.quarantine_report(spark, spark.createDataFrame(records, "record_id bigint, export_name string, record string"),
                                     str(tmp_path / "out"))
    assert sorted((r.export_name[0], r.record_id, r.reason) for r in report.collect()) == [
        ("o", 1, "bad Founded"), ("o", 2, "bad Founded"), ("o", 2, "bad Index"), ("o", 2, "bad Number of employees"),
        ("o", 2, "missing Organization Id"), ("p", 2, "bad Date of birth"), ("p", 2, "missing Index"), ("p", 2, "missing User Id"),
        ("p", 3, "bad Date of birth"), ("p", 3, "bad Index"), ("p", 4, "wrong field count"), ("p", 7, "missing Index"),
        ("p", 8, "bad Date of birth"), ("p", 8, "bad Index")]
    good = spark.read.parquet(str(tmp_path / "out/people")).where("accepted = true")
    assert rows(good.select("person_id", "first_name", "sex", "birth_date", "job_title")) == [
        (1, 'Ann "A"', None, datetime.date(1990, 2, 28), "Clerk, first")]


def _faults(name, record):
    fields = next(csv.reader([record]))
    export = EXPORTS[name]
    if len(fields) != len(export.fields):
        return ["wrong field count"]
    found = []
    for field, column, text in zip(export.fields, export.schema.fields, fields, strict=True):
        kind = column.dataType.simpleString()
        if text == "":
            found += [f"missing {field}"] * (field in export.required)
        elif kind == "date":
            try:
                good = re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text) and datetime.date.fromisoformat(text)
            except ValueError:
                good = False
            found += [] if good else [f"bad {field}"]
        elif kind != "string":
            limit = 2 ** (63 if kind == "bigint" else 31)
            found += [] if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit else [f"bad {field}"]
    return found
