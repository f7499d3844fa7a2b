import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tests.conftest import rows
from tidewater.operators import records


def test_filter_contains_is_literal_and_drops_nulls(spark):
    df = spark.createDataFrame([(1, "x21y"), (2, None), (3, "2.1"), (4, "A21")], "index long, userId string")
    assert sorted(rows(records.filter_contains(df, "userId", "21"))) == [(1, "x21y"), (4, "A21")]
    assert rows(records.filter_contains(df, "userId", "2.")) == [(3, "2.1")]


@pytest.mark.parametrize("birth,as_of,age", [
    ("2000-02-29", "2026-02-28", 25),
    ("2000-02-29", "2026-03-01", 26),
    ("2000-02-29", "2028-02-28", 27),
    ("2000-02-29", "2028-02-29", 28),
    ("1990-06-15", "2026-06-15", 36),
    ("1990-06-16", "2026-06-15", 35),
    ("1990-12-31", "2026-01-01", 35),
    (None, "2026-06-15", None),
])
def test_age_in_completed_years(spark, birth, as_of, age):
    schema = T.StructType([T.StructField("birth_date", T.DateType())])
    born = datetime.date.fromisoformat(birth) if birth else None
    df = spark.createDataFrame([(born,)], schema)
    assert rows(records.with_age(df, datetime.date.fromisoformat(as_of)).select("age")) == [(age,)]


def test_age_total_groups_null_titles(spark):
    df = spark.createDataFrame(
        [("Clerk", datetime.date(2000, 1, 1)), ("Clerk ", datetime.date(2000, 1, 1)),
         (None, datetime.date(1990, 1, 1)), (None, None), ("Clerk", None)],
        "job_title string, birth_date date")
    got = sorted(rows(records.age_total_by_job(df, datetime.date(2026, 6, 15))), key=str)
    assert got == sorted([("Clerk", 2, 26), ("Clerk ", 1, 26), (None, 2, 36)], key=str)


def model_age(birth: datetime.date, as_of: datetime.date) -> int:
    """Completed years, with a 29 February birthday falling on 1 March in other years."""
    import calendar
    birthday = (birth.month, birth.day)
    if birthday == (2, 29) and not calendar.isleap(as_of.year):
        birthday = (3, 1)
    return as_of.year - birth.year - (1 if (as_of.month, as_of.day) < birthday else 0)


@settings(max_examples=15, deadline=None)
@given(st.dates(datetime.date(2000, 1, 1), datetime.date(2030, 12, 31)),
       st.lists(st.dates(datetime.date(1900, 1, 1), datetime.date(1999, 12, 31)), min_size=1, max_size=30))
def test_age_matches_model(spark, as_of, births):
    births = births + [datetime.date(1996, 2, 29), datetime.date(1980, 3, 1), datetime.date(1980, 2, 28)]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(births)], "i int, birth_date date")
    got = [r.age for r in records.with_age(df, as_of).orderBy("i").collect()]
    assert got == [model_age(b, as_of) for b in births]
