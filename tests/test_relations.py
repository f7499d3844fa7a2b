"""Word relations, histories, bursts and profiles on small inputs made up for the tests."""

import datetime
import os
import random

import duckdb
import pytest

from tests.conftest import rows
from tidewater.operators import history, schedule, word_relations
from tidewater.plans import profiles, text
from tidewater.streaming import arrival_bursts, open_bursts


def one_slip(a, b):
    if abs(len(a) - len(b)) == 1:
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    differ = [i for i in range(len(a)) if len(a) == len(b) and a[i] != b[i]]
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])


def corrections(counts, times=50):
    words = [(w, n) for w, n in counts if len(w) >= 4 and w.isalpha()]
    found = {}
    for word, count in words:
        able = [(-n, w) for w, n in words if n >= times * count and w != word and one_slip(word, w)]
        if able:
            found[word] = (word, count, min(able)[1], -min(able)[0])
    return sorted(found.values())


def test_misspellings_equal_comparing_all_words(spark, data_root):
    rng = random.Random(2)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randrange(3, 7))): rng.choice([1, 2, 50, 99, 100, 5_000]) for _ in range(400)}
    counts |= {"word": 500, "wrod": 10, "w0rd": 1, "wordy": 10, "owrd": 11, "dorw": 1}
    df = spark.createDataFrame(list(counts.items()), "word string, count long")
    found = sorted(rows(word_relations.misspelled_words(df)))
    assert found == corrections(counts.items()) and ("wrod", 10, "word", 500) in found
    folder = os.path.join(data_root, "sf0.001")
    assert sorted(rows(text.misspelled_words(spark, folder))) == corrections(rows(text.clean_word_counts(spark, folder)))


def test_values_valid_at_a_time(spark):
    day = [datetime.datetime(2026, 3, d) for d in range(1, 10)]
    periods = spark.createDataFrame([(1, 7, "a", day[1], day[4]), (1, None, "b", day[4], None), (2, 3, None, day[0], None)],
                                    "id long, favNumber int, name string, valid_from timestamp, valid_to timestamp")
    asked = spark.createDataFrame([(1, day[0]), (1, day[1]), (1, day[3]), (1, day[4]), (1, day[8]), (2, day[5]), (3, day[5])], "id long, at timestamp")
    found = {(r.id, r["at"]): (r.favNumber, r.name) for r in history.valid_at(asked, periods, "at").collect()}
    assert found == {(1, day[0]): (None, None), (1, day[1]): (7, "a"), (1, day[3]): (7, "a"), (1, day[4]): (None, "b"), (1, day[8]): (None, "b"),
                     (2, day[5]): (3, None), (3, day[5]): (None, None)}


def test_bursts_go_on_after_a_stop_and_end_once(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    schema = "id long, file_time timestamp"

    def deliver(*records):
        times = [(i, datetime.datetime(2026, 3, day, hour)) for i, day, hour in records]
        spark.createDataFrame(times, schema).coalesce(1).write.mode("append").parquet(source)
        arrival_bursts(spark.readStream.schema(schema).parquet(source), sink, checkpoint).awaitTermination()
        closed = [(r.id, r.burst_start.day, r.burst_end.day, r.records) for r in spark.read.parquet(sink).collect()]
        still = [(r.id, r.burst_start.day, r.burst_end.day, r.records) for r in open_bursts(spark, checkpoint).collect()]
        return sorted(closed), sorted(still)

    # A gap of exactly 24 hours opens a new burst.
    assert deliver((1, 1, 0), (1, 1, 23), (1, 2, 22), (2, 1, 5), (2, 2, 5), (None, 2, 5)) == ([], [(1, 1, 2, 3), (2, 1, 1, 1), (2, 2, 2, 1)])
    assert deliver((1, 3, 21)) == ([], [(1, 1, 3, 4), (2, 1, 1, 1), (2, 2, 2, 1)])
    assert deliver((3, 20, 0)) == ([(1, 1, 3, 4), (2, 1, 1, 1), (2, 2, 2, 1)], [(3, 20, 20, 1)])
    assert deliver((3, 20, 1)) == ([(1, 1, 3, 4), (2, 1, 1, 1), (2, 2, 2, 1)], [(3, 20, 20, 2)])


def test_costs_are_shared_and_end_at_the_date(spark):
    day = datetime.date
    work = spark.createDataFrame([(1, 9, day(2025, 12, 30), day(2026, 1, 2)), (2, 9, day(2026, 1, 2), None), (2, 9, day(2026, 1, 1), day(2026, 1, 3)),
                                  (2, 8, day(2026, 1, 4), day(2026, 1, 1)), (3, 7, day(2026, 1, 5), None), (3, None, day(2026, 1, 1), None)],
                                 "projectId long, employeeId long, startDate date, endDate date")
    pay = spark.createDataFrame([(9, 36_500), (7, None)], "employeeId long, salary long")
    found = sorted((r.projectId, r.year, r.employees, r.person_days, round(r.cost, 6)) for r in schedule.project_costs(work, pay, day(2026, 1, 4)).collect())
    assert found == [(1, 2025, 1, 2, 200.0), (1, 2026, 1, 2, 100.0), (2, 2026, 1, 4, 300.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profiles_equal_one_query_per_column(spark, data_root, scale):
    folder, con, expected = os.path.join(data_root, scale), duckdb.connect(), []
    for table in profiles.PROFILED_TABLES:
        source = f"read_parquet('{folder}/{table}.parquet')"
        for column, kind, *_ in con.sql(f"DESCRIBE SELECT * FROM {source}").fetchall():
            blank = f"count(*) FILTER (trim({column}, ' ') = '')" if kind == "VARCHAR" else "0"
            counts = con.sql(f"SELECT count(*), count(*) - count({column}), {blank}, count(DISTINCT {column}), min({column})::VARCHAR, max({column})::VARCHAR FROM {source}").fetchall()[0]
            top = con.sql(f"SELECT {column}::VARCHAR, count(*) FROM {source} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY 2 DESC, {column} LIMIT 1").fetchall()
            expected.append((table, column, *counts, *(top[0] if top else (None, 0))))
    assert sorted(rows(profiles.column_profiles(spark, folder))) == sorted(expected)
