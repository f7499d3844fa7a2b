import datetime

from pyspark.sql import types as T

from tests.conftest import rows
from tidewater import schemas
from tidewater.plans import loads
from tidewater.sources import (csv_record_count, from_values, scan_csv_raw, scan_csv_typed, scan_json_multiline,
                               scan_text)


def test_text_lines_keep_blank_lines_and_drop_terminators(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("one\r\n\ntwo  \n é\n".encode())
    assert sorted(rows(scan_text(spark, str(tmp_path)))) == [("",), (" é",), ("one",), ("two  ",)]
    kept = sorted(rows(scan_text(spark, str(tmp_path), keep_returns=True)))
    assert ("one\r",) in kept


def test_only_line_feeds_end_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"a\rb\r\r\n\rc")
    assert sorted(rows(scan_text(spark, str(tmp_path)))) == [("\rc",), ("a\rb\r",)]


def test_raw_csv_and_record_count(spark, tmp_path):
    # Two made-up export files, each with a header, a quoted comma, a doubled quote and a blank line.
    text = 'Index,Name\n1,"Smith, Jo"\n\n2,"say ""hi"""\n3,\n'
    (tmp_path / "a.csv").write_text(text)
    (tmp_path / "b.csv").write_text(text)
    raw = rows(scan_csv_raw(spark, str(tmp_path / "a.csv")))
    assert raw == [("Index", "Name"), ("1", "Smith, Jo"), ("2", 'say "hi"'), ("3", None)]
    assert rows(csv_record_count(spark, str(tmp_path))) == [(8,)]


def test_typed_people_load_quarantines_bad_records(spark, tmp_path):
    src = tmp_path / "people.csv"
    # Made-up records: a bad date, a bad Index, a missing User Id, an empty Sex and a trailing space.
    src.write_text(
        "Index,User Id,First Name,Last Name,Sex,Email,Phone,Date of birth,Job Title\n"
        '1,aB1,Ann,"O\'Neil, Jr",,a@x.org,+1 555,1990-02-28,Clerk \n'
        "2,cD2,Bo,Ray,Male,,,not-a-date,Smith\n"
        "x3,eF3,Cy,Doe,Female,c@x.org,,1980-01-01,Smith\n"
        "4,,Di,Fox,Female,d@x.org,,1970-05-05,Smith\n"
        "5,gH5,Ed,Roe,Male,e@x.org,,,\n")
    out = tmp_path / "out"
    people = loads.load_people_csv(spark, str(src), str(out))
    got = sorted(rows(people))
    assert got == [
        (1, "aB1", "Ann", "O'Neil, Jr", None, "a@x.org", "+1 555", datetime.date(1990, 2, 28), "Clerk "),
        (5, "gH5", "Ed", "Roe", "Male", "e@x.org", None, None, None)]
    bad = loads.quarantined(spark, str(out / "people"))
    assert sorted(r.raw_record.split(",")[0] for r in bad.collect()) == ["2", "4", "x3"]


def test_json_arrays_keep_nesting_and_nulls(spark, tmp_path):
    (tmp_path / "c.json").write_text(
        '[ {"yearNum": 1, "classNum": 2, "teacherName": "Ms A", "teacherLogin": null,\n'
        '   "students": [ {"studentName": "Ann", "studentAge": 5}, null, {"studentName": null} ] },\n'
        '  {"yearNum": null, "classNum": 3, "teacherName": "Mr B", "students": [] } ]\n')
    got = rows(scan_json_multiline(spark, str(tmp_path), schemas.SCHOOL_CLASS))
    assert got[0][:4] == (1, 2, "Ms A", None)
    assert [tuple(s) if s else s for s in got[0][4]] == [("Ann", 5), None, (None, None)]
    assert got[1][0] is None and got[1][4] == []


def test_from_values(spark):
    df = from_values(spark, [10, 20, None], T.StructType([T.StructField("value", T.IntegerType())]))
    assert rows(df) == [(10,), (20,), (None,)]


def test_workforce_load_reads_by_header(spark, tmp_path):
    (tmp_path / "ages.csv").write_bytes(b"employeeId,employeeName,departmentId\r\n\r\n1,Ann,34\r\n2,,\r\n")
    (tmp_path / "dep.csv").write_bytes(b"departmentId,departmentName\r\n10,HR\r\n")
    got = rows(loads.load_workforce_csv(
        spark, {"employee_ages": str(tmp_path / "ages.csv"), "departments": str(tmp_path / "dep.csv")},
        str(tmp_path / "out")))
    assert sorted(got) == [("departments", 1), ("employee_ages", 2)]
    ages = spark.read.parquet(str(tmp_path / "out" / "employee_ages")).where("accepted = true").drop("accepted", "raw_record")
    assert ages.dtypes == [("employeeId", "bigint"), ("employeeName", "string"), ("age", "int")]
    assert sorted(rows(ages)) == [(1, "Ann", 34), (2, None, None)]


def test_spread_only_splits_small_inputs(spark):
    from tidewater.operators.partitioning import spread
    one = spark.range(100).coalesce(1)
    assert spread(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(100).repartition(6)
    assert spread(many, 4) is many


def test_shared_dir_comes_from_the_session(spark):
    from tidewater.session import fresh_dir, shared_dir
    base = shared_dir(spark)
    assert base == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")


def test_typed_scan_by_table_name(spark, tmp_path):
    import pytest
    (tmp_path / "links.csv").write_text("person_id,org_id\n1,A1\nx,B2\n3,\n")
    assert rows(scan_csv_typed(spark, str(tmp_path / "links.csv"), "memberships")) == [(1, "A1"), (None, "B2"), (3, None)]
    with pytest.raises(ValueError):
        scan_csv_typed(spark, str(tmp_path / "links.csv"), "unknown")


def test_only_whole_dates_are_dates(spark, tmp_path):
    from pyspark.sql.types import DateType, LongType, StructField, StructType

    from tidewater.sources.csv import load_typed_csv
    (tmp_path / "people.csv").write_text("Index,Born\n1,1990-02-03\n2,1990\n3,1990-2\n4,1990-02-03Tjunk\n5,\nx,1990-02-03\n")
    load = load_typed_csv(spark, str(tmp_path / "people.csv"), StructType([StructField("Index", LongType()), StructField("Born", DateType())]), ["Index"])
    good = load.where("accepted").orderBy("Index").collect()
    assert [(r[0], str(r[1])) for r in good] == [(1, "1990-02-03"), (5, "None")]
    assert sorted(r.raw_record for r in load.where("NOT accepted").collect()) == ["2,1990", "3,1990-2", "4,1990-02-03Tjunk", "x,1990-02-03"]


def test_organisations_with_bad_numbers_are_kept_apart(spark, tmp_path):
    (tmp_path / "orgs.csv").write_text(
        "Index,Organization Id,Name,Website,Country,Description,Founded,Industry,Number of employees\n"
        '1,O1,"One, Ltd",,,,1990,Tools,2\n2,O2,Two,,,,19x0,Food,1\n3,O3,Three,,,,,Tools,many\nfour,O4,Four,,,,2000,,\n')
    (tmp_path / "links.csv").write_text("person_id,org_id\n1,O1\n")
    good = loads.load_organisations_csv(spark, str(tmp_path / "orgs.csv"), str(tmp_path / "links.csv"), str(tmp_path / "out"))
    assert rows(good.select("org_index", "name", "founded", "stated_employees")) == [(1, "One, Ltd", 1990, 2)]
    bad = loads.quarantined(spark, str(tmp_path / "out" / "organisations"))
    assert sorted(r.raw_record[:4] for r in bad.collect()) == ["2,O2", "3,O3", "four"]


def test_a_bad_salary_does_not_end_the_load(spark, tmp_path):
    (tmp_path / "salaries.csv").write_text("employeeId,salary\n1,100\n2,n/a\n3,\n")
    (tmp_path / "projects.csv").write_text("projectId,projectName,startDate,endDate,employeeId\n1,P,2024-01-02,,5\n1,P,2024,,5\n")
    paths = {"salaries": str(tmp_path / "salaries.csv"), "project_assignments": str(tmp_path / "projects.csv")}
    assert sorted(rows(loads.load_workforce_csv(spark, paths, str(tmp_path / "out")))) == [("project_assignments", 2), ("salaries", 3)]
    assert [r.raw_record for r in loads.quarantined(spark, str(tmp_path / "out/salaries")).collect()] == ["2,n/a"]
    assert [r.raw_record for r in loads.quarantined(spark, str(tmp_path / "out/project_assignments")).collect()] == ["1,P,2024,,5"]


def test_a_short_schema_reads_the_leading_columns(spark, tmp_path):
    from tidewater.sources import scan_csv_schema
    (tmp_path / "a.csv").write_text("Index,Name,Age\n1,Ann,30\n2,,\n")
    schema = T.StructType(schemas.PEOPLE_CSV.fields[:2])
    assert rows(scan_csv_schema(spark, str(tmp_path / "a.csv"), schema)) == [(1, "Ann"), (2, None)]
