import pytest

from tests.conftest import rows
from tidewater.operators import school
from tidewater.schemas import SCHOOL_CLASS


@pytest.fixture(scope="module")
def classes(spark):
    login = ("same-id", "tname")
    data = [
        (1, 1, "Ms A", login, [("Ann", 5), ("Bo", 6), ("Cy", 5)]),
        (1, 2, "Mr B", None, [("Di", 6), (None, None)]),
        (2, 3, "Ms A", login, []),
        (3, 4, "Mr C", login, None),
        (14, 5, "Mr C", login, [("Ed", 20)]),
        (None, 6, "Ms A", login, [("Flo", 7), ("Gil", 8)]),
        (2, 7, "Mr B", login, [(None, 7), ("Hal", None)]),
        (1, 1, "Ms A", login, [("Ann", 5), ("Bo", 6), ("Cy", 5)]),
    ]
    return spark.createDataFrame(data, SCHOOL_CLASS)


def test_students_exploded_with_nulls_kept(classes):
    got = rows(school.student_rows(classes))
    assert len(got) == 3 + 2 + 1 + 2 + 2 + 3
    assert (None, None, 1) in got


def test_year_stats_pool_classes_and_break_ties_low(classes):
    got = {r[0]: r[1:] for r in rows(school.year_age_stats(classes))}
    # Year 1: ages 5, 6, 5 from the twice-delivered class, 6 and an unknown age from class 2.
    assert got[1][0] == 8 and got[1][1] == pytest.approx(38 / 7) and got[1][2] == 5
    assert got[2] == (2, 7.0, 7)
    assert got[None] == (2, 7.5, 7)
    assert 3 not in got


def test_key_stages_band_years(classes):
    got = sorted(rows(school.teacher_key_stages(classes)), key=str)
    assert sorted(got, key=str) == sorted([("Ms A", "KS1"), ("Mr B", "KS1"), ("Mr C", "KS2"), ("Mr C", None),
                                           ("Ms A", None)], key=str)


def test_sizes_and_first_students(classes):
    sizes = {r[1]: r[2] for r in rows(school.class_sizes(classes))}
    assert sizes == {1: 3, 2: 2, 3: 0, 4: 0, 5: 1, 6: 2, 7: 2}
    firsts = {r[1]: r[2] for r in rows(school.first_student(classes))}
    assert firsts == {1: "Ann", 2: "Di", 3: None, 4: None, 5: "Ed", 6: "Flo", 7: None}


def test_key_stage_bands_are_a_parameter(classes):
    bands = ((1, 3, "lower"), (4, 14, "upper"))
    got = sorted(rows(school.teacher_key_stages(classes, bands)), key=str)
    assert got == sorted([("Ms A", "lower"), ("Ms A", None), ("Mr B", "lower"), ("Mr C", "lower"),
                          ("Mr C", "upper")], key=str)
