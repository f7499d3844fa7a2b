import pytest

from tests.conftest import rows
from tidewater.operators import workforce
from tidewater.operators.joins import hinted_join, physical_plan


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up small workforce: null and unknown departments,
    # missing names, a department without staff and one whose staff have no salary.
    employees = spark.createDataFrame(
        [(1, "Ann", 10), (2, "Bob", 10), (3, "Cid", 20), (4, "Dee", None), (5, None, 20),
         (6, "Eve", 99), (7, None, 30), (8, "Fay", 20)],
        "employeeId long, employeeName string, departmentId long")
    departments = spark.createDataFrame(
        [(10, "HR"), (20, "IT"), (30, "Ops"), (40, "Empty")], "departmentId long, departmentName string")
    salaries = spark.createDataFrame(
        [(1, 100), (2, 50), (3, 70), (4, 80), (5, None), (6, 10), (42, 999)], "employeeId long, salary long")
    projects = spark.createDataFrame(
        [(1, "Project A", 1), (1, "Project A", 1), (1, "Project A", 3), (2, "Project B", 4),
         (3, "Project M", 7), (3, "Project M", 5), (3, "Project M", None), (4, "Project Z", 77)],
        "projectId long, projectName string, employeeId long")
    ages = spark.createDataFrame([(7, "Gus", 40), (5, None, 30), (1, "Other", 20)],
                                 "employeeId long, employeeName string, age int")
    return employees, departments, salaries, projects, ages


def test_every_employee_keeps_a_row(tables):
    employees, departments, *_ = tables
    got = dict((r[0], r[3]) for r in rows(workforce.employees_with_department(employees, departments)))
    assert len(got) == 8 and got[4] is None and got[6] is None and got[1] == "HR"


def test_employees_without_salary(tables):
    employees, _, salaries, *_ = tables
    assert sorted(rows(workforce.employees_without_salary(employees, salaries))) == [(5,), (7,), (8,)]


def test_payroll_reports_every_department(tables):
    employees, departments, salaries, *_ = tables
    got = sorted(rows(workforce.department_payroll(departments, employees, salaries)))
    assert got == [(10, "HR", 150), (20, "IT", 70), (30, "Ops", 0), (40, "Empty", 0)]


def test_project_departments_are_distinct_pairs(tables):
    employees, departments, _, projects, _ = tables
    got = sorted(rows(workforce.project_departments(projects, employees, departments)))
    assert got == [(1, "Project A", 10, "HR"), (1, "Project A", 20, "IT"), (3, "Project M", 20, "IT"),
                   (3, "Project M", 30, "Ops")]


def test_member_names_come_from_ages_when_missing(tables):
    employees, _, _, projects, ages = tables
    assert sorted(rows(workforce.project_member_names(projects, employees, ages, "Project M"))) == [
        (5, None), (7, "Gus")]
    assert rows(workforce.project_member_names(projects, employees, ages, "project m")) == []
    # Without a name the project with the most assignment rows is listed.
    assert sorted(rows(workforce.project_member_names(projects, employees, ages))) == [(1, "Ann"), (3, "Cid")]
    everyone = sorted(rows(workforce.all_project_member_names(projects, employees, ages)))
    assert (4, "Project Z", 77, None) in everyone and len(everyone) == 6


@pytest.mark.parametrize("strategy,operator", [
    ("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin")])
def test_hints_choose_the_operator(tables, strategy, operator):
    employees, departments, *_ = tables
    joined = workforce.hinted_employees_with_department(employees, departments, strategy)
    assert operator in physical_plan(joined)
    baseline = rows(workforce.employees_with_department(employees, departments))
    assert sorted(rows(joined), key=str) == sorted(baseline, key=str)


def test_hinted_joins_checks_every_strategy(tables):
    employees, departments, *_ = tables
    got = rows(workforce.hinted_joins(employees, departments))
    assert len(got) == 3 * 8 and {r[0] for r in got} == {"broadcast", "merge", "shuffle_hash"}


def test_nested_loop_is_refused_for_outer_and_anti_joins(tables):
    employees, departments, *_ = tables
    for how in ("left", "left_anti", "full"):
        with pytest.raises(ValueError):
            hinted_join(employees, departments, "departmentId", how, "shuffle_replicate_nl")
    inner = hinted_join(employees, departments, "departmentId", "inner", "shuffle_replicate_nl")
    assert "CartesianProduct" in physical_plan(inner)
