"""Questions about employees, departments, salaries and projects."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import schedule, workforce
from tidewater.tables import read_table

# Last day of projects' costs, fixed so results are reproducible.
COSTS_UNTIL = datetime.date(2026, 6, 15)


def employees_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with their department name."""
    return workforce.employees_with_department(read_table(spark, data_dir, "employees"),
                                               read_table(spark, data_dir, "departments"))


def employees_without_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of employees without a listed salary."""
    return workforce.employees_without_salary(read_table(spark, data_dir, "employees"),
                                              read_table(spark, data_dir, "salaries"))


def department_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total salary cost of every department."""
    return workforce.department_payroll(read_table(spark, data_dir, "departments"),
                                        read_table(spark, data_dir, "employees"),
                                        read_table(spark, data_dir, "salaries"))


def project_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (project, department) pair that shares an employee."""
    return workforce.project_departments(read_table(spark, data_dir, "project_assignments"),
                                         read_table(spark, data_dir, "employees"),
                                         read_table(spark, data_dir, "departments"))


def project_member_names(spark: SparkSession, data_dir: str, project: str | None = None) -> DataFrame:
    """Names of one project's members, recovered from the ages list where missing.

    Without ``project``, the project with the most assignment rows is listed.
    """
    return workforce.project_member_names(read_table(spark, data_dir, "project_assignments"),
                                          read_table(spark, data_dir, "employees"),
                                          read_table(spark, data_dir, "employee_ages"), project)


def all_project_member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the members of every project."""
    return workforce.all_project_member_names(read_table(spark, data_dir, "project_assignments"),
                                              read_table(spark, data_dir, "employees"),
                                              read_table(spark, data_dir, "employee_ages"))


def hinted_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee-department join under each join strategy, checked against its plan."""
    return workforce.hinted_joins(read_table(spark, data_dir, "employees"),
                                  read_table(spark, data_dir, "departments"))


def employee_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master record per employee, drawn together from all workforce tables."""
    return workforce.employee_profiles(*[read_table(spark, data_dir, name) for name in (
        "employees", "departments", "salaries", "employee_ages", "project_assignments")])


def peak_project_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most projects each employee works on at the same time, and since when."""
    return workforce.peak_project_load(read_table(spark, data_dir, "project_assignments"))


def department_pay_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median pay and its lower and upper tail for every department."""
    return workforce.department_pay_spread(*(read_table(spark, data_dir, name) for name in ("departments", "employees", "salaries")))


def overlapping_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of projects that need the same people on the same days."""
    return schedule.overlapping_projects(read_table(spark, data_dir, "project_assignments"))


def project_costs(spark: SparkSession, data_dir: str, as_of: datetime.date = COSTS_UNTIL) -> DataFrame:
    """What each project cost in salaries in each year until ``as_of``."""
    return schedule.project_costs(read_table(spark, data_dir, "project_assignments"), read_table(spark, data_dir, "salaries"), as_of)


EMPLOYEES_WITH_DEPARTMENT_SQL = """
SELECT e.employeeId, e.employeeName, e.departmentId, d.departmentName
FROM employees e LEFT JOIN departments d ON e.departmentId = d.departmentId
"""

EMPLOYEES_WITHOUT_SALARY_SQL = """
SELECT employeeId FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM salaries s WHERE s.employeeId = e.employeeId AND s.salary IS NOT NULL)
"""

DEPARTMENT_PAYROLL_SQL = """
SELECT d.departmentId, d.departmentName, coalesce(sum(s.salary), 0)::BIGINT AS total_salary
FROM departments d
LEFT JOIN employees e ON e.departmentId = d.departmentId
LEFT JOIN salaries s ON s.employeeId = e.employeeId
GROUP BY d.departmentId, d.departmentName
"""

PROJECT_DEPARTMENTS_SQL = """
SELECT DISTINCT p.projectId, p.projectName, d.departmentId, d.departmentName
FROM project_assignments p
JOIN employees e ON e.employeeId = p.employeeId
JOIN departments d ON d.departmentId = e.departmentId
"""

PROJECT_MEMBER_NAMES_SQL = """
SELECT m.employeeId, coalesce(e.employeeName, a.employeeName) AS employeeName
FROM (SELECT DISTINCT employeeId FROM project_assignments
      WHERE employeeId IS NOT NULL AND projectName = (
          SELECT projectName FROM project_assignments GROUP BY projectName
          ORDER BY count(*) DESC, projectName LIMIT 1)) m
LEFT JOIN employees e ON e.employeeId = m.employeeId
LEFT JOIN employee_ages a ON a.employeeId = m.employeeId
"""

ALL_PROJECT_MEMBER_NAMES_SQL = """
SELECT m.projectId, m.projectName, m.employeeId, coalesce(e.employeeName, a.employeeName) AS employeeName
FROM (SELECT DISTINCT projectId, projectName, employeeId FROM project_assignments
      WHERE employeeId IS NOT NULL) m
LEFT JOIN employees e ON e.employeeId = m.employeeId
LEFT JOIN employee_ages a ON a.employeeId = m.employeeId
"""

HINTED_JOINS_SQL = f"""
SELECT 'broadcast' AS strategy, * FROM ({EMPLOYEES_WITH_DEPARTMENT_SQL})
UNION ALL SELECT 'merge' AS strategy, * FROM ({EMPLOYEES_WITH_DEPARTMENT_SQL})
UNION ALL SELECT 'shuffle_hash' AS strategy, * FROM ({EMPLOYEES_WITH_DEPARTMENT_SQL})
"""

EMPLOYEE_PROFILES_SQL = """
SELECT i.employeeId, e.employeeId IS NOT NULL AS listed, coalesce(e.employeeName, a.employeeName) AS employeeName,
       e.departmentId, d.departmentName, s.salary, a.age, coalesce(p.projects, 0)::BIGINT AS projects
FROM (SELECT employeeId FROM employees UNION SELECT employeeId FROM salaries
      UNION SELECT employeeId FROM employee_ages UNION SELECT employeeId FROM project_assignments) i
LEFT JOIN employees e USING (employeeId)
LEFT JOIN departments d ON d.departmentId = e.departmentId
LEFT JOIN salaries s ON s.employeeId = i.employeeId
LEFT JOIN employee_ages a ON a.employeeId = i.employeeId
LEFT JOIN (SELECT employeeId, count(DISTINCT projectId) AS projects FROM project_assignments GROUP BY employeeId) p
       ON p.employeeId = i.employeeId
WHERE i.employeeId IS NOT NULL
"""

PEAK_PROJECT_LOAD_SQL = """
WITH v AS (SELECT employeeId, projectId, startDate, coalesce(endDate, DATE '9999-12-31') AS endDate
           FROM project_assignments
           WHERE employeeId IS NOT NULL AND (endDate IS NULL OR endDate >= startDate)),
     c AS (SELECT s.employeeId, s.day, count(DISTINCT v.projectId)::BIGINT AS n
           FROM (SELECT DISTINCT employeeId, startDate AS day FROM v) s
           JOIN v ON v.employeeId = s.employeeId AND s.day BETWEEN v.startDate AND v.endDate
           GROUP BY s.employeeId, s.day)
SELECT employeeId, n AS peak_projects, day AS peak_from
FROM c QUALIFY row_number() OVER (PARTITION BY employeeId ORDER BY n DESC, day) = 1
"""

DEPARTMENT_PAY_SPREAD_SQL = """
WITH s AS (SELECT e.departmentId, s.salary, cume_dist() OVER (PARTITION BY e.departmentId ORDER BY s.salary) AS share
           FROM salaries s JOIN employees e ON e.employeeId = s.employeeId WHERE s.salary IS NOT NULL)
SELECT d.departmentId, d.departmentName, count(s.salary)::BIGINT AS paid_employees, min(s.salary) FILTER (share >= 0.1) AS p10_salary,
       min(s.salary) FILTER (share >= 0.5) AS median_salary, min(s.salary) FILTER (share >= 0.9) AS p90_salary
FROM departments d LEFT JOIN s ON s.departmentId = d.departmentId GROUP BY ALL
"""

_WORKED_DAYS = """SELECT DISTINCT employeeId, projectId, unnest(generate_series(startDate, least(coalesce(endDate, DATE '2026-06-15'), DATE '2026-06-15'), INTERVAL 1 DAY))::DATE AS day
FROM project_assignments WHERE employeeId IS NOT NULL AND (endDate IS NULL OR endDate >= startDate)"""

PROJECT_COSTS_SQL = f"""
WITH d AS ({_WORKED_DAYS}), n AS (SELECT *, count(*) OVER (PARTITION BY employeeId, day) AS projects FROM d)
SELECT projectId, year(day)::INT AS year, count(DISTINCT n.employeeId)::BIGINT AS employees, count(*)::BIGINT AS person_days,
       fsum(coalesce(salary, 0) / dayofyear(make_date(year(day), 12, 31)) / projects) AS cost
FROM n LEFT JOIN salaries s ON s.employeeId = n.employeeId GROUP BY ALL
"""

OVERLAPPING_PROJECTS_SQL = """
WITH v AS (SELECT DISTINCT employeeId, projectId, startDate, coalesce(endDate, DATE '9999-12-30') AS endDate FROM project_assignments
           WHERE employeeId IS NOT NULL AND (endDate IS NULL OR endDate >= startDate))
SELECT a.projectId AS project_a, b.projectId AS project_b, count(DISTINCT a.employeeId)::BIGINT AS shared_employees,
       min(greatest(a.startDate, b.startDate)) AS first_day, nullif(max(least(a.endDate, b.endDate)), DATE '9999-12-30') AS last_day
FROM v a JOIN v b ON a.employeeId = b.employeeId AND a.projectId < b.projectId AND a.startDate <= b.endDate AND b.startDate <= a.endDate
GROUP BY ALL
"""
