"""Employees, departments, salaries and projects.

Departments form a small dimension: Spark broadcasts it by its size in bytes. Employees,
salaries and project assignments are joined on ``employeeId`` by shuffle, a key with no
hot values; departments and projects may be very uneven, but they are only ever grouped,
and grouping aggregates within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import confirm_strategy, hinted_join
from tidewater.session import shared_dir

# Join strategies compared by ``hinted_joins``.
JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash")

OPEN_END = "DATE '9999-12-30'"  # stands for an end that is not known yet


def employees_with_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every employee with their department's name; null when the department is missing or unknown."""
    names = departments.select("departmentId", "departmentName")
    return (employees.select("employeeId", "employeeName", "departmentId")
            .join(names, "departmentId", "left")
            .select("employeeId", "employeeName", "departmentId", "departmentName"))


def employees_without_salary(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Ids of employees with no non-null salary listed."""
    listed = salaries.where(F.col("salary").isNotNull()).select("employeeId")
    return employees.select("employeeId").join(listed, "employeeId", "left_anti")


def department_payroll(departments: DataFrame, employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """``(departmentId, departmentName, total_salary)`` for every department, 0 when it pays nobody.

    Salaries are summed per department before meeting the departments table, so that join
    sees one row per department.
    """
    paid = (salaries.where(F.col("salary").isNotNull()).select("employeeId", "salary")
            .join(employees.where(F.col("departmentId").isNotNull()).select("employeeId", "departmentId"),
                  "employeeId")
            .groupBy("departmentId").agg(F.sum("salary").alias("paid")))
    return (departments.select("departmentId", "departmentName")
            .join(paid, "departmentId", "left")
            .select("departmentId", "departmentName",
                    F.coalesce(F.col("paid"), F.lit(0)).cast("bigint").alias("total_salary")))


def department_pay_spread(departments: DataFrame, employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """``(departmentId, departmentName, paid_employees, p10_salary, median_salary, p90_salary)`` for every department.

    A quantile is the smallest salary of the department that at least that share of its salaries does not
    exceed, so somebody gets it. Equal salaries are counted first: a very large
    department is ordered by its different salaries and not by its people.
    """
    paid = (salaries.where(F.col("salary").isNotNull()).select("employeeId", "salary")
            .join(employees.where(F.col("departmentId").isNotNull()).select("employeeId", "departmentId"), "employeeId")
            .groupBy("departmentId", "salary").agg(F.count(F.lit(1)).alias("people")))
    department = Window.partitionBy("departmentId")
    placed = paid.select("departmentId", "salary", "people", F.sum("people").over(department).alias("all"),
                         F.sum("people").over(department.orderBy("salary")).alias("up_to"))
    spread = placed.groupBy("departmentId").agg(F.sum("people").alias("paid"), *(
        F.min(F.when(F.col("up_to") * 100 >= F.col("all") * share, F.col("salary"))).alias(name)
        for name, share in (("p10_salary", 10), ("median_salary", 50), ("p90_salary", 90))))
    return departments.join(spread, "departmentId", "left").select(
        "departmentId", "departmentName", F.coalesce("paid", F.lit(0)).cast("bigint").alias("paid_employees"),
        "p10_salary", "median_salary", "p90_salary")


def project_departments(projects: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct ``(projectId, projectName, departmentId, departmentName)`` sharing an employee.

    Pairs are reduced to distinct ``(project, department)`` before the department names are
    attached.
    """
    members = projects.where(F.col("employeeId").isNotNull()).select("projectId", "projectName", "employeeId")
    placed = employees.where(F.col("departmentId").isNotNull()).select("employeeId", "departmentId")
    pairs = members.join(placed, "employeeId").select("projectId", "projectName", "departmentId").distinct()
    names = departments.select("departmentId", "departmentName")
    return pairs.join(names, "departmentId").select("projectId", "projectName", "departmentId", "departmentName")


def _named_members(members: DataFrame, employees: DataFrame, ages: DataFrame) -> DataFrame:
    known = employees.select("employeeId", F.col("employeeName").alias("_name"))
    aged = ages.select("employeeId", F.col("employeeName").alias("_aged_name"))
    return (members.join(known, "employeeId", "left").join(aged, "employeeId", "left")
            .withColumn("employeeName", F.coalesce("_name", "_aged_name"))
            .drop("_name", "_aged_name"))


def largest_project(projects: DataFrame) -> Column:
    """Scalar subquery: the project name with the most assignment rows, ties to the smaller name."""
    return (projects.groupBy("projectName").agg(F.count(F.lit(1)).alias("_rows"))
            .orderBy(F.desc("_rows"), F.asc("projectName")).limit(1).select("projectName").scalar())


def project_member_names(projects: DataFrame, employees: DataFrame, ages: DataFrame,
                         project: str | None = None) -> DataFrame:
    """``(employeeId, employeeName)`` of one project's members, names recovered from ``ages``.

    ``project`` is matched exactly; when it is None the largest project is taken. A named
    project's filter is pushed into the scan, and runtime filters then let the employee and
    age scans skip rows that cannot match the few members.
    """
    wanted = F.lit(project) if project is not None else largest_project(projects)
    members = (projects.where((F.col("projectName") == wanted) & F.col("employeeId").isNotNull())
               .select("employeeId").distinct())
    return _named_members(members, employees, ages).select("employeeId", "employeeName")


def all_project_member_names(projects: DataFrame, employees: DataFrame, ages: DataFrame) -> DataFrame:
    """``(projectId, projectName, employeeId, employeeName)`` for every project member.

    Assignments are partitioned by employee once; that serves the de-duplication and both
    name lookups, and a large project is spread over its members rather than kept together.
    """
    members = (projects.where(F.col("employeeId").isNotNull())
               .select("projectId", "projectName", "employeeId")
               .repartition("employeeId").distinct())
    return _named_members(members, employees, ages).select("projectId", "projectName", "employeeId",
                                                           "employeeName")


def hinted_employees_with_department(employees: DataFrame, departments: DataFrame, strategy: str) -> DataFrame:
    """``employees_with_department`` computed with ``strategy`` requested for the join."""
    return (hinted_join(employees.select("employeeId", "employeeName", "departmentId"),
                        departments.select("departmentId", "departmentName"),
                        "departmentId", "left", strategy)
            .select("employeeId", "employeeName", "departmentId", "departmentName"))


def hinted_joins(employees: DataFrame, departments: DataFrame, checkpoint: bool = True,
                 strategies: tuple[str, ...] = JOIN_STRATEGIES) -> DataFrame:
    """The employee-department join under each strategy, tagged with ``strategy``.

    Each hinted join is run (checkpointed to the shared folder) and its executed plan is
    checked for the requested operator before the rows are returned.
    """
    if checkpoint:
        shared_dir(employees.sparkSession)
    results = []
    for strategy in strategies:
        joined = hinted_employees_with_department(employees, departments, strategy)
        if checkpoint:
            stored = joined.checkpoint(eager=True)
            confirm_strategy(joined, strategy, executed=True)
            joined = stored
        else:
            confirm_strategy(joined, strategy)
        results.append(joined.select(F.lit(strategy).alias("strategy"), "*"))
    combined = results[0]
    for part in results[1:]:
        combined = combined.unionByName(part)
    return combined


def employee_profiles(employees: DataFrame, departments: DataFrame, salaries: DataFrame, ages: DataFrame,
                      assignments: DataFrame) -> DataFrame:
    """One record per employee id found in any of the tables; ``listed`` tells if ``employees`` has it.

    The name comes from ``employees``, else from ``ages``; ``projects`` counts distinct projects.
    The tables are stacked and grouped by id, so they meet in one shuffle instead of four joins.
    """
    projects = assignments.groupBy("employeeId").agg(F.count_distinct("projectId").alias("projects"))
    stacked = employees.select("employeeId", F.lit(True).alias("listed"), "employeeName", "departmentId")
    for part in (salaries.select("employeeId", "salary"), projects,
                 ages.select("employeeId", F.col("employeeName").alias("otherName"), "age")):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    known = stacked.where(F.col("employeeId").isNotNull()).groupBy("employeeId").agg(
        *[F.max(c).alias(c) for c in ("listed", "employeeName", "otherName", "departmentId", "salary", "age", "projects")])
    return known.join(departments.select("departmentId", "departmentName"), "departmentId", "left").select(
        "employeeId", F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("employeeName", "otherName").alias("employeeName"), "departmentId", "departmentName", "salary", "age",
        F.coalesce("projects", F.lit(0)).cast("bigint").alias("projects"))


def project_spans(assignments: DataFrame) -> DataFrame:
    """``(employeeId, projectId, first_day, last_day)``: the days somebody works on a project, each day in one span.

    Overlapping assignments to one project keep only the days behind those before them. An assignment without an end lasts
    until ``OPEN_END``. Those without an employee or with an end before their start are left out.
    """
    by_project = Window.partitionBy("employeeId", "projectId").orderBy("startDate")
    return (assignments.where("employeeId IS NOT NULL AND (endDate IS NULL OR endDate >= startDate)")
            .groupBy("employeeId", "projectId", "startDate").agg(F.max(F.coalesce("endDate", F.expr(OPEN_END))).alias("last_day"))
            .withColumn("covered", F.max("last_day").over(by_project.rowsBetween(Window.unboundedPreceding, -1)))
            .where("covered IS NULL OR last_day > covered")
            .select("employeeId", "projectId", F.greatest("startDate", F.date_add("covered", 1)).alias("first_day"), "last_day"))


def peak_project_load(assignments: DataFrame) -> DataFrame:
    """``(employeeId, peak_projects, peak_from)``: the most projects an employee had on one day, and the first such day.

    What starts and stops is summed per day first, so an employee has no more rows to sort than days.
    """
    change = F.explode(F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
                               F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("change")))).alias("c")
    days = project_spans(assignments).select("employeeId", change).groupBy("employeeId", "c.day").agg(F.sum("c.change").alias("change"))
    load = F.sum("change").over(Window.partitionBy("employeeId").orderBy("day"))
    return (days.withColumn("load", load).groupBy("employeeId")
            .agg(F.max("load").alias("peak_projects"), F.min_by("day", F.struct(-F.col("load"), "day")).alias("peak_from")))
