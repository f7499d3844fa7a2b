"""Who works on what, when: overlaps between projects, and what projects cost."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.workforce import OPEN_END, project_spans


def overlapping_projects(assignments: DataFrame) -> DataFrame:
    """``(project_a, project_b, shared_employees, first_day, last_day)`` for projects that share people on the same days.

    ``last_day`` is null when somebody's shared time has no end. Projects meet through the people on
    them, so only pairs that share somebody are ever made; each person's pairs are summed up
    where they are found, before pairs are shuffled.
    """
    spans = project_spans(assignments)
    a, b = spans.alias("a"), spans.alias("b")
    both = a.join(b, "employeeId").where("a.projectId < b.projectId AND a.first_day <= b.last_day AND b.first_day <= a.last_day")
    shared = both.groupBy("employeeId", F.col("a.projectId").alias("project_a"), F.col("b.projectId").alias("project_b")).agg(
        F.min(F.greatest("a.first_day", "b.first_day")).alias("first_day"), F.max(F.least("a.last_day", "b.last_day")).alias("last_day"))
    last = F.max("last_day")
    return shared.groupBy("project_a", "project_b").agg(
        F.count(F.lit(1)).alias("shared_employees"), F.min("first_day").alias("first_day"), F.when(last < F.expr(OPEN_END), last).alias("last_day"))


def project_costs(assignments: DataFrame, salaries: DataFrame, as_of: datetime.date) -> DataFrame:
    """``(projectId, year, employees, person_days, cost)``: what each project cost in each year, until ``as_of``.

    A day's pay is the yearly salary over the days of that year, shared equally among the projects that the
    employee works on that day; without a salary it is 0. Days on which an employee's projects stay the same are counted
    as one stretch, so the work grows with the assignments and not with the days.
    """
    spans = project_spans(assignments).withColumn("last_day", F.least("last_day", F.lit(as_of))).where("first_day <= last_day")
    change = F.explode(F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
                               F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("change")))).alias("c")
    days = spans.select("employeeId", change).groupBy("employeeId", "c.day").agg(F.sum("c.change").alias("change"))
    by_day = Window.partitionBy("employeeId").orderBy("day")
    stretches = days.select("employeeId", F.col("day").alias("start"), F.date_sub(F.lead("day").over(by_day), 1).alias("end"),
                            F.sum("change").over(by_day).alias("projects")).where("projects > 0")
    worked = spans.join(stretches, "employeeId").where("start BETWEEN first_day AND last_day").select(
        "employeeId", "projectId", "start", "end", "projects", F.explode(F.sequence(F.year("start"), F.year("end"))).alias("year"))
    first, last = F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31))
    in_year = F.datediff(F.least("end", last), F.greatest("start", first)) + 1
    share = in_year / F.col("projects") / (F.datediff(last, first) + 1)
    per_person = worked.groupBy("employeeId", "projectId", "year").agg(F.sum(in_year).alias("days"), F.sum(share).alias("share"))
    pay = salaries.where(F.col("employeeId").isNotNull()).groupBy("employeeId").agg(F.sum("salary").alias("salary"))
    return per_person.join(pay, "employeeId", "left").groupBy("projectId", "year").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("days").alias("person_days"),
        F.sum(F.coalesce(F.col("salary") * F.col("share"), F.lit(0.0))).alias("cost"))
