"""Nested class documents: students as array elements, teachers and key stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# School years grouped into key stages: (first year, last year, label).
KEY_STAGES = ((1, 2, "KS1"), (3, 6, "KS2"), (7, 9, "KS3"), (10, 11, "KS4"), (12, 13, "KS5"))


def students_by_year(classes: DataFrame) -> DataFrame:
    """``(yearNum, student)`` for every element of every class; empty and null arrays give none."""
    return classes.select("yearNum", F.explode("students").alias("student"))


def student_rows(classes: DataFrame) -> DataFrame:
    """Flat ``(studentName, studentAge, yearNum)`` for every student element."""
    return (students_by_year(classes)
            .select(F.col("student.studentName").alias("studentName"),
                    F.col("student.studentAge").alias("studentAge"), "yearNum"))


def year_age_stats(classes: DataFrame) -> DataFrame:
    """Per school year (null included): students, mean age and the most common age.

    The mode ignores null ages and breaks ties towards the smaller age.
    """
    ages = classes.select("yearNum", F.explode("students.studentAge").alias("age"))
    return ages.groupBy("yearNum").agg(
        F.count(F.lit(1)).alias("students"),
        F.avg("age").alias("mean_age"),
        F.mode("age", deterministic=True).cast("bigint").alias("mode_age"))


def key_stage(year, bands=KEY_STAGES):
    """Key stage label for a school year column; null outside every band."""
    expr = None
    for low, high, label in bands:
        cond = (year >= low) & (year <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def teacher_key_stages(classes: DataFrame, bands=KEY_STAGES) -> DataFrame:
    """Distinct ``(teacherName, key_stage)`` over all classes."""
    return classes.select("teacherName", key_stage(F.col("yearNum"), bands).alias("key_stage")).distinct()


def class_sizes(classes: DataFrame) -> DataFrame:
    """``(yearNum, classNum, class_size)`` per class; 0 for an empty or null array."""
    return classes.select("yearNum", "classNum",
                          F.when(F.col("students").isNull(), 0).otherwise(F.size("students")).cast("int").alias("class_size"))


def first_student(classes: DataFrame) -> DataFrame:
    """``(yearNum, classNum, first_student)``: the first listed student's name, or null."""
    return classes.select("yearNum", "classNum",
                          F.get(F.col("students"), 0).getField("studentName").alias("first_student"))
