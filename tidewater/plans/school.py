"""Questions about the nested ``school_classes`` documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import school
from tidewater.tables import read_table


def _classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "school_classes")


def students_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student objects with their school year."""
    return school.students_by_year(_classes(spark, data_dir))


def student_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat student names, ages and school years."""
    return school.student_rows(_classes(spark, data_dir))


def year_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and mode of student age per school year."""
    return school.year_age_stats(_classes(spark, data_dir))


def teacher_key_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each teacher with the key stages they teach."""
    return school.teacher_key_stages(_classes(spark, data_dir))


def class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of students in each class."""
    return school.class_sizes(_classes(spark, data_dir))


def first_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first listed student of each class."""
    return school.first_student(_classes(spark, data_dir))


STUDENTS_BY_YEAR_SQL = """
SELECT yearNum, unnest(students) AS student FROM school_classes
"""

STUDENT_ROWS_SQL = """
SELECT s.studentName, s.studentAge, yearNum
FROM (SELECT yearNum, unnest(students) AS s FROM school_classes)
"""

YEAR_AGE_STATS_SQL = """
WITH ages AS (SELECT yearNum, unnest(students).studentAge AS age FROM school_classes),
counted AS (SELECT yearNum, age, count(*) AS n FROM ages WHERE age IS NOT NULL GROUP BY yearNum, age),
modes AS (SELECT yearNum, arg_min(age, (-n, age)) AS mode_age FROM counted GROUP BY yearNum)
SELECT a.yearNum, count(*)::BIGINT AS students, avg(a.age)::DOUBLE AS mean_age,
       any_value(m.mode_age)::BIGINT AS mode_age
FROM ages a LEFT JOIN modes m ON a.yearNum IS NOT DISTINCT FROM m.yearNum
GROUP BY a.yearNum
"""

TEACHER_KEY_STAGES_SQL = """
SELECT DISTINCT teacherName,
       CASE WHEN yearNum BETWEEN 1 AND 2 THEN 'KS1' WHEN yearNum BETWEEN 3 AND 6 THEN 'KS2'
            WHEN yearNum BETWEEN 7 AND 9 THEN 'KS3' WHEN yearNum BETWEEN 10 AND 11 THEN 'KS4'
            WHEN yearNum BETWEEN 12 AND 13 THEN 'KS5' END AS key_stage
FROM school_classes
"""

CLASS_SIZES_SQL = """
SELECT yearNum, classNum, coalesce(len(students), 0)::INTEGER AS class_size FROM school_classes
"""

FIRST_STUDENT_SQL = """
SELECT yearNum, classNum, students[1].studentName AS first_student FROM school_classes
"""
