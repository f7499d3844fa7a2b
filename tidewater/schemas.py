"""Declared schemas of the inputs, so no job pays for schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

STUDENT = T.StructType([
    T.StructField("studentName", T.StringType()),
    T.StructField("studentAge", T.LongType()),
])

TEACHER_LOGIN = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("username", T.StringType()),
])

# One class document: the school year, class number, teacher and the students as listed.
SCHOOL_CLASS = T.StructType([
    T.StructField("yearNum", T.LongType()),
    T.StructField("classNum", T.LongType()),
    T.StructField("teacherName", T.StringType()),
    T.StructField("teacherLogin", TEACHER_LOGIN),
    T.StructField("students", T.ArrayType(STUDENT)),
])

# One favourite-number record as delivered in the arriving JSON files.
FAV_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("favNumber", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

# The people export, by position: Index, User Id, First Name, Last Name, Sex, Email, Phone,
# Date of birth, Job Title.
PEOPLE_CSV = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("job_title", T.StringType()),
])

# The organisations export, by position: Index, Organization Id, Name, Website, Country,
# Description, Founded, Industry, Number of employees.
ORGANISATIONS_CSV = T.StructType([
    T.StructField("org_index", T.LongType()),
    T.StructField("org_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("founded", T.IntegerType()),
    T.StructField("industry", T.StringType()),
    T.StructField("stated_employees", T.IntegerType()),
])

# Person-to-organisation links, by position: person_id, org_id.
MEMBERSHIPS_CSV = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("org_id", T.StringType()),
])

# Workforce tables: the type of every column once read by its header.
WORKFORCE_TYPES = {
    "employees": {"employeeId": "bigint", "employeeName": "string", "departmentId": "bigint"},
    "departments": {"departmentId": "bigint", "departmentName": "string"},
    "salaries": {"employeeId": "bigint", "salary": "bigint"},
    "project_assignments": {"projectId": "bigint", "projectName": "string", "startDate": "date",
                            "endDate": "date", "employeeId": "bigint"},
    "employee_ages": {"employeeId": "bigint", "employeeName": "string", "age": "int"},
}

# Columns renamed after reading by header: the ages file heads its age column departmentId.
WORKFORCE_RENAMES = {
    "employee_ages": {"departmentId": "age"},
}
