"""The physical plans keep filters in the scan, Python out of the hot path, and shuffles few."""

import os

import pytest

from tidewater.operators.joins import physical_plan
from tidewater.plans import organisations, text, workforce


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_word_counts_stay_in_the_jvm_with_one_shuffle(spark, small):
    plan = physical_plan(text.top_ten_words(spark, small))
    assert "EvalPython" not in plan
    # Lambda expressions fall back to interpreted code and would split the generated stage.
    assert "lambdafunction" not in plan
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_staff_broadcasts_organisations_and_shuffles_links_once(spark, small):
    plan = physical_plan(organisations.staff(spark, small))
    assert "BroadcastHashJoin" in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Links are shuffled by person alone; de-duplication and the people join reuse it.
    assert exchanges and all("hashpartitioning(person_id" in line and "org_id" not in line for line in exchanges)


def test_small_dimension_is_broadcast(spark, small):
    plan = physical_plan(workforce.employees_with_department(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_combined_ranking_never_sorts_all_jobs_in_one_task(spark, small):
    plan = physical_plan(organisations.combined_job_ranking(spark, small))
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan


def test_jobs_are_measured_without_copying_staff_rows(spark, small):
    from tidewater.operators.organisations import job_measures
    assert "Expand" not in physical_plan(job_measures(organisations.staff(spark, small)))
    assert "Expand" not in physical_plan(organisations.top_jobs_by_industries(spark, small))
    assert "Expand" not in physical_plan(organisations.most_diverse_industry(spark, small))


def _exchanges(plan):
    return [line.strip() for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_payroll_sums_before_meeting_departments(spark, small):
    plan = physical_plan(workforce.department_payroll(spark, small))
    assert "partial_sum(salary" in plan
    # The per-department totals, not the salary rows, are what meets the departments table.
    join_line = next(i for i, line in enumerate(plan.splitlines()) if "LeftOuter" in line)
    assert any("HashAggregate(keys=[departmentId" in line for line in plan.splitlines()[join_line:])


def test_member_names_shuffle_assignments_once_by_employee(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(workforce.all_project_member_names(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = _exchanges(plan)
    assert exchanges and all("hashpartitioning(employeeId" in line and "projectId" not in line for line in exchanges)


def test_vocabulary_per_file_deduplicates_before_grouping_files(spark, small):
    plan = physical_plan(text.vocabulary_size_per_file(spark, small))
    exchanges = _exchanges(plan)
    assert any("hashpartitioning(file_name" in line and "word" in line for line in exchanges)
    assert "EvalPython" not in plan


def test_hot_organisation_is_split_when_not_broadcast(spark, data_root):
    from tidewater.operators import organisations as orgs
    from tidewater.tables import read_table
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "64",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        folder = os.path.join(data_root, "sf0.01")
        staff = orgs.staff(read_table(spark, folder, "people"), read_table(spark, folder, "memberships"),
                           read_table(spark, folder, "organisations"))
        staff.write.format("noop").mode("overwrite").save()
        staff.collect()
        final = physical_plan(staff).split("== Initial Plan ==")[0]
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert "SortMergeJoin(skew=true) [org_id" in final


def test_links_are_counted_in_each_task_before_organisations_meet(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [physical_plan(job(spark, small)) for job in (organisations.organisation_headcount, organisations.top_jobs_by_organisations)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for plan, keys in zip(plans, ["hashpartitioning(org_id", "hashpartitioning(job_title"], strict=True):
        lines = plan.splitlines()
        shuffles = [i for i, line in enumerate(lines) if keys in line and "Exchange" in line]
        assert any("HashAggregate" in lines[i + 1] for i in shuffles)


def test_headcount_cube_copies_no_person_for_each_subset(spark, small):
    plan = physical_plan(organisations.headcount_cube(spark, small))
    expanded = [line for line in plan.splitlines() if "Expand [" in line]
    assert expanded and not any("person_id" in line for line in expanded)
