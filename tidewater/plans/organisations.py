"""Questions about people, organisations and memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import organisations as orgs
from tidewater.operators.acquaintance import organisation_distances as distances
from tidewater.tables import read_table


def _tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("people", "memberships", "organisations")]


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return orgs.staff(*_tables(spark, data_dir))


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """People joined to their organisations through distinct membership links."""
    return _staff(spark, data_dir)


def email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct email domains in use among all people."""
    return orgs.email_domains(read_table(spark, data_dir, "people"))


def website_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organisation's web domain."""
    return orgs.website_domains(read_table(spark, data_dir, "organisations"))


def rewritten_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff emails with the domain swapped for the employer's web domain."""
    return orgs.rewritten_emails(_staff(spark, data_dir))


def email_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repaired email address, duplicates kept."""
    return orgs.email_list(_staff(spark, data_dir))


def organisation_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of people listed for each organisation."""
    return orgs.listed_people(*_tables(spark, data_dir))


def organisations_with_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every organisation with its stated and counted headcount."""
    return orgs.organisations_with_headcount(read_table(spark, data_dir, "organisations"),
                                             organisation_headcount(spark, data_dir))


def headcount_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every organisation with its headcount status: Less, More or Equal."""
    return orgs.headcount_status(organisations_with_headcount(spark, data_dir))


def headcount_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many organisations have each headcount status."""
    return orgs.headcount_status_counts(headcount_status(spark, data_dir))


def top_jobs_by_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten job titles held by the most people."""
    return orgs.top_jobs_by_people(_staff(spark, data_dir))


def top_jobs_by_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten job titles found at the most organisations."""
    return orgs.top_jobs_by_organisations(orgs.job_places(*_tables(spark, data_dir)))


def top_jobs_by_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten job titles found in the most industries."""
    return orgs.top_jobs_by_industries(orgs.job_places(*_tables(spark, data_dir)))


def most_diverse_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The industry with the most distinct job titles."""
    return orgs.most_diverse_industry(orgs.job_places(*_tables(spark, data_dir)))


def combined_job_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten job titles by summed ranks on people, organisations and industries."""
    return orgs.combined_job_ranking(_staff(spark, data_dir), places=orgs.job_places(*_tables(spark, data_dir)))


def unmatched_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership links that the staff join drops, and why."""
    return orgs.unmatched_memberships(*_tables(spark, data_dir))


def approx_job_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct people per job title."""
    return orgs.approx_job_headcounts(_staff(spark, data_dir))


def headcount_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and organisations by country, industry and sex, with all subtotals."""
    return orgs.headcount_cube(*_tables(spark, data_dir))


def organisation_distances(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """How many introductions lead from one organisation (the one with most people) to each other one, and over whom."""
    people, memberships, organisations = _tables(spark, data_dir)
    return distances(orgs.known_links(memberships, people.select("person_id")), organisations, start)


STAFF_SQL = """
SELECT l.person_id, l.org_id, p.first_name, p.last_name, p.email, p.birth_date, p.job_title,
       o.name AS org_name, o.website, o.industry
FROM (SELECT DISTINCT person_id, org_id FROM memberships) l
JOIN people p ON p.person_id = l.person_id
JOIN organisations o ON o.org_id = l.org_id
"""

EMAIL_DOMAINS_SQL = """
SELECT DISTINCT lower(split_part(email, '@', -1)) AS domain FROM people WHERE contains(email, '@')
"""

_DOMAIN = """CASE WHEN lower(regexp_extract({w}, '^(?i)https?://([^/]*)', 1)) <> ''
     THEN regexp_replace(lower(regexp_extract({w}, '^(?i)https?://([^/]*)', 1)), '^www\\.', '') END"""

WEBSITE_DOMAINS_SQL = f"""
SELECT org_id, {_DOMAIN.format(w='website')} AS domain FROM organisations
"""

_REWRITTEN = f"""
SELECT person_id, org_id, email,
       CASE WHEN contains(email, '@') AND domain IS NOT NULL
            THEN split_part(email, '@', 1) || '@' || domain ELSE email END AS new_email
FROM (SELECT s.*, {_DOMAIN.format(w='s.website')} AS domain FROM ({STAFF_SQL}) s)
"""

REWRITTEN_EMAILS_SQL = _REWRITTEN

EMAIL_LIST_SQL = f"SELECT new_email AS email FROM ({_REWRITTEN})"

ORGANISATION_HEADCOUNT_SQL = f"""
SELECT org_id, count(DISTINCT person_id)::BIGINT AS people FROM ({STAFF_SQL}) GROUP BY org_id
"""

ORGANISATIONS_WITH_HEADCOUNT_SQL = f"""
SELECT o.org_id, o.name, o.stated_employees, coalesce(h.people, 0)::BIGINT AS counted
FROM organisations o LEFT JOIN ({ORGANISATION_HEADCOUNT_SQL}) h ON h.org_id = o.org_id
"""

HEADCOUNT_STATUS_SQL = f"""
SELECT *, CASE WHEN stated_employees IS NULL THEN NULL WHEN counted < stated_employees THEN 'Less'
               WHEN counted > stated_employees THEN 'More' ELSE 'Equal' END AS status
FROM ({ORGANISATIONS_WITH_HEADCOUNT_SQL})
"""

HEADCOUNT_STATUS_COUNTS_SQL = f"""
SELECT status, count(*)::BIGINT AS organisations FROM ({HEADCOUNT_STATUS_SQL}) GROUP BY status
"""

_MEASURES = f"""
SELECT job_title, count(DISTINCT person_id)::BIGINT AS people, count(DISTINCT org_id)::BIGINT AS organisations,
       count(DISTINCT industry)::BIGINT AS industries
FROM ({STAFF_SQL}) WHERE job_title IS NOT NULL GROUP BY job_title
"""


def _top_jobs_sql(measure: str) -> str:
    return f"""
SELECT (row_number() OVER (ORDER BY {measure} DESC, job_title))::INTEGER AS rank, job_title, {measure}
FROM ({_MEASURES}) ORDER BY {measure} DESC, job_title LIMIT 10
"""


TOP_JOBS_BY_PEOPLE_SQL = _top_jobs_sql("people")
TOP_JOBS_BY_ORGANISATIONS_SQL = _top_jobs_sql("organisations")
TOP_JOBS_BY_INDUSTRIES_SQL = _top_jobs_sql("industries")

MOST_DIVERSE_INDUSTRY_SQL = f"""
SELECT industry, count(DISTINCT job_title)::BIGINT AS jobs FROM ({STAFF_SQL})
WHERE industry IS NOT NULL GROUP BY industry ORDER BY jobs DESC, industry LIMIT 1
"""

COMBINED_JOB_RANKING_SQL = f"""
WITH m AS ({_MEASURES}),
r AS (SELECT *, (rank() OVER (ORDER BY people DESC) + rank() OVER (ORDER BY organisations DESC)
                 + rank() OVER (ORDER BY industries DESC))::BIGINT AS rank_sum FROM m)
SELECT (row_number() OVER (ORDER BY rank_sum, job_title))::INTEGER AS position, job_title, people,
       organisations, industries, rank_sum
FROM r ORDER BY rank_sum, job_title LIMIT 10
"""

UNMATCHED_MEMBERSHIPS_SQL = """
SELECT * FROM (
    SELECT person_id, org_id, person_id IN (SELECT person_id FROM people) AS person_known,
           EXISTS (SELECT 1 FROM organisations o WHERE o.org_id = m.org_id) AS org_known,
           CASE WHEN NOT EXISTS (SELECT 1 FROM organisations o WHERE o.org_id = m.org_id)
                THEN (SELECT min(o.org_id) FROM organisations o WHERE lower(o.org_id) = lower(m.org_id)) END AS likely_org_id
    FROM (SELECT DISTINCT person_id, org_id FROM memberships) m)
WHERE NOT (person_known AND org_known)
"""

HEADCOUNT_CUBE_SQL = """
WITH s AS (SELECT DISTINCT m.person_id, m.org_id, o.country, o.industry, nullif(lower(trim(p.sex, ' ')), '') AS sex
           FROM memberships m JOIN people p ON p.person_id = m.person_id JOIN organisations o ON o.org_id = m.org_id)
SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(industry) = 0 THEN 'industry' END,
                 CASE WHEN grouping(sex) = 0 THEN 'sex' END) AS grouped_by,
       country, industry, sex, count(DISTINCT person_id)::BIGINT AS people, count(DISTINCT org_id)::BIGINT AS organisations
FROM s GROUP BY CUBE (country, industry, sex)
"""

ORGANISATION_DISTANCES_SQL = f"""
WITH RECURSIVE l AS MATERIALIZED (SELECT DISTINCT person_id, org_id FROM ({STAFF_SQL})),
     e AS MATERIALIZED (SELECT DISTINCT a.org_id AS a, b.org_id AS b FROM l a JOIN l b USING (person_id)),
     s AS (SELECT 0 AS steps, list(org_id) AS latest, list(org_id) AS found
           FROM (SELECT org_id FROM l GROUP BY org_id ORDER BY count(*) DESC, org_id LIMIT 1)
           UNION ALL
           SELECT steps + 1, more, found || more
           FROM (SELECT s.steps, s.found, list(DISTINCT e.b) AS more FROM s JOIN e ON list_contains(s.latest, e.a) AND NOT list_contains(s.found, e.b)
                 GROUP BY s.steps, s.found)),
     d AS (SELECT steps, unnest(latest) AS org_id FROM s)
SELECT o.org_id, d.steps, (SELECT min(e.a) FROM e JOIN d p ON p.org_id = e.a WHERE e.b = o.org_id AND p.steps = d.steps - 1) AS previous_org_id
FROM (SELECT DISTINCT org_id FROM organisations WHERE org_id IS NOT NULL) o LEFT JOIN d ON d.org_id = o.org_id
"""
