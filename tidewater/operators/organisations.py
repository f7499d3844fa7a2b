"""People, organisations and the links between them.

``staff`` joins people to organisations through the links; every later question reads it.
One organisation may hold a large share of all links, so organisations are joined last: by a
broadcast if they are small in bytes, and otherwise by a shuffle whose skewed partitions
adaptive execution splits. Counts per organisation are taken before organisations are joined:
each task counts its own links first, so no task gets all people of one organisation.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.web import email_domain, swap_email_domain, website_domain
from tidewater.operators.ranking import rank_lookup, top_k

STAFF_COLUMNS = ["person_id", "org_id", "first_name", "last_name", "email", "birth_date", "job_title",
                 "org_name", "website", "industry"]


def staff(people: DataFrame, memberships: DataFrame, organisations: DataFrame) -> DataFrame:
    """People joined to their organisations through distinct links.

    A link counts once however often it is listed, and ids match exactly (case-sensitive;
    null ids never match). Organisations are joined last: Spark broadcasts them if they are
    small in bytes, and otherwise splits the partitions of organisations with many people.
    """
    links = (memberships.where(F.col("person_id").isNotNull() & F.col("org_id").isNotNull())
             .select("person_id", "org_id"))
    persons = people.select("person_id", "first_name", "last_name", "email", "birth_date", "job_title")
    orgs = organisations.select("org_id", F.col("name").alias("org_name"), "website", "industry")
    # Partitioned by person once, the links serve both the de-duplication and the people join.
    distinct_links = links.repartition("person_id").distinct()
    return distinct_links.join(persons, "person_id").join(orgs, "org_id").select(*STAFF_COLUMNS)


def email_domains(people: DataFrame) -> DataFrame:
    """Distinct lowercased email domains in use."""
    return (people.select(email_domain(F.col("email")).alias("domain"))
            .where(F.col("domain").isNotNull()).distinct())


def website_domains(organisations: DataFrame) -> DataFrame:
    """``(org_id, domain)``: each organisation's website host without a leading ``www.``."""
    return organisations.select("org_id", website_domain(F.col("website")).alias("domain"))


def rewritten_emails(staff_rows: DataFrame) -> DataFrame:
    """``(person_id, org_id, email, new_email)`` with the domain swapped for the employer's."""
    return staff_rows.select(
        "person_id", "org_id", "email",
        swap_email_domain(F.col("email"), website_domain(F.col("website"))).alias("new_email"))


def email_list(staff_rows: DataFrame) -> DataFrame:
    """Every repaired address as ``email``, duplicates and nulls kept."""
    return rewritten_emails(staff_rows).select(F.col("new_email").alias("email"))


def known_links(memberships: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct links to an organisation with the columns of their person."""
    links = memberships.where(F.col("org_id").isNotNull()).select("person_id", "org_id")
    return links.repartition("person_id").distinct().join(people, "person_id")


def listed_people(people: DataFrame, memberships: DataFrame, organisations: DataFrame) -> DataFrame:
    """``organisation_headcount`` straight from the links, counted before they meet organisations."""
    counts = (known_links(memberships, people.select("person_id")).groupBy("org_id")
              .agg(F.count(F.lit(1)).alias("people")))
    return counts.join(organisations.select("org_id"), "org_id", "left_semi")


def job_places(people: DataFrame, memberships: DataFrame, organisations: DataFrame) -> DataFrame:
    """``(job_title, org_id, industry)``: every job at every organisation once, straight from the links.

    Each organisation meets its jobs, not its people, so one with very many people is no burden.
    The job rankings by organisations and industries take these rows as well as those of ``staff``.
    """
    holders = people.where(F.col("job_title").isNotNull()).select("person_id", "job_title")
    jobs = known_links(memberships, holders).select("job_title", "org_id").distinct()
    return jobs.join(organisations.select("org_id", "industry"), "org_id").select("job_title", "org_id", "industry")


def unmatched_memberships(people: DataFrame, memberships: DataFrame, organisations: DataFrame) -> DataFrame:
    """Distinct links that ``staff`` drops, with what is unknown and the organisation probably meant.

    ``likely_org_id`` is the smallest organisation id equal to the link's but for letter case.
    """
    persons = people.select("person_id", F.lit(True).alias("person_known")).distinct()
    orgs = organisations.select("org_id", F.lit(True).alias("org_known")).distinct()
    similar = organisations.groupBy(F.lower("org_id").alias("folded")).agg(F.min("org_id").alias("likely_org_id"))
    known = [F.coalesce(c, F.lit(False)).alias(c) for c in ("person_known", "org_known")]
    links = (memberships.select("person_id", "org_id").distinct().join(persons, "person_id", "left")
             .join(orgs, "org_id", "left").select("person_id", "org_id", *known).where("NOT (person_known AND org_known)"))
    likely = F.when(~F.col("org_known"), F.col("likely_org_id")).alias("likely_org_id")
    return (links.join(similar, F.lower("org_id") == F.col("folded"), "left")
            .select("person_id", "org_id", "person_known", "org_known", likely))


def organisation_headcount(staff_rows: DataFrame) -> DataFrame:
    """``(org_id, people)``: distinct people listed for each organisation with staff."""
    return staff_rows.groupBy("org_id").agg(F.count_distinct("person_id").cast("bigint").alias("people"))


def organisations_with_headcount(organisations: DataFrame, headcount: DataFrame) -> DataFrame:
    """Every organisation with its stated headcount and ``counted`` people (0 when none)."""
    return (organisations.select("org_id", "name", "stated_employees")
            .join(headcount, "org_id", "left")
            .select("org_id", "name", "stated_employees",
                    F.coalesce(F.col("people"), F.lit(0)).cast("bigint").alias("counted")))


def headcount_status(with_headcount: DataFrame) -> DataFrame:
    """Append ``status``: ``Less``, ``More`` or ``Equal`` for counted against stated people.

    Null when the stated headcount is unknown.
    """
    counted, stated = F.col("counted"), F.col("stated_employees")
    status = (F.when(stated.isNull(), F.lit(None).cast("string"))
              .when(counted < stated, F.lit("Less"))
              .when(counted > stated, F.lit("More"))
              .otherwise(F.lit("Equal")))
    return with_headcount.withColumn("status", status)


def headcount_status_counts(statuses: DataFrame) -> DataFrame:
    """``(status, organisations)`` for every status present, null included."""
    return statuses.groupBy("status").agg(F.count(F.lit(1)).alias("organisations"))


def _per_job(staff_rows: DataFrame, measure: str, counted: str) -> DataFrame:
    return (staff_rows.where(F.col("job_title").isNotNull())
            .groupBy("job_title").agg(F.count_distinct(counted).cast("bigint").alias(measure)))


def top_jobs_by_people(staff_rows: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, job_title, people)``: the jobs held by the most distinct people."""
    return top_k(_per_job(staff_rows, "people", "person_id"), "people", "job_title", k)


def top_jobs_by_organisations(staff_rows: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, job_title, organisations)``: the jobs found at the most organisations."""
    return top_k(_per_job(staff_rows, "organisations", "org_id"), "organisations", "job_title", k)


def top_jobs_by_industries(staff_rows: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, job_title, industries)``: the jobs found in the most industries (nulls not counted)."""
    return top_k(_per_job(staff_rows, "industries", "industry"), "industries", "job_title", k)


def most_diverse_industry(staff_rows: DataFrame) -> DataFrame:
    """``(industry, jobs)`` for the industry with the most distinct job titles; no row without industries."""
    per_industry = (staff_rows.where(F.col("industry").isNotNull())
                    .groupBy("industry").agg(F.count_distinct("job_title").cast("bigint").alias("jobs")))
    return top_k(per_industry, "jobs", "industry", 1).select("industry", "jobs")


def job_measures(staff_rows: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """``(job_title, people, organisations, industries)`` for every non-null job title.

    Organisations and industries are counted over ``places`` (see ``job_places``), by default the distinct
    places of ``staff_rows``. Each measure is a count of its own: several distinct counts in
    one aggregation would copy every row for each of them.
    """
    if places is None:
        places = staff_rows.select("job_title", "org_id", "industry").distinct()
    return (_per_job(staff_rows, "people", "person_id")
            .join(_per_job(places, "organisations", "org_id"), "job_title")
            .join(_per_job(places, "industries", "industry"), "job_title"))


def combined_job_ranking(staff_rows: DataFrame, k: int = 10, places: DataFrame | None = None) -> DataFrame:
    """Top ``k`` jobs by the sum of their ranks on people, organisations and industries.

    Every job is ranked on each measure (ties share a rank), not only the top lists, so no
    candidate is lost. Output ``(position, job_title, people, organisations, industries, rank_sum)``.
    """
    return rank_jobs(job_measures(staff_rows, places), k)


def rank_jobs(measures: DataFrame, k: int = 10) -> DataFrame:
    """``combined_job_ranking`` from precomputed ``job_measures``.

    The measures are unpivoted to ``(job_title, measure, value)``, one histogram per measure
    gives the ranks, and a single join and aggregation add them up.
    """
    names = ["people", "organisations", "industries"]
    long = measures.unpivot("job_title", names, "measure", "value")
    ranks = rank_lookup(long, "value", "rank", by="measure")
    scored = (long.join(ranks, ["measure", "value"])
              .groupBy("job_title")
              .agg(F.sum("rank").cast("bigint").alias("rank_sum"),
                   *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in names]))
    return top_k(scored, "rank_sum", "job_title", k, rank_col="position", largest=False, extra=names)


def top_jobs(measures: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """``(rank, job_title, measure)``: the top ``k`` jobs on one of the precomputed ``job_measures``."""
    return top_k(measures.select("job_title", measure), measure, "job_title", k)


def approx_job_headcounts(staff_rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``(job_title, approx_people)``: HyperLogLog sketch estimates of distinct people per job.

    Sketches are built within each task and merged after the shuffle, so people are never
    shuffled one by one. A sketch stays a short exact list while a job has few people; with
    ``lg_config_k=14`` one relative standard error is about 0.8% for large counts.
    """
    return (staff_rows.where(F.col("job_title").isNotNull())
            .groupBy("job_title")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("person_id", lg_config_k))
                 .cast("bigint").alias("approx_people")))


def headcount_cube(people: DataFrame, memberships: DataFrame, organisations: DataFrame) -> DataFrame:
    """``(grouped_by, country, industry, sex, people, organisations)`` for every subset of the three columns.

    ``grouped_by`` names the columns of a row's subset. In those, null means unknown; the others are null.
    The links of a person meet once and give the groups that the person is in, so counting people
    needs memory for the groups only. Organisations are few, so their rows are simply copied for each subset.
    """
    cut = ["country", "industry", "sex"]
    persons = people.select("person_id", F.nullif(F.lower(F.trim("sex")), F.lit("")).alias("sex"))
    found = (known_links(memberships.where(F.col("person_id").isNotNull()), persons)
             .join(organisations.select("org_id", "country", "industry"), "org_id"))
    subsets = [s for n in range(len(cut) + 1) for s in combinations(cut, n)]

    def kept(subset: tuple[str, ...]) -> Column:
        """The person's places with only the columns of ``subset``, each once."""
        return F.array_distinct(F.transform("places", lambda place: F.struct(
            F.lit(",".join(subset)).alias("grouped_by"), *(F.when(F.lit(c in subset), place[c]).alias(c) for c in cut))))

    each = (found.groupBy("person_id").agg(F.collect_set(F.struct(*cut)).alias("places"))
            .select(F.inline(F.concat(*(kept(s) for s in subsets)))))
    by_people = each.groupBy("grouped_by", *cut).agg(F.count(F.lit(1)).alias("people"))
    grouped = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in cut)).alias("grouped_by")
    by_organisations = found.select(*cut, "org_id").distinct().cube(*cut).agg(grouped, F.count_distinct("org_id").alias("organisations"))
    return by_people.unionByName(by_organisations, allowMissingColumns=True).groupBy("grouped_by", *cut).agg(
        F.max("people").alias("people"), F.max("organisations").alias("organisations"))
