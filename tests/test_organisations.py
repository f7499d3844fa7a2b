import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import rows
from tidewater.functions.web import email_domain, website_domain
from tidewater.operators import organisations as orgs


@pytest.fixture(scope="module")
def world(spark):
    day = datetime.date(1990, 1, 1)
    # Made-up people and organisations with a repeated link, a person in two organisations,
    # an organisation with nobody, a malformed website and an address without '@'.
    people = spark.createDataFrame([
        (1, "Ann", "Lee", "ann@old.com", day, "Clerk"),
        (2, "Bo", "Ray", "bo_at_nowhere", day, "Clerk"),
        (3, "Cy", "Doe", None, day, "Smith"),
        (4, "Di", "Fox", "Di.Fox@Mail.ORG", day, None),
        (5, "Ed", "Roe", "ed@x.net", day, "Smith"),
    ], "person_id long, first_name string, last_name string, email string, birth_date date, job_title string")
    organisations = spark.createDataFrame([
        ("O1", "One", "https://www.one.test/about", "Tools", 2),
        ("O2", "Two", "HTTP://WWW.Sub.Two.Test", "Tools", 5),
        ("O3", "Three", "htp//three.test", None, 0),
        ("O4", "Four", "four.test/", "Food", None),
    ], "org_id string, name string, website string, industry string, stated_employees int")
    memberships = spark.createDataFrame([
        (1, "O1"), (1, "O1"), (1, "O2"), (2, "O2"), (3, "O3"), (4, "O2"), (5, "o1"), (99, "O1"), (5, None),
    ], "person_id long, org_id string")
    return people, memberships, organisations


def test_staff_dedupes_links_and_matches_ids_exactly(world):
    staff = orgs.staff(*world)
    keys = sorted((r.person_id, r.org_id) for r in staff.collect())
    assert keys == [(1, "O1"), (1, "O2"), (2, "O2"), (3, "O3"), (4, "O2")]
    spark = staff.sparkSession
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(rows(orgs.staff(*world))) == sorted(rows(staff))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_domains(spark):
    sites = ["https://www.one.test/about", "HTTP://WWW.Sub.Two.Test", "htp//x.test", "x.test/", None,
             "http:///path", "https://www.www.a.b"]
    df = spark.createDataFrame([(s,) for s in sites], "w string")
    assert [r[0] for r in df.select(website_domain(F.col("w"))).collect()] == [
        "one.test", "sub.two.test", None, None, None, None, "www.a.b"]
    mails = spark.createDataFrame([("a@B.com",), ("no-at",), (None,), ("x@y@Z.org",)], "e string")
    assert [r[0] for r in mails.select(email_domain(F.col("e"))).collect()] == ["b.com", None, None, "z.org"]


def test_rewritten_emails(world):
    got = {(r[0], r[1]): r[3] for r in rows(orgs.rewritten_emails(orgs.staff(*world)))}
    assert got == {(1, "O1"): "ann@one.test", (1, "O2"): "ann@sub.two.test", (2, "O2"): "bo_at_nowhere",
                   (3, "O3"): None, (4, "O2"): "Di.Fox@sub.two.test"}


def test_headcounts_and_statuses(world):
    people, memberships, organisations = world
    headcount = orgs.organisation_headcount(orgs.staff(*world))
    statuses = orgs.headcount_status(orgs.organisations_with_headcount(organisations, headcount))
    got = {r.org_id: (r.counted, r.status) for r in statuses.collect()}
    assert got == {"O1": (1, "Less"), "O2": (3, "Less"), "O3": (1, "More"), "O4": (0, None)}
    counts = dict(rows(orgs.headcount_status_counts(statuses)))
    assert counts == {"Less": 2, "More": 1, None: 1}


def test_job_rankings(world):
    staff = orgs.staff(*world)
    assert rows(orgs.top_jobs_by_people(staff)) == [(1, "Clerk", 2), (2, "Smith", 1)]
    assert rows(orgs.top_jobs_by_organisations(staff)) == [(1, "Clerk", 2), (2, "Smith", 1)]
    assert rows(orgs.top_jobs_by_industries(staff)) == [(1, "Clerk", 1), (2, "Smith", 0)]
    assert rows(orgs.most_diverse_industry(staff)) == [("Tools", 1)]
    assert rows(orgs.combined_job_ranking(staff)) == [(1, "Clerk", 2, 2, 1, 3), (2, "Smith", 1, 1, 0, 6)]
    assert sorted(rows(orgs.approx_job_headcounts(staff))) == [("Clerk", 2), ("Smith", 1)]


def test_rank_lookup_shares_ties(spark):
    from tidewater.operators.ranking import rank_lookup
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 9)], "k string, m long")
    assert sorted(rows(rank_lookup(df, "m", "r"))) == [(3, 4), (5, 2), (9, 1)]


def test_rankings_from_job_places_match_staff(world):
    staff, places = orgs.staff(*world), orgs.job_places(*world)
    assert sorted(rows(places)) == [("Clerk", "O1", "Tools"), ("Clerk", "O2", "Tools"), ("Smith", "O3", None)]
    for ranking in (orgs.top_jobs_by_organisations, orgs.top_jobs_by_industries, orgs.most_diverse_industry):
        assert rows(ranking(places)) == rows(ranking(staff))
    assert rows(orgs.combined_job_ranking(staff, places=places)) == rows(orgs.combined_job_ranking(staff))


def test_email_domains_fold_case(spark):
    people = spark.createDataFrame([("a@EXAMPLE.org",), ("b@example.org",), ("c",), (None,)], "email string")
    assert rows(orgs.email_domains(people)) == [("example.org",)]


def test_rankings_do_not_depend_on_partitioning(world):
    staff = orgs.staff(*world)
    for parts in (1, 3, 7):
        spread = staff.repartition(parts)
        assert rows(orgs.top_jobs_by_people(spread)) == rows(orgs.top_jobs_by_people(staff))
        assert rows(orgs.combined_job_ranking(spread)) == rows(orgs.combined_job_ranking(staff))


def test_rankings_from_precomputed_measures_match(world):
    staff = orgs.staff(*world)
    measures = orgs.job_measures(staff)
    assert rows(orgs.top_jobs(measures, "people")) == rows(orgs.top_jobs_by_people(staff))
    assert rows(orgs.top_jobs(measures, "industries")) == rows(orgs.top_jobs_by_industries(staff))
    assert rows(orgs.rank_jobs(measures)) == rows(orgs.combined_job_ranking(staff))


def model_domain(website):
    if website is None:
        return None
    lowered = website.lower()
    for scheme in ("http://", "https://"):
        if lowered.startswith(scheme):
            host = website[len(scheme):].split("/", 1)[0].lower()
            if host == "":
                return None
            return host[4:] if host.startswith("www.") else host
    return None


def model_new_email(email, domain):
    if email is None:
        return None
    if "@" not in email or domain is None:
        return email
    return email.split("@", 1)[0] + "@" + domain


_SITE_PARTS = st.lists(st.sampled_from(["http://", "HTTPS://", "Http://", "htp//", "www.", "WWW.", "Ab",
                                        "x", ".test", "/", "/about", "-", ":8080", "é"]), max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), _SITE_PARTS.map("".join)), min_size=1, max_size=12),
       st.lists(st.one_of(st.none(), st.lists(st.sampled_from(["a", "B", "@", ".", "x@y"]), max_size=5)
                          .map("".join)), min_size=1, max_size=12))
def test_domains_and_emails_match_models(spark, sites, emails):
    from pyspark.sql import functions as F
    from tidewater.functions.web import swap_email_domain
    pairs = [(i, sites[i % len(sites)], emails[i % len(emails)]) for i in range(max(len(sites), len(emails)))]
    df = spark.createDataFrame(pairs, "i int, website string, email string")
    got = df.select("i", website_domain(F.col("website")).alias("d"),
                    swap_email_domain(F.col("email"), website_domain(F.col("website"))).alias("e")).orderBy("i")
    for (_, site, email), row in zip(pairs, got.collect()):
        assert row.d == model_domain(site)
        assert row.e == model_new_email(email, model_domain(site))
