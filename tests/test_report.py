"""The end-to-end people-and-organisations report on small made-up CSV exports."""

from tests.conftest import rows
from tidewater.operators import organisations as orgs
from tidewater.plans import loads


def _write(path, text):
    path.write_text(text)
    return str(path)


def test_report_saves_results_equal_to_direct_answers(spark, tmp_path):
    # Made-up exports: a repeated link, a person in two organisations, a link to an unknown
    # organisation, a quoted name with a comma and a trailing space in a job title.
    people = _write(tmp_path / "people.csv",
                    "Index,User Id,First Name,Last Name,Sex,Email,Phone,Date of birth,Job Title\n"
                    "1,a1,Ann,Lee,Female,ann@old.com,,1990-02-28,Clerk\n"
                    "2,b2,Bo,Ray,Male,bo@old.com,,1985-07-01,Clerk \n"
                    "3,c3,Cy,Doe,,cy-no-at,,,Smith\n"
                    "4,d4,Di,Fox,Female,di@old.org,,1970-05-05,Smith\n")
    organisations = _write(tmp_path / "orgs.csv",
                           "Index,Organization Id,Name,Website,Country,Description,Founded,Industry,"
                           "Number of employees\n"
                           '1,O1,"One, Ltd",https://www.one.test/,X,,1990,Tools,2\n'
                           "2,O2,Two,http://two.test/a,Y,,2001,Food,1\n"
                           "3,O3,Three,,Z,,,Tools,5\n")
    memberships = _write(tmp_path / "links.csv",
                         "person_id,org_id\n1,O1\n1,O1\n1,O2\n2,O1\n3,O2\n4,O9\n")
    out = tmp_path / "report"
    report = dict(rows(loads.people_organisations_report(spark, people, organisations, memberships, str(out))))
    assert report["staff"] == 4 and report["combined_job_ranking"] == 3

    staff = spark.read.parquet(str(out / "staff"))
    saved = {name: sorted(rows(spark.read.parquet(str(out / name)))) for name in report if name != "staff"}
    assert saved["top_jobs_by_people"] == sorted(rows(orgs.top_jobs_by_people(staff)))
    assert saved["top_jobs_by_organisations"] == sorted(rows(orgs.top_jobs_by_organisations(staff)))
    assert saved["top_jobs_by_industries"] == sorted(rows(orgs.top_jobs_by_industries(staff)))
    assert saved["combined_job_ranking"] == sorted(rows(orgs.combined_job_ranking(staff)))
    # Tools has "Clerk" and "Clerk " and Food has "Clerk" and "Smith": the tie goes to Food.
    assert saved["most_diverse_industry"] == [("Food", 2)]
    assert dict(saved["headcount_status_counts"]) == {"Equal": 1, "More": 1, "Less": 1}
    emails = {r[0:2]: r[3] for r in saved["rewritten_emails"]}
    assert emails == {(1, "O1"): "ann@one.test", (1, "O2"): "ann@two.test", (2, "O1"): "bo@one.test",
                      (3, "O2"): "cy-no-at"}
    assert saved["email_list"] == sorted((new,) for new in emails.values())
