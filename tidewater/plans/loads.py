"""Loading exported files (CSV, JSON, text) into typed tables, and the end-to-end report.

Every load writes new tables into ``out`` (a folder that must not exist yet) and returns
DataFrames over the saved files, so later steps start from storage rather than re-parsing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import exports
from tidewater.operators import organisations as orgs
from tidewater.sources.csv import ACCEPTED, RAW_RECORD, load_typed_csv, scan_csv_header, scan_csv_schema, typed_records
from tidewater.sources.json import scan_json_multiline
from tidewater.sources.sinks import save_table


# Independent saves run as concurrent Spark jobs, so small jobs share the cluster's cores.
SAVE_THREADS = 4


def save_all(jobs: dict[str, Callable[[], DataFrame]], threads: int = SAVE_THREADS) -> dict[str, DataFrame]:
    """Run independent save jobs concurrently and return their saved tables by name."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}


def _row_counts(tables: dict[str, DataFrame], label: str) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
              for name, df in tables.items()]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def save_checked(records: DataFrame, path: str) -> DataFrame:
    """Save checked records as one table, good and bad ones in a partition each, and return the good ones."""
    good = save_table(records, path, [ACCEPTED]).where(ACCEPTED)
    return good.drop(ACCEPTED, RAW_RECORD)


def quarantined(spark: SparkSession, path: str) -> DataFrame:
    """The rejected records of a table that a load saved, with their text as ``raw_record``."""
    return spark.read.parquet(path).where(f"{ACCEPTED} = false").drop(ACCEPTED)


def load_people_csv(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Typed people table from the people CSV export; bad records are kept apart in ``out/people``.

    A record is quarantined when Index or Date of birth does not parse or Index or User Id
    is missing.
    """
    return save_checked(load_typed_csv(spark, path, schemas.PEOPLE_CSV, ["person_id", "user_id"]), f"{out}/people")


def load_organisations_csv(spark: SparkSession, organisations_path: str, memberships_path: str,
                           out: str) -> DataFrame:
    """Typed organisations and memberships tables from their CSV exports.

    Organisation records whose Index, Founded or Number of employees does not parse are kept
    apart in ``out/organisations``; every membership record is kept. Returns the organisations table.
    """
    memberships = scan_csv_schema(spark, memberships_path, schemas.MEMBERSHIPS_CSV)
    save_table(memberships.withColumn("org_id", F.nullif(F.col("org_id"), F.lit(""))), f"{out}/memberships")
    return save_checked(load_typed_csv(spark, organisations_path, schemas.ORGANISATIONS_CSV, ["org_index"]),
                        f"{out}/organisations")


def load_workforce_csv(spark: SparkSession, paths: dict[str, str], out: str) -> DataFrame:
    """Typed workforce tables from CSV files read by their headers.

    ``paths`` maps table names (employees, departments, salaries, project_assignments,
    employee_ages) to CSV locations. Each table is saved to ``out/<name>``; the result has
    one row per table: ``(table_name, rows)``, the data records read. Records with a value that
    does not parse are read and saved too, but apart (see ``quarantined``).
    """
    def load(name: str, path: str) -> DataFrame:
        raw = scan_csv_header(spark, path).withColumnsRenamed(schemas.WORKFORCE_RENAMES.get(name, {}))
        return save_table(typed_records(raw, schemas.WORKFORCE_TYPES[name]), f"{out}/{name}", [ACCEPTED])

    saved = save_all({name: (lambda n=name, p=path: load(n, p)) for name, path in paths.items()})
    return _row_counts(saved, "table_name")


def load_school_classes(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Class table from JSON-array files, read with the declared class schema."""
    return save_table(scan_json_multiline(spark, path, schemas.SCHOOL_CLASS), out)


def people_organisations_report(spark: SparkSession, people_path: str, organisations_path: str,
                                memberships_path: str, out: str) -> DataFrame:
    """The whole people-and-organisations analysis, end to end, every result saved under ``out``.

    Loads the three CSV exports, saves ``staff`` once and answers every later question from
    the saved table: repaired emails, headcounts and their statuses, the job rankings (from
    per-job measures aggregated once) and the most diverse industry. Returns
    ``(result, rows)`` for every saved result.
    """
    loaded = save_all({
        "people": lambda: load_people_csv(spark, people_path, f"{out}/people_load"),
        "organisations": lambda: load_organisations_csv(spark, organisations_path, memberships_path,
                                                        f"{out}/org_load"),
    })
    people, organisations = loaded["people"], loaded["organisations"]
    memberships = spark.read.parquet(f"{out}/org_load/memberships")
    staff = save_table(orgs.staff(people, memberships, organisations), f"{out}/staff")
    # The three per-job measures are aggregated from staff once; every job ranking reads
    # that small table instead of aggregating staff again.
    measures = save_table(orgs.job_measures(staff), f"{out}/job_measures")
    # Likewise the headcount is taken once; the statuses and their counts build on saved tables.
    headcount = save_table(orgs.organisation_headcount(staff), f"{out}/organisation_headcount")
    statuses = save_table(orgs.headcount_status(orgs.organisations_with_headcount(organisations, headcount)), f"{out}/headcount_status")
    results = {
        "email_domains": orgs.email_domains(people),
        "rewritten_emails": orgs.rewritten_emails(staff),
        "email_list": orgs.email_list(staff),
        "headcount_status_counts": orgs.headcount_status_counts(statuses),
        "top_jobs_by_people": orgs.top_jobs(measures, "people"),
        "top_jobs_by_organisations": orgs.top_jobs(measures, "organisations"),
        "top_jobs_by_industries": orgs.top_jobs(measures, "industries"),
        "most_diverse_industry": orgs.most_diverse_industry(staff),
        "combined_job_ranking": orgs.rank_jobs(measures),
    }
    saved = save_all({name: (lambda n=name, df=df: save_table(df, f"{out}/{n}")) for name, df in results.items()})
    return _row_counts({"staff": staff, "job_measures": measures, "organisation_headcount": headcount, "headcount_status": statuses, **saved}, "result")


def quarantine_report(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Every faulty record of the people and organisations exports with each of its faults.

    ``records`` has ``record_id``, ``export_name`` and the CSV text ``record``; blank records are
    ignored. Each export is parsed once and saved under ``out`` as a typed table, faulty records in
    a partition of their own. Returns ``(record_id, export_name, record, reason)``.
    """
    faulty = []
    for name, export in exports.EXPORTS.items():
        checked = exports.checked_records(records.where(F.col("export_name") == name), export)
        faulty.append(save_table(checked, f"{out}/{name}", [ACCEPTED]).where(f"NOT {ACCEPTED}")
                      .select("record_id", F.lit(name).alias("export_name"), F.col(RAW_RECORD).alias("record"),
                              F.explode("reasons").alias("reason")))
    return faulty[0].unionByName(faulty[1])
