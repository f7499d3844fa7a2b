"""How far organisations are from one another, over the people they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.graphs import saved
from tidewater.operators.ranking import top_k


def organisation_distances(links: DataFrame, organisations: DataFrame, start: str | None = None) -> DataFrame:
    """``(org_id, steps, previous_org_id)`` for every organisation, seen from ``start``.

    Two organisations that share a person are one step apart. ``previous_org_id`` is the organisation one step
    nearer to the start that shares a person with this one, the smallest id of several, so a chain can be
    followed back. Both are null where no chain leads; ``steps`` is 0 for the start itself. Without
    ``start`` it is the organisation with the most people, the smallest id of equals; an unknown start reaches nothing.

    ``links`` are distinct ``(person_id, org_id)`` rows; null ids link nothing. Each step goes from the organisations found last to their people,
    and on to organisations not found before. A person is passed on once, however many of the organisations they belong to.
    """
    known = organisations.where("org_id IS NOT NULL").select("org_id").distinct()
    links = saved(links.select("person_id", "org_id").join(known, "org_id", "left_semi"), "links")
    if start is None:
        first = top_k(links.groupBy("org_id").agg(F.count(F.lit(1)).alias("people")), "people", "org_id", 1).select("org_id")
    else:
        first = known.where(F.col("org_id") == start)
    latest = found = saved(first.select("org_id", F.lit(0).alias("steps"), F.lit(None).cast("string").alias("previous_org_id")), "distances")
    steps = 0
    while not latest.isEmpty():
        steps += 1
        people = links.join(latest.select("org_id"), "org_id").groupBy("person_id").agg(F.min("org_id").alias("previous_org_id"))
        reached = links.join(people, "person_id").groupBy("org_id").agg(F.min("previous_org_id").alias("previous_org_id"))
        latest = saved(reached.join(found, "org_id", "left_anti").select("org_id", F.lit(steps).alias("steps"), "previous_org_id"), "distances")
        found = found.unionByName(latest)
    return known.join(found, "org_id", "left")
