"""Distances between organisations against a search in plain Python."""

import random

import pytest

from tests.conftest import rows
from tidewater.operators.acquaintance import organisation_distances


def brute(links, orgs, start):
    found, steps = {start: (0, None)} if start in orgs else {}, 0
    while True:
        latest = {o for o, (s, _) in found.items() if s == steps}
        near = {}
        for person, org in links:
            if org in latest:
                for other in (o for p, o in links if p == person and o in orgs and o not in found):
                    near[other] = min(near.get(other, org), org)
        if not near:
            return sorted((o, *found.get(o, (None, None))) for o in orgs)
        steps += 1
        found |= {o: (steps, previous) for o, previous in near.items()}


@pytest.mark.parametrize("start", ["o00", "o07", "unknown"])
def test_distances_equal_a_plain_search(spark, start):
    rng = random.Random(3)
    orgs = {f"o{i:02}" for i in range(30)}
    # Each person knows organisations with neighbouring numbers, so chains are long; the last ones stay apart.
    links = sorted({(p, f"o{min(at + rng.randrange(3), 24):02}") for p in range(40) for at in [rng.randrange(23)] for _ in range(3)})
    links += [(99, "o28"), (99, "o29"), (5, "not listed"), (99, "not listed")]
    df = spark.createDataFrame([*links, (None, "o00"), (None, "o29"), (1, None)], "person_id long, org_id string").where("person_id IS NOT NULL")
    organisations = spark.createDataFrame([(o, "clash") for o in [*sorted(orgs), "o03", None]], "org_id string, steps string")
    assert sorted(rows(organisation_distances(df, organisations, start))) == brute(links, orgs, start)


def test_the_largest_organisation_is_the_start(spark):
    links = spark.createDataFrame([(1, "b"), (2, "b"), (1, "a"), (3, "a"), (3, "c")], "person_id long, org_id string")
    organisations = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "org_id string")
    assert sorted(rows(organisation_distances(links, organisations))) == [("a", 0, None), ("b", 1, "a"), ("c", 1, "a"), ("d", None, None)]
    assert rows(organisation_distances(links.limit(0), organisations.limit(0))) == []
