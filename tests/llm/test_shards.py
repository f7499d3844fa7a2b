"""Balanced shards: exact sizes, and groups that stay together. All rows are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from tidewater.llm.queries import document_shards
from tidewater.llm.shards import balanced_shards, shares

SCHEMA = "id long, link string, shard string"


def check(found, shards):
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[s]) for s in range(shards)]
    assert sum(counts) == len(found) and max(counts) - min(counts) <= 1


def test_shares_never_outgrow_the_room():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randrange(2, 6)
        wishes = {(a, b): rng.randrange(1, 90) for a in range(n) for b in range(n) if a != b and rng.random() < 0.7}
        room = [rng.randrange(-9, 60) for _ in range(n)]
        moves = {way: wishes[way] * share for way, share in shares(wishes, room).items()}
        assert all(0 <= moves[way] <= wishes[way] + 1e-9 for way in wishes)
        for s in range(n):
            came, went = (sum(m for way, m in moves.items() if way[side] == s) for side in (1, 0))
            assert came - went <= max(room[s], 0) + 1e-6


@pytest.mark.parametrize("alone", [0, 600])
def test_groups_stay_together_in_even_shards(spark, alone):
    rng = random.Random(alone)
    rows = [(i, None, "clash") for i in range(alone)]
    for group in range(300):
        rows += [(len(rows) + k, f"g{group}", "clash") for k in range(rng.choice([2, 2, 3, 5, 9]))]
    rows += [(len(rows) + k, "third of all", "clash") for k in range(len(rows) // 2)]
    found = balanced_shards(spark.createDataFrame(rows, SCHEMA), "id", "link", 8).collect()
    assert sorted((r.id, r.link) for r in found) == sorted((r[0], r[1]) for r in rows)
    check(found, 8)
    where = defaultdict(Counter)
    for r in found:
        where[r.link][r.shard] += 1
    whole = sum(len(where[f"g{g}"]) == 1 for g in range(300))
    assert whole > (270 if alone else 200)
    large = where["third of all"]
    assert sum(n * n for n in large.values()) > 1.3 * sum(large.values()) ** 2 / 8  # denser than spread evenly


def test_odd_rows(spark):
    rows = [(1, "a", ""), (1, "a", ""), (None, "a", ""), (None, None, ""), (2, None, ""), (2, None, ""), (3, "", ""), (4, "", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    for shards in (1, 3, 16):
        found = balanced_shards(df, "id", "link", shards).collect()
        assert sorted(((r.id, r.link) for r in found), key=str) == sorted((r[:2] for r in rows), key=str)
        check(found, shards)
    assert balanced_shards(df.limit(0), "id", "link").collect() == []
    with pytest.raises(ValueError):
        balanced_shards(df, "id", "link", 0)


def test_documents_with_equal_texts_share_a_shard(spark, data_root):
    found = document_shards(spark, f"{data_root}/sf0.01").collect()
    check(found, 16)
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()}
    assert {r.doc_id: r.size for r in found} == {i: len((t or "").encode()) + 1 for i, t in documents.items()}
    groups = defaultdict(list)
    for r in found:
        if documents[r.doc_id] is not None:
            groups[documents[r.doc_id]].append(r.shard)
    copies = [g for g in groups.values() if 1 < len(g) < 20]
    assert sum(len(set(g)) == 1 for g in copies) >= 0.9 * len(copies) > 5
