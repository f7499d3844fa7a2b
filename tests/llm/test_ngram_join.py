"""Near-duplicates and components against brute force. All texts are made up for the tests."""

import random
import re

import pytest

from tidewater.llm import ngram_join
from tidewater.llm.ngram_join import near_duplicates
from tidewater.operators.graphs import components

SCHEMA = "doc_id long, text string, component_id string"


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            return root
    return root


def brute(rows, n=5):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = smallest_reachable(ids, links)
    return sorted((i, len(sets[i]), root[i]) for i in ids)


def corpus(rng, families=12, size=9):
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    texts = [None, "", "  \n", "One two", "one TWO", "one two three", "a b c d e", "é " * 9, "x" * 30_000]
    for _ in range(families):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 40, 120]))]
        base += passage * rng.randrange(2)
        for _ in range(rng.randrange(1, size)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy) + " tail" * rng.randrange(3))
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("chunk", [400, 3])
def test_components_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(ngram_join, "CHUNK", chunk)
    monkeypatch.setattr(ngram_join, "CELL", 4 * chunk)
    monkeypatch.setattr(ngram_join, "FREQUENT", 64 if chunk == 400 else 2)
    rows = corpus(random.Random(chunk), 12, 20)
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, near_duplicates(df).collect())) == brute(rows)


@pytest.mark.parametrize(("cell", "cell_bytes"), [(1_600, 16 << 20), (7, 16 << 20), (1_600, 9_000)])
def test_texts_put_together_from_shared_passages(spark, monkeypatch, cell, cell_bytes):
    """They make one large cluster in which hardly any two texts are near-duplicates."""
    for name, value in (("CHUNK", 10), ("CELL", cell), ("CELL_BYTES", cell_bytes)):
        monkeypatch.setattr(ngram_join, name, value)
    rng = random.Random(5)
    passages = [" ".join(f"p{p}w{w}" for w in range(20)) for p in range(12)]
    rows = [(i, " ".join(rng.sample(passages, 6))) for i in range(90)]
    rows += [(i + 200, rows[i][1] + " and a new end") for i in range(0, 90, 9)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    found = sorted(map(tuple, near_duplicates(df).collect()))
    assert found == brute(rows)
    assert len({r[2] for r in found}) > 60


def test_repeated_and_missing_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (7, None)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    assert sorted(map(tuple, near_duplicates(df).collect())) == [(1, 2, 1), (1, 2, 1), (5, 2, 1), (7, 0, 7)]
    assert near_duplicates(df.limit(0)).collect() == []


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(9)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(3, 3)]
    links += [(rng.randrange(1_000, 1_200), rng.randrange(1_000, 1_200)) for _ in range(90)]
    rng.shuffle(links)
    nodes = {n for a, b in links if a != b for n in (a, b)}
    expected = smallest_reachable(nodes, [x for x in links if x[0] != x[1]])
    assert dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect())) == expected
