"""Ranked search against scoring every text for every question. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import ranked_search
from tidewater.llm.ranked_search import Best, best_texts, rescore

SCHEMA = "doc_id long, text string, score string"
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(rows, items, top=20):
    counts = [(i, Counter(terms(t))) for i, t in rows]
    n = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize(("width", "block"), [(1_024, 5_000), (3, 4)])
def test_lists_equal_brute_force(spark, monkeypatch, width, block):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(ranked_search.Questions.__init__, "__defaults__", (width,))
    rng = random.Random(width)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "x7", "漢字", "The"]

    def text(n):
        return "".join(rng.choice(vocabulary[:rng.choice([5, 64])]) + rng.choice([" ", ", ", "\n", "_", "-"]) for _ in range(n))

    rows = [(i, text(rng.choice([0, 1, 5, 30, 200]))) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(40)] + [(500, None), (501, "w1 " * 40_000), (7, rows[7][1]), (None, "w1 w2 w3")]
    items = [(i, text(rng.choice([1, 8, 20]))) for i in range(9)] + [(20, None), (21, ""), (22, "nowhere to be found"), (23, "w1 w1 w2")]
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(3)
    asked = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string")
    assert sorted(map(tuple, best_texts(df, asked).collect())) == brute(rows, items)


def test_no_rows(spark):
    df = spark.createDataFrame([(1, "a b", "")], SCHEMA)
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_texts(df.limit(0), asked).collect() == [] == best_texts(df, asked.limit(0)).collect()


def test_low_bounds_are_not_scored():
    bound = np.array([9, *[5] * 500, 1_000, 900])
    best = Best(2)
    assert rescore(bound, np.arange(len(bound)), best, lambda some: bound[some] - 1) <= ranked_search.AT_ONCE
    assert best.ids.tolist() == [501, 502] and best.least() == 899
