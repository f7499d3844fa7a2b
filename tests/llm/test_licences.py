"""Licence statements inside longer lines and comments. All texts are made up."""

import random
import time

import pytest

from tidewater.llm.licences import TEMPLATES, bigrams, dice, licences, prepared, stretches


def test_statements_inside_longer_lines_and_comments(spark):
    words = next(t for name, t in TEMPLATES if name == "GPL-3.0" and len(t) > 100).split()
    header = "# Foo reads what web servers write, one line for each request, and counts visits by hour, country and page.\n" \
        "# It needs no setup: call main with a folder name, then wait until every file has been read twice and sorted.\n#\n" + "".join(f"# {' '.join(words[i:i + 9])}\n" for i in range(0, len(words), 9)) + "import os\n"
    texts = ["Foo is a small parser for logs. Released under the MIT License.", header, "the end of the work is free of charge", "All rights reserved."]
    rows = licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: [(s.licence, texts[r.doc_id][s.start:s.end]) for s in r.licences] for r in rows}
    assert got[0] == [("MIT", "Released under the MIT License")]
    assert [name for name, _ in got[1]] == ["GPL-3.0"] and got[1][0][1].startswith("This program")
    assert got[2] == [] and got[3] == [("proprietary", "All rights reserved.")]


@pytest.mark.parametrize(("statement", "licence"), [
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License", "CC-BY-3.0"),
    ("This work is licensed under a Creative Commons Attribution 2.5 International License", None),
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 1", None),
    ("This work is licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"),
    ("This work is licensed under the GNU Affero General Public License, version 3", "AGPL-3.0"),
    (next(t for n, t in TEMPLATES if n == "GPL-3.0" and len(t) > 100).replace("version 3", "version 2"), "GPL-2.0"),
    (next(t for n, t in TEMPLATES if n == "GPL-3.0" and len(t) > 100).replace("General", "Lesser General"), "LGPL-3.0"),
])
def test_licences_that_differ_in_one_word(spark, statement, licence):
    rows = licences(spark.createDataFrame([(1, statement), (2, f"Notes on tools. {statement}. More follows here.")], "doc_id long, text string")).collect()
    assert [[s.licence for s in r.licences] for r in rows] == [[licence] if licence else []] * 2


def test_blank_lines_and_repeated_statements_take_linear_time(spark):
    grant = next(t for n, t in TEMPLATES if n == "MIT" and len(t) > 100)
    texts = ["Released under the MIT License.\n" + " " * 1_000_000 + "\n" + "\n" * 100_000 + "end", " ".join(f"{grant} part {i} ends here" for i in range(200))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.monotonic()
    assert {r.doc_id: len(r.licences) for r in licences(df).collect()} == {0: 1, 1: 200}
    assert time.monotonic() - start < 30


def test_stretches_equal_a_search_over_all_stretches():
    rng, templates = random.Random(3), prepared([("A", "one two three four five"), ("B", "six seven eight")])
    for _ in range(300):
        words = [rng.choice("one two three four five six seven eight nine ten".split()) if rng.random() < 0.5 else w
                 for w in rng.choice(["one two three four five", "six seven eight", "nine ten"]).split() for _ in range(1)] * rng.choice([1, 2])
        scores = {t.name: max((dice(bigrams(" ".join(words[i:j])), t.bigrams) for i in range(len(words)) for j in range(i + 2, len(words) + 1)), default=0) for t in templates}
        found = {name for _, name, _, _ in stretches(" ".join(words), templates, 0.8)}
        assert found == {name for name, score in scores.items() if score >= 0.8}
