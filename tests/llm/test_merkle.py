"""The Merkle manifest against a plain construction of the tree. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import merkle
from tidewater.llm.queries import dataset_manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """The top of a tree, and each leaf's siblings on the way up as (left, right)."""
    ways, owners, level = [[] for _ in digests], [[i] for i in range(len(digests))], list(digests)
    while len(level) > 1:
        parents, groups = [], []
        for at in range(0, len(level), 8):
            run = level[at:at + 8]
            for k in range(len(run)):
                for leaf in owners[at + k]:
                    ways[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            parents.append(digest(*run))
            groups.append(sum(owners[at:at + 8], []))
        level, owners = parents, groups
    return level[0], ways


def manifest(rows):
    """``{(lang, id): (leaf, subroot, root, siblings)}`` for rows (id, lang, digest)."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees[lang] = (own, *tree([r[2] for r in own]))
    root, above = tree([trees[lang][1] for lang in langs])
    return sorted((r[2], top, root, way + above[k]) for k, lang in enumerate(langs)
                  for own, top, ways in [trees[lang]] for r, way in zip(own, ways, strict=True))


@pytest.mark.parametrize(("digits", "sizes"), [(1, {"a": 70, None: 9, "é": 1, "b": 8, "": 64}), (2, {"a": 600, "b": 65}), (4, {"a": 100, "b": 3})])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, digits, sizes):
    monkeypatch.setattr(merkle, "DIGITS", digits)
    monkeypatch.setattr(merkle, "BLOCK", 8 ** digits)
    rows, i = [], 1_000
    for lang, size in sizes.items():
        for _ in range(size):
            i = i * 7_919 % 1_000_003
            rows.append((i, lang, record(i), "clash", {"k": 1}))
    df = spark.createDataFrame(rows, "id long, lang string, leaf string, root string, extra map<string, int>")
    found = merkle.proofs(df, "lang", "id").withColumn("again", merkle.folded("leaf", "steps")).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in found) == manifest(rows)
    assert all(r.again == r.root and r.extra == {"k": 1} for r in found)


def test_repeated_missing_and_no_rows(spark):
    rows = [(1, "a", record(1)), (1, "a", record(1)), (1, "a", record(2)), (None, "a", record(None)), (None, None, record(None))]
    df = spark.createDataFrame(rows, "id long, lang string, leaf string")
    found = merkle.proofs(df, "lang", "id").collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in found) == manifest(rows)
    assert merkle.proofs(df.limit(0), "lang", "id").collect() == []
    lone = merkle.proofs(df.where("lang is null"), "lang", "id").first()
    assert lone.leaf == lone.subroot == lone.root and lone.steps == []


def test_changed_documents_fail_their_proof(spark, tmp_path):
    texts = [None, "", "all small", "With Capitals", "É only", "x" * 200_000 + "A"] * 9
    rows = [(i, t, [None, "en", "de"][i % 3 if i % 5 else 1], None if i % 4 else "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in dataset_manifest(spark, str(tmp_path)).collect()}
    expected = manifest([(i, lang, record(i, source, lang, n, text)) for i, text, lang, source, n in rows])
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in found.values()) == sorted(
        (leaf, top, root, digest(*(a + b for a, b in way))) for leaf, top, root, way in expected)
    folded = spark.range(len(rows)).where(F.crc32(F.col("id").cast("string")) % 3 == 0).collect()
    changed = {r.id for r in folded if any("A" <= c <= "Z" for c in texts[r.id] or "")}
    assert changed and {i for i, r in found.items() if not r.verified} == changed
