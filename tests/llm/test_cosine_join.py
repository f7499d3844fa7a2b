"""Cosine links against brute force, on random vectors with copies and near copies."""

import numpy as np
import pytest

from tidewater.llm import cosine_join
from tidewater.llm.cosine_join import near_vectors

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def brute(vectors, threshold=0.95):
    ids = sorted(vectors)
    unit = {i: np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)) for i, v in vectors.items()}
    near = {i: [j for j in ids if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= threshold] for i in ids}
    root, changed = {i: i for i in ids}, True
    while changed:
        low = {i: min([root[i], *(root[j] for j in near[i])]) for i in ids}
        changed, root = low != root, low
    return {i: (len(near[i]), root[i], root[i] == i) for i in ids}


@pytest.mark.parametrize(("tile", "block_bytes"), [(4_096, 32 << 20), (16, 32 << 20), (16, 1 << 14), (4, 1 << 12)])
def test_links_equal_brute_force(spark, monkeypatch, tile, block_bytes):
    monkeypatch.setattr(cosine_join, "TILE", tile)
    monkeypatch.setattr(cosine_join, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(cosine_join, "CELLS_A_CORE", 1)
    rng = np.random.default_rng(tile)
    vectors, centres = {}, rng.normal(size=(12, 48))
    for i in range(160):
        noise = rng.choice([0, 0.1, 0.2, 0.3]) if i < 110 else 3
        vectors[1_000 - i] = (centres[i % 12] + noise * rng.normal(size=48)).astype(np.float32).tolist()
    vectors |= {2_000 + i: v for i, v in enumerate([[1.0, 0.0], [2.0, 0.0], [0.0, 1.0], [1e-30, 0.0], [3e38, 1e37], [1.0, 0.3]])}
    df = spark.createDataFrame([(i, v, "clash") for i, v in vectors.items()], SCHEMA)
    assert {r[0]: tuple(r)[1:] for r in near_vectors(df).collect()} == brute(vectors)


def test_unsound_vectors_link_with_nothing(spark):
    odd = [None, [], [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0]]
    df = spark.createDataFrame([(i, v, "") for i, v in enumerate(odd)] * 2 + [(None, [1.0, 2.0], "")], SCHEMA)
    assert sorted(map(tuple, near_vectors(df).collect())) == sorted([(i, 0, i, True) for i in range(6)] * 2)
    assert near_vectors(df.limit(0)).collect() == []


def test_a_vector_meets_each_block_once_and_hot_leaves_are_cut():
    # One leaf holds most vectors; a second lies near it, a third far away.
    leaves = np.array([[0, 40 * cosine_join.TILE, 0, 0.1], [1, 10, 0.1, 0.2], [2, 10, 5, 5.1]])
    grid = cosine_join.Grid(leaves, 0.01, 512, 8)
    assert grid.tiles.tolist() == [40, 1, 1] and grid.block_tiles == 6
    assert grid.blocks_near(0).tolist() == list(range(7)) and grid.blocks_near(2).tolist() == [6]
    spread = np.bincount(grid.tile_of(np.zeros(40_000, int), np.arange(40_000)), minlength=40)
    assert spread.min() > 800 and spread.max() < 1_200


def test_pairs_join_groups():
    rng = np.random.default_rng(5)
    chain = rng.permutation(200)
    group = cosine_join.joined(np.arange(400), chain[:-1], chain[1:])
    assert (group[:200] == 0).all() and group[200:].tolist() == list(range(200, 400))
    assert cosine_join.joined(group, np.array([399]), np.array([7]))[399] == 0


def test_a_vector_delivered_twice_links_with_itself(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], ""), (1, [1.0, 0.0], ""), (2, [0.0, 1.0], "")], SCHEMA)
    assert sorted(map(tuple, near_vectors(df).collect())) == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True)]
