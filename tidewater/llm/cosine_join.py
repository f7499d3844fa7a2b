"""Near-duplicate embeddings: every pair of vectors with a cosine at or above a threshold.

Vectors are turned to their principal axes, so the first few dimensions hold most of each vector.
Tiles of neighbouring vectors are compared with one another. The product over the leading
dimensions, plus the product of the norms of what is left, bounds the cosine: most pairs fall there,
and the others dimension group by dimension group. Pairs of tiles that lie too far apart are not
compared at all.

Neighbouring tiles form a block, and a task compares one block with another. So a vector is sent once
for each block that has something near it, not once for each tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.graphs import components, saved

TILE = 4_096
BLOCK_BYTES = 32 << 20  # vectors of a block; a task holds two blocks
CELLS_A_CORE = 3
MOST_LEAVES = 1_024
SAMPLE = 20_000
STEPS = (16, 32)  # leading dimensions after which pairs are given up
STRIPE = 512
SLACK = 1e-5  # more than single precision loses in a bound


class Axes:
    """Principal axes, and median cuts along them that put like vectors into the same leaf."""

    def __init__(self, sample: np.ndarray, leaves: int):
        values, vectors = np.linalg.eigh(sample.T @ sample) if len(sample) else (np.zeros(0), np.eye(sample.shape[1]))
        self.turn = vectors[:, ::-1] if len(sample) else vectors
        turned, leaf = sample @ self.turn, np.zeros(len(sample), int)
        self.cuts: list[tuple[int, np.ndarray]] = []
        while 2 ** len(self.cuts) < leaves and sample.shape[1]:
            axis = len(self.cuts) % min(8, sample.shape[1])
            level = np.array([np.median(turned[leaf == k, axis]) if (leaf == k).any() else 0.0 for k in range(2 ** len(self.cuts))])
            leaf = 2 * leaf + (turned[:, axis] > level[leaf])
            self.cuts.append((axis, level))

    def leaf_of(self, turned: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(turned), int)
        for axis, level in self.cuts:
            leaf = 2 * leaf + (turned[:, axis] > level[leaf])
        return leaf


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first keeps squares in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def with_bounds(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Unit vectors, and for each step the turned dimensions it adds with the norm of what is left."""
    turned, steps = vectors @ turn, [s for s in STEPS if s < vectors.shape[1]]
    return vectors, [np.column_stack([turned[:, low:high], np.sqrt((turned[:, high:] ** 2).sum(axis=1))]).astype(np.float32)
                     for low, high in zip([0, *steps], steps)]


def linked_pairs(first: tuple, second: tuple, threshold: float):
    """Yield (i, j) arrays of the pairs of rows with a cosine at or above ``threshold``; both sides come from ``with_bounds``."""
    (a, left), (b, right) = first, second
    for start in range(0, len(a), STRIPE):
        part = slice(start, start + STRIPE)
        if not left:
            i, j = np.nonzero(a[part] @ b.T >= threshold)
            yield i + start, j
            continue
        bound = left[0][part] @ right[0].T
        i, j = np.nonzero(bound >= threshold - SLACK)
        if len(i) > bound.size // 20:  # many alike: plain products are quicker than lists of pairs
            i, j = np.nonzero(a[part] @ b.T >= threshold)
            yield i + start, j
            continue
        so_far = bound[i, j] - left[0][part][i, -1] * right[0][j, -1]
        for more, others in zip(left[1:], right[1:], strict=True):
            products = more[part][i] * others[j]
            so_far = so_far + products[:, :-1].sum(axis=1)
            stays = so_far + products[:, -1] >= threshold - SLACK
            i, j, so_far = i[stays], j[stays], so_far[stays]
        exact = np.einsum("pd,pd->p", a[part][i], b[j]) >= threshold
        yield i[exact] + start, j[exact]


def joined(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``group`` (each row's group, named by its smallest row) once the rows ``i`` and ``j`` are connected pair by pair."""
    while (apart := group[i] != group[j]).any():
        i, j = i[apart], j[apart]
        one, other = group[i], group[j]
        np.minimum.at(group, np.maximum(one, other), np.minimum(one, other))
        while (group[group] != group).any():
            group = group[group]
    return group


def _matrix(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


class Grid:
    """How leaves are cut into tiles, tiles are put into blocks, and which leaves lie near one another.

    ``leaves`` has a row for each leaf: its number, its vectors' number, and the corners of the box that
    holds them. There are at most ``MOST_LEAVES``, however many vectors there are.
    """

    def __init__(self, leaves: np.ndarray, gap: float, vector_bytes: int, cores: int):
        known = leaves[:, 0].astype(int)
        self.tiles = np.zeros(known.max(initial=0) + 1, int)
        self.tiles[known] = -(-leaves[:, 1].astype(int) // TILE)
        self.first = np.cumsum(self.tiles) - self.tiles
        total = int(self.tiles.sum())
        side = max(total * TILE * vector_bytes // BLOCK_BYTES, int(np.sqrt(2 * CELLS_A_CORE * cores))) + 1
        self.block_tiles = -(-total // side)
        self.near = np.zeros((len(self.tiles),) * 2, bool)
        low, high = np.split(leaves[:, 2:], 2, axis=1)
        for i, leaf in enumerate(known):
            apart = np.maximum(np.maximum(low[i] - high, low - high[i]), 0)
            self.near[leaf, known] = (apart ** 2).sum(axis=1) <= gap

    def tile_of(self, leaf: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Vectors of a leaf are dealt over its tiles by a mix of their ids' bits."""
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        return self.first[leaf] + (mixed % self.tiles[leaf].astype(np.uint64)).astype(int)

    def blocks_near(self, leaf: int) -> np.ndarray:
        """The blocks that hold a tile of a leaf near ``leaf``."""
        others = np.flatnonzero(self.near[leaf])
        ends = (self.first[others] + self.tiles[others] - 1) // self.block_tiles
        return np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(self.first[others] // self.block_tiles, ends, strict=True)]))


def _tiles(texts: DataFrame, axes: Axes, gap: float) -> tuple[DataFrame, Grid]:
    """``(tile, leaf, block, others, ids, copies, vectors)``: vectors packed into tiles of about ``TILE``, with the blocks to meet."""
    near = min(8, len(axes.turn))

    def corners(batches):
        for batch in batches:
            turned = unit(_matrix(batch.column(0))) @ axes.turn
            place = np.column_stack([turned[:, :near], np.sqrt((turned[:, near:] ** 2).sum(axis=1))])
            leaf = axes.leaf_of(turned)
            found = np.unique(leaf)
            yield pa.RecordBatch.from_pydict({
                "leaf": pa.array(found, pa.int32()), "n": pa.array([int((leaf == k).sum()) for k in found], pa.int64()),
                "low": pa.array([place[leaf == k].min(axis=0) for k in found], pa.list_(pa.float64())),
                "high": pa.array([place[leaf == k].max(axis=0) for k in found], pa.list_(pa.float64()))})

    boxes = texts.select("vector").mapInArrow(corners, "leaf int, n bigint, low array<double>, high array<double>")
    ends = [f(F.col(name)[k]).alias(f"{name}{k}") for name, f in (("low", F.min), ("high", F.max)) for k in range(near + 1)]
    leaves = boxes.groupBy("leaf").agg(F.sum("n"), *ends).collect()
    grid = Grid(np.array(leaves, np.float64).reshape(len(leaves), 2 * near + 4), gap, 8 * len(axes.turn),
                texts.sparkSession.sparkContext.defaultParallelism)

    def deal(batches):
        for batch in batches:
            leaf = axes.leaf_of(unit(_matrix(batch.column(2))) @ axes.turn)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32()), pa.array(grid.tile_of(leaf, batch.column(0).to_numpy()), pa.int32())],
                                             names=["id", "copies", "vector", "leaf", "tile"])

    def pack(table: pa.Table) -> pa.Table:
        order, leaf, tile = np.argsort(table["id"].to_numpy()), table["leaf"][0].as_py(), table["tile"][0].as_py()
        return pa.table({"tile": table["tile"][:1], "leaf": table["leaf"][:1], "block": pa.array([tile // grid.block_tiles], pa.int32()),
                         "others": pa.array([grid.blocks_near(leaf)], pa.list_(pa.int32())),
                         **{name: pa.array([values[order].tobytes()], pa.binary()) for name, values in (
                             ("ids", table["id"].to_numpy()), ("copies", table["copies"].to_numpy()), ("vectors", _matrix(table["vector"])))}})

    dealt = texts.select("id", "copies", "vector").mapInArrow(deal, "id bigint, copies bigint, vector array<double>, leaf int, tile int")
    return dealt.groupBy("tile").applyInArrow(
        pack, "tile int, leaf int, block int, others array<int>, ids binary, copies binary, vectors binary"), grid


def _links(texts: DataFrame, dims: int, threshold: float) -> DataFrame:
    """``(id, n, root)``: for every linked vector, links by pair of blocks, and whom they connect it with."""
    count = texts.count()
    steps = 1_000_000
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(steps)) < int(steps * min(1.0, SAMPLE / max(count, 1)))).select("vector")
    found = _matrix(sample.toArrow()["vector"])
    axes = Axes(unit(found) if found.size else np.zeros((0, dims)), min(MOST_LEAVES, -(-count // TILE)))
    tiles, grid = _tiles(texts, axes, 2 - 2 * threshold + SLACK)

    def compare(table: pa.Table) -> pa.Table:
        leaf, block = table["leaf"].to_numpy(), table["block"].to_numpy()
        ids, copies = ([np.frombuffer(v.as_buffer(), np.int64) for v in table[c]] for c in ("ids", "copies"))
        sides = [with_bounds(unit(np.frombuffer(v.as_buffer(), np.float64).reshape(-1, dims)), axes.turn) for v in table["vectors"]]
        start = np.cumsum([0, *map(len, ids)])
        links, group = np.zeros(start[-1], np.int64), np.arange(start[-1])
        one_block = table["a"][0] == table["b"][0]
        for s, t in ((s, t) for s in range(len(sides)) for t in range(s, len(sides))):
            if not grid.near[leaf[s], leaf[t]] or (block[s] == block[t] and not one_block):
                continue
            for i, j in linked_pairs(sides[s], sides[t], threshold):
                if s == t:
                    i, j = i[i != j], j[i != j]
                else:
                    np.add.at(links, j + start[t], copies[s][i])
                np.add.at(links, i + start[s], copies[t][j])
                group = joined(group, i + start[s], j + start[t])
        every, hit = np.concatenate(ids), np.flatnonzero(links)
        # A group stands under one of its members; which one does not matter.
        return pa.table({"id": every[hit], "n": links[hit], "root": every[group[hit]]})

    cells = saved(tiles, "tiles").withColumn("other", F.explode("others")).select(
        F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "leaf", "block", "ids", "copies", "vectors")
    return cells.groupBy("a", "b").applyInArrow(compare, "id bigint, n bigint, root bigint")


def near_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row of ``df`` with an id.

    ``n_links`` counts the other vectors with a cosine (in double precision) of ``threshold`` or more,
    copies included, also one delivered again under the same id; ``component_id`` is the smallest id reachable over such links, and ``kept`` tells
    the row that has it. Vectors that are null, empty or zero, or hold null or non-finite components,
    have no links; nor have vectors of different length with each other. Ids are whole numbers. Other
    columns are left out.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = df.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.when(sound, vector).alias("vector"))
    keyed = rows.withColumn("key", F.md5(F.array_join(F.col("vector").cast("array<string>"), ",")))
    # Copies of a vector stand under the smallest id.
    classes = saved(keyed.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    found = None
    for (dims,) in classes.select(F.size("vector")).distinct().collect():
        links = _links(classes.where(F.size("vector") == dims), dims, threshold)
        found = links if found is None else found.unionByName(links)
    known = classes.select("key", "copies", F.col("id").alias("first"))
    if found is None:
        known = known.withColumns({"n": F.lit(0), "root": F.col("first")})
    else:
        found = saved(found, "cosines")
        counts = found.groupBy(F.col("id").alias("first")).agg(F.sum("n").alias("n"))
        roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first")
        known = known.join(counts, "first", "left").join(roots, "first", "left")
    component = F.coalesce("root", "first", "id")
    return keyed.select("id", "key").join(known, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))
