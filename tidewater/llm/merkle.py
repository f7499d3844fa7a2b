"""Merkle manifest of a dataset: one root digest, and for each record the proof that ties it to the root.

The records of a tree are ranked. The rank's octal digits are grouped away one after another, last
digit first: each grouping turns up to eight nodes into their parent, which keeps them as nested
structs. All of this happens inside blocks of ``BLOCK`` neighbouring records, so a row stays small and
one shuffle serves all digits. The blocks' digests are the records of the tree above, until one block
is left. Opening the nested structs again gives every record with its siblings, without a join of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.ranks import ranked
from tidewater.operators.graphs import saved

FAN = 8
DIGITS = 4
BLOCK = FAN ** DIGITS
STEPS = "array<struct<left: string, right: string>>"


def record_digest(*values: Column) -> Column:
    """Digest of a record: every value with its length in bytes in front, ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: str | Column, steps: str | Column) -> Column:
    """The root that follows from a record's digest and its siblings on the way up."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(steps, digest, lambda up, step: F.sha2(F.concat(step["left"], up, step["right"]), 256))


def siblings_digest(steps: str | Column) -> Column:
    """Digest of all siblings' digests, level by level from the record up, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _grown(nodes: DataFrame) -> DataFrame:
    """Nodes ``(tree, rank, size, digest, record)`` as blocks ``(tree, block, size, digest, nodes)``.

    A level exists only where the tree still has more than one node; a lone node goes up as it is.
    """
    rows = nodes.select("tree", F.expr(f"rank div {BLOCK}").alias("block"), "size", "digest", F.col("record").alias("below"),
                        *(F.expr(f"int(rank div {FAN ** k} % {FAN})").alias(f"digit{k}") for k in range(DIGITS)))
    for k in range(DIGITS):
        higher = [f"digit{j}" for j in range(k + 1, DIGITS)]
        run = rows.groupBy("tree", "block", "size", *higher).agg(
            F.array_sort(F.collect_list(F.struct(F.col(f"digit{k}").alias("digit"), "digest", "below")), lambda a, b: a["digit"] - b["digit"]).alias("below"))
        digests = F.col("below.digest")
        rows = run.withColumn("digest", F.when(F.col("size") > FAN ** k, F.sha2(F.array_join(digests, ""), 256)).otherwise(digests[0]))
    return rows.withColumnRenamed("below", "nodes")


def _opened(blocks: DataFrame) -> DataFrame:
    """Blocks with ``top`` and the ``steps`` above them as ``(tree, rank, record, digest, top, steps)``."""
    rows = blocks.select("tree", "size", "top", "steps", F.col("block").alias("rank"), F.col("nodes").alias("below"), "digest")
    for k in reversed(range(DIGITS)):
        def node(n: Column, i: Column) -> Column:
            digests = F.col("below.digest")
            return F.struct(n["digit"].alias("digit"), n["digest"].alias("digest"), n["below"].alias("below"),
                            F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"),
                            F.array_join(F.slice(digests, i + 2, F.lit(FAN)), "").alias("right"))
        each = rows.select("tree", "size", "top", "steps", "rank", F.explode(F.transform("below", node)).alias("node"))
        step = F.when(F.col("size") > FAN ** k, F.array(F.struct("node.left", "node.right"))).otherwise(F.array().cast(STEPS))
        rows = each.select("tree", "size", "top", F.concat(step, "steps").alias("steps"), (F.col("rank") * FAN + F.col("node.digit")).alias("rank"),
                           F.col("node.below").alias("below"), F.col("node.digest").alias("digest"))
    return rows.select("tree", "rank", F.col("below").alias("record"), "digest", "top", "steps")


def _rooted(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes with their tree's ``top`` digest and the ``steps`` from the block to it."""
    blocks = saved(_grown(nodes), "blocks")
    if (blocks.agg(F.max("size")).first()[0] or 0) <= BLOCK:
        return blocks.select("*", F.col("digest").alias("top"), F.array().cast(STEPS).alias("steps"))
    above = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest", F.lit(0).alias("record"))
    ways = _opened(_rooted(above)).select(F.col("tree").alias("of_tree"), F.col("rank").alias("of_block"), "top", "steps")
    return blocks.join(ways, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("block") == F.col("of_block"))).drop("of_tree", "of_block")


def proofs(leaves: DataFrame, tree_col: str, order_col: str, digest_col: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``steps``, the siblings on the way from the leaf to the root.

    Rows with the same ``tree_col`` make a tree, ordered by ``order_col``; each level turns runs of eight
    digests into the digest of their texts in a row. The trees' digests, ordered by ``tree_col``, make the
    last tree in the same way. ``folded`` recomputes the root from a digest and ``steps``.

    Null is a tree of its own and comes first, as null ids do. Repeated rows each have a place; rows
    with the same id are ordered by their digests. An empty table gives an empty one. Columns that have a
    name of the results are replaced. Pass narrow rows: they are written out and moved once.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "steps")]
    rows = saved(leaves.select(F.col(tree_col).alias("tree"), F.col(order_col).alias("order"), F.col(digest_col).alias("digest"),
                               F.struct(*kept).alias("record")), "leaves")
    blocks = _rooted(ranked(rows, "tree", ["order", "digest"]))
    tops = saved(blocks.where("block = 0").select(F.lit(0).alias("all"), "tree", F.col("top").alias("digest")), "trees")
    over = _opened(_rooted(ranked(tops, "all", ["tree"]).select(
        F.col("all").alias("tree"), "rank", "size", "digest", F.struct("tree").alias("record"))))
    over = saved(over.select(F.col("record.tree").alias("of_tree"), F.col("top").alias("root"), F.col("steps").alias("last_steps")), "roots")
    whole = blocks.join(over, F.col("tree").eqNullSafe(F.col("of_tree"))).withColumns({
        "steps": F.concat("steps", "last_steps"), "top": F.struct(F.col("top").alias("subroot"), "root")})
    return _opened(whole).select("record.*", "top.subroot", "top.root", "steps")
