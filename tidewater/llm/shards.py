"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Documents with the same link are neighbours. All start in a shard by hash. In each round a group of
neighbours votes for the shard where most of them can stand together, and those elsewhere ask to
move there. Between two shards as many may move one way as the other, and more only into free room, so no
shard outgrows the rest. Documents without neighbours wait aside and fill what is free in the end.

A link that a large part of all rows share is no burden: its documents are counted in ``SLICES`` parts,
and parts are what votes and moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.ranks import ranked
from tidewater.operators.graphs import saved

SLICES = 1_024
ROUNDS = 8
STEPS = 1 << 20


def shares(wishes: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], float]:
    """The share of the rows asking to move from one shard to another that may do so.

    ``wishes`` counts them by (from, to). Moves both ways cancel out; what is left of them divides the
    free ``room`` of the shard it is bound for.
    """
    swaps = {(a, b): min(n, wishes.get((b, a), 0)) for (a, b), n in wishes.items()}
    bound = [sum(n - swaps[a, b] for (a, b), n in wishes.items() if b == shard) for shard in range(len(room))]
    return {(a, b): (swaps[a, b] + (n - swaps[a, b]) * min(1.0, max(room[b], 0) / max(bound[b], 1))) / n for (a, b), n in wishes.items() if n}


def _units(rows: DataFrame, shards: int, quota: int) -> DataFrame:
    """``(link, slice, n, group, total, shard)``: the parts of every link that two or more rows have."""
    parts = rows.groupBy("link", "slice").agg(F.count("*").alias("n"))
    totals = parts.groupBy("link").agg(F.sum("n").alias("total")).where("total > 1")
    # What fills more than half a shard cannot stay together, so it is cut into groups that can.
    cuts = F.ceil(F.col("total") * 2 / max(quota, 2))
    return parts.join(totals, "link").select(
        "link", "slice", "n", F.xxhash64("link", F.floor(F.col("slice") * cuts / SLICES)).alias("group"),
        F.ceil(F.col("total") / cuts).alias("total"), F.pmod(F.xxhash64("slice", "link"), F.lit(shards)).cast("int").alias("shard"))


def _chance(*columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(STEPS)) / STEPS


def _round(spark: SparkSession, units: DataFrame, targets: list[int], number: int) -> tuple[DataFrame, int]:
    """Units after one round of votes and moves, and how many rows moved, about."""
    loads = dict(units.groupBy("shard").agg(F.sum("n")).collect())
    room = [target - loads.get(shard, 0) for shard, target in enumerate(targets)]
    free = F.array(*(F.lit(max(r, 0)) for r in room))[F.col("shard")]
    votes = units.groupBy("group", "shard").agg(F.sum("n").alias("n"), F.first("total").alias("total"))
    homes = votes.groupBy("group").agg(F.max_by("shard", F.struct(
        F.least(F.col("n") + free, "total"), "n", F.xxhash64("group", "shard"))).alias("home"))
    asking = saved(units.join(homes, "group"), "wishes")
    wishes = {(r.shard, r.home): r.n for r in asking.where("shard <> home").groupBy("shard", "home").agg(F.sum("n").alias("n")).collect()}
    allowed = shares(wishes, room)
    table = spark.createDataFrame([(a, b, s) for (a, b), s in allowed.items()], "shard int, home int, share double")
    # Small groups move as one; a part of a large group may go first.
    own = F.when(F.col("total") * 100 > targets[0], F.col("slice")).otherwise(-1)
    moves = _chance("group", "shard", own, F.lit(number)) < F.coalesce("share", F.lit(0.0))
    after = asking.join(F.broadcast(table), ["shard", "home"], "left").select(
        "link", "slice", "n", "group", "total", F.when(moves, F.col("home")).otherwise(F.col("shard")).alias("shard"))
    return saved(after, "labels"), round(sum(n * allowed[way] for way, n in wishes.items()))


def balanced_shards(df: DataFrame, id_col: str, link_col: str, shards: int = 16, rounds: int = ROUNDS) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    Row counts of shards are at most one apart. Rows with the same ``link_col`` share a shard where that
    allows it. Rows with a null link have no neighbours. Repeated rows each have a slot. Columns that have a name of
    the results are replaced. Pass narrow rows: they are written out and moved.
    """
    if shards < 1:
        raise ValueError("there must be a shard at least")
    spark, kept = df.sparkSession, [c for c in df.columns if c not in ("shard", "slot")]
    rows = saved(df.select(F.struct(*kept).alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.coalesce(
        F.col(link_col).cast("string"), F.concat(F.lit("alone "), F.col(id_col).cast("string")))).alias("link"),
        F.pmod(F.xxhash64(id_col), F.lit(SLICES)).cast("int").alias("slice")), "rows")
    count = rows.count()
    targets = [count // shards + (shard < count % shards) for shard in range(shards)]
    units = saved(_units(rows, shards, targets[0]), "labels")
    for number in range(rounds):
        units, moved = _round(spark, units, targets, number)
        if moved * 1_000 <= count:
            break
    labelled = saved(rows.join(units.select("link", "slice", "shard"), ["link", "slice"], "left"), "labelled")
    placed = ranked(labelled.where("shard is not null"), "shard", ["link", "id"])
    fits = F.col("rank") < F.array(*map(F.lit, targets))[F.col("shard")]
    placed = saved(placed.withColumn("fits", fits), "placed")
    used = dict(placed.where("fits").groupBy("shard").count().collect())
    rest = labelled.where("shard is null").select("row", "id").unionByName(placed.where("not fits").select("row", "id"))
    rest = ranked(saved(rest.withColumn("all", F.lit(0)), "rest"), "all", ["id"])
    bounds = [0]
    for shard, target in enumerate(targets):
        bounds.append(bounds[-1] + target - used.get(shard, 0))
    ends, starts = (F.array(*map(F.lit, b)) for b in (bounds[1:], [low - used.get(s, 0) for s, low in enumerate(bounds[:-1])]))
    filled = rest.withColumn("shard", F.size(F.filter(ends, lambda end: end <= F.col("rank")))).select(
        "row", "shard", (F.col("rank") - starts[F.col("shard")]).alias("slot"))
    return placed.where("fits").select("row", "shard", F.col("rank").alias("slot")).unionByName(filled).select(
        "row.*", "shard", F.col("slot").cast("bigint").alias("slot"))
