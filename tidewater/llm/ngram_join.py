"""Near-duplicate documents: an exact Jaccard join of word n-gram sets.

1. N-grams are hashed, and counted over all documents. They travel packed: one binary value for each
   block of documents and range of hashes. Of one that many documents of a block have, only the count
   travels, so no task meets all occurrences of a very common n-gram.
2. In the global order, rare n-grams come first. Similar documents share an n-gram among the first
   fifth or so of either set, so a document with that many n-grams of its own has no partner.
3. Documents that are left and share such an n-gram form a cluster. Each cluster is joined with a
   prefix tree. A large one is cut into chunks, each joined together with the cluster's first
   document. The documents not tied to that one are then compared with the whole cluster, in a grid of
   larger cells: a document travels once for each cell on the other side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import pieces
from tidewater.llm.prefix_tree import connect
from tidewater.llm.words import hashed_words, windows
from tidewater.operators.graphs import components, saved

BLOCK_DOCS = 4_096  # 12 bits number the documents of a block, 52 bits are left for a hash
CHUNK = 400
CELL, CELL_BYTES = 1_600, 16 << 20  # documents, and bytes of their n-grams, on either side where loose documents meet the others
SALTS = 64
FREQUENT = 64  # documents of a block; an n-gram that more have is counted there, and only its count travels


def _packed(df: DataFrame, n: int, ranges: int) -> DataFrame:
    """``(part, block, keys, counts, ids, sizes, held)``: n-grams by range of hashes, and one row on the block's documents.

    ``counts`` has n-grams that are frequent in the block, each with its number of documents less one where
    ``keys`` have the document; ``held`` are their occurrences, which stay with the block.
    """
    def run(batches):
        done = 0
        for batch in batches:
            for piece in (s for p in pieces(batch) for s in (p.slice(i, BLOCK_DOCS) for i in range(0, p.num_rows, BLOCK_DOCS))):
                hashes, doc = windows(hashed_words(piece.column(1)), n)
                doc = doc.astype(np.uint64)
                own = np.sort(doc << np.uint64(52) | hashes >> np.uint64(12))
                own = own[np.append(True, own[1:] != own[:-1])] if len(own) else own
                sizes = np.bincount((own >> np.uint64(52)).astype(np.int64), minlength=piece.num_rows)
                keys = np.sort(own << np.uint64(12) | own >> np.uint64(52))
                heads, times = _runs(keys >> np.uint64(12))
                frequent = times > FREQUENT
                counts = keys[heads[frequent]] >> np.uint64(12) << np.uint64(12) | (times[frequent] - 1).astype(np.uint64)
                often = np.repeat(frequent, times)
                keys, held = keys[~often], keys[often]
                cuts, count_cuts = (np.searchsorted(((k >> np.uint64(40)) * np.uint64(ranges) >> np.uint64(24)).astype(np.int64), np.arange(ranges + 1))
                                    for k in (keys, counts))
                filled = np.flatnonzero(np.diff(cuts) + np.diff(count_cuts))
                ids = piece.column(0).to_numpy()
                block, done = TaskContext.get().partitionId() << 32 | done, done + 1
                # Columns of bytes: the leading ones hardly change and compress well.
                packed = [keys[cuts[i]:cuts[i + 1]].view(np.uint8).reshape(-1, 8).T.tobytes() for i in filled]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([*filled.tolist(), block % ranges], pa.int32()), "block": pa.array([block] * (len(filled) + 1), pa.int64()),
                    "keys": pa.array([*packed, None], pa.binary()), "counts": pa.array([*(counts[count_cuts[i]:count_cuts[i + 1]].tobytes() for i in filled), None], pa.binary()),
                    **{name: pa.array([None] * len(filled) + [value.tobytes()], pa.binary()) for name, value in (("ids", ids), ("sizes", sizes.astype(np.int64)), ("held", held))}})

    return df.mapInArrow(run, f"part int, {_BLOCK_ROWS}")


_BLOCK_ROWS = "block bigint, keys binary, counts binary, ids binary, sizes binary, held binary"


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and how long it is."""
    heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
    return heads, np.diff(np.append(heads, len(ordered)))


def _unpacked(value: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(value, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _shared(packed: DataFrame) -> DataFrame:
    """Of each range, the n-grams that several documents have, with a level that grows with their number."""
    def run(table: pa.Table) -> pa.Table:
        blocks, values, counts = (table[c].to_pylist() for c in ("block", "keys", "counts"))
        at = [i for i, v in enumerate(values) if v is not None]
        keys, frequent = [_unpacked(values[i]) for i in at], [np.frombuffer(counts[i], np.uint64) for i in at]
        levels, count_levels = [None] * len(values), [None] * len(values)
        if at:
            everything = np.concatenate([*keys, *frequent])
            hashes, times = everything >> np.uint64(12), np.ones(len(everything), np.int64)
            single = sum(map(len, keys))
            times[single:] += (everything[single:] & np.uint64(BLOCK_DOCS - 1)).astype(np.int64)
            order = np.argsort(hashes, kind="stable")
            heads, lengths = _runs(hashes[order])
            count = np.empty(len(hashes), np.int64)
            count[order] = np.repeat(np.add.reduceat(times[order], heads), lengths) if len(heads) else 0
            level = np.minimum(4 * np.log2(count), 255).astype(np.uint8)
            parts = np.split(level, np.cumsum([len(k) for k in (*keys, *frequent)])[:-1])
            for i, k, v, known in zip(at, keys, parts[:len(at)], parts[len(at):], strict=True):
                values[i], levels[i], count_levels[i] = k[v > 0].tobytes(), v[v > 0].tobytes(), known.tobytes()
        return pa.table({"block": pa.array(blocks, pa.int64()), "keys": pa.array(values, pa.binary()), "counts": table["counts"], "ids": table["ids"],
                         "sizes": table["sizes"], "held": table["held"], "levels": pa.array(levels, pa.binary()), "count_levels": pa.array(count_levels, pa.binary())})

    return packed.groupBy("part").applyInArrow(run, f"{_BLOCK_ROWS}, levels binary, count_levels binary")


def _by_document(shared: DataFrame, percent: int) -> DataFrame:
    """``(id, size, grams, rare)``: sizes of all documents; for those that may have a partner, also the
    shared n-grams (most frequent first) and how many of the last ones a partner must have one of."""
    def run(table: pa.Table) -> pa.Table:
        about = next(i for i, v in enumerate(table["ids"].to_pylist()) if v is not None)
        ids, sizes = (np.frombuffer(table[c][about].as_py(), np.int64) for c in ("ids", "sizes"))
        def joined(column: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(v for v in table[column].to_pylist() if v), kind)

        keys, level, held = joined("keys", np.uint64), joined("levels", np.uint8), joined("held", np.uint64)
        if len(held):
            counted = joined("counts", np.uint64) >> np.uint64(12)
            order = np.argsort(counted)
            at = order[np.searchsorted(counted[order], held >> np.uint64(12))]
            keys, level = np.concatenate([keys, held]), np.concatenate([level, joined("count_levels", np.uint8)[at]])
        level = level.astype(np.uint64)
        doc = (keys & np.uint64(BLOCK_DOCS - 1)).astype(np.int64)
        grams = (np.uint64(255) - level) << np.uint64(52) | keys >> np.uint64(12)
        order = np.lexsort((grams, doc))
        cuts = np.searchsorted(doc[order], np.arange(len(ids) + 1))
        rare = sizes + (-percent * sizes // 100) + 1 - (sizes - np.diff(cuts))
        able = (rare > 0) & (sizes > 0)
        return pa.table({"id": ids, "size": sizes, "rare": pa.array(np.where(able, rare, 0), pa.int32()), "grams": pa.array(
            [grams[order[a:b]].tobytes() if x else None for a, b, x in zip(cuts[:-1], cuts[1:], able, strict=True)], pa.binary())})

    return shared.groupBy("block").applyInArrow(run, "id bigint, size bigint, rare int, grams binary")


def _clusters(texts: DataFrame) -> DataFrame:
    """Texts that share a rare n-gram, directly or over others, as ``(node, root)``."""
    def run(batches):
        for batch in batches:
            sets = [np.frombuffer(g, np.int64)[-r:] for g, r in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            if not sets:
                continue
            gram, doc = np.concatenate(sets), np.repeat(batch.column(0).to_numpy(), [len(s) for s in sets])
            order = np.lexsort((doc, gram))
            gram, doc = gram[order], doc[order]
            heads = np.append(True, gram[1:] != gram[:-1])
            first = doc[np.flatnonzero(heads)]
            ties = np.unique(np.stack([doc, first[np.cumsum(heads) - 1]], axis=1), axis=0)
            ties = ties[ties[:, 0] != ties[:, 1]]
            yield pa.RecordBatch.from_pydict({"gram": pa.array(gram[heads]), "a": pa.array(first), "b": pa.nulls(len(first), pa.int64())})
            yield pa.RecordBatch.from_pydict({"gram": pa.nulls(len(ties), pa.int64()), "a": pa.array(ties[:, 0]), "b": pa.array(ties[:, 1])})

    # Each task ties its own documents together; only one of them stands for an n-gram in the shuffle.
    found = texts.select("id", "grams", "rare").mapInArrow(run, "gram bigint, a bigint, b bigint")
    across = found.where("gram is not null").groupBy("gram").agg(F.collect_set("a").alias("docs")).where(F.size("docs") > 1)
    ties = across.select(F.explode("docs").alias("a"), F.array_min("docs").alias("b"))
    return components(ties.unionByName(found.where("gram is null").select("a", "b")))


def _with_cluster(rows: DataFrame, id_col: str, cluster_col: str, clusters: DataFrame) -> DataFrame:
    """``rows`` joined with a table of clusters. Rows of a large cluster are dealt over ``SALTS`` keys."""
    salted = clusters.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64(id_col), F.lit(SALTS)).cast("int")).join(salted, [cluster_col, "salt"], "left").drop("salt")


def _chunk_counts(clusters: DataFrame) -> DataFrame:
    """``(id, cluster, chunks)``: into how many chunks each text's cluster is cut.

    The counts meet the ids alone, before the n-grams are there.
    """
    large = clusters.groupBy("root").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks")).where("chunks > 1")
    return _with_cluster(clusters, "node", "root", large).select(
        F.col("node").alias("id"), F.col("root").alias("cluster"), F.coalesce("chunks", F.lit(1)).alias("chunks"))


def _cells(members: DataFrame, name: str) -> DataFrame:
    """``(cluster, name)``: into how many parts a side of the cluster's grid is cut."""
    return members.groupBy("cluster").agg(F.ceil(F.greatest(F.count("*") / CELL, 8 * F.sum("size") / CELL_BYTES)).cast("int").alias(name))


_JOINED = "id bigint, root bigint"


def _join(table: pa.Table, percent: int) -> pa.Table:
    """Join the clusters of one group; ``probe`` marks rows that are compared with the others."""
    ids, cluster, probe = (table[c].to_numpy() for c in ("id", "cluster", "probe"))
    sizes, grams = table["size"].to_numpy(), table["grams"]
    order = np.lexsort((ids, cluster))
    roots = ids.copy()
    for part in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
        sets = [np.frombuffer(grams[int(i)].as_buffer(), np.uint64) for i in part]
        everyone, some = np.arange(len(part)), np.flatnonzero(probe[part])
        tree = everyone if len(some) == len(part) else np.flatnonzero(~probe[part])
        if len(tree) and len(some):
            roots[part] = ids[part][connect(sets, sizes[part], tree, some, percent)]
    return pa.table({"id": ids, "root": roots})


def _similar(texts: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the texts which similar pairs connect."""
    # The counts are written out first, so Spark knows their size and need not move the n-grams for a short list.
    members = saved(texts.join(saved(_chunk_counts(_clusters(texts)), "chunks"), "id"), "clusters")
    bins = max(1, members.count() // CHUNK)
    chunk = F.when(F.col("id") == F.col("cluster"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")))
    # Small clusters share a group. The cluster's first document is in every chunk of a large one.
    home = F.when(F.col("chunks") > 1, F.col("cluster")).otherwise(-1 - F.pmod(F.xxhash64("cluster"), F.lit(bins)))
    columns = ["id", "size", "grams", "cluster", "probe"]
    chunked = members.withColumns({"chunk": F.explode(chunk), "home": home, "probe": F.lit(True)})
    within = saved(chunked.select(*columns, "chunks", "home", "chunk").groupBy("home", "chunk")
                   .applyInArrow(lambda t: _join(t, percent), _JOINED).distinct(), "joined")

    large = members.where("chunks > 1")
    tied = within.join(large.select("id", "cluster"), "id").where("root = cluster").select("id")
    loose = large.join(tied, "id", "left_anti")
    grid = saved(_cells(loose, "rows").join(_cells(large, "columns"), "cluster"), "grid")

    def side(rows: DataFrame, probe: bool, own: str, other: str) -> DataFrame:
        """Each document in its own part of one side, and in all parts of the other."""
        return _with_cluster(rows, "id", "cluster", grid).where(F.col(own).isNotNull()).select(
            "id", "size", "grams", "cluster", F.lit(probe).alias("probe"), F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own[:-1]),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1]))

    across = (side(loose, True, "rows", "columns").unionByName(side(large, False, "columns", "rows")).groupBy("cluster", "row", "column")
              .applyInArrow(lambda t: _join(t, percent), _JOINED).distinct())
    return within.unionByName(across).select(F.col("id").alias("a"), F.col("root").alias("b"))


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``(id_col, n_shingles, component_id)`` for every row of ``df`` with an id.

    A document's set holds its distinct ``n``-grams of words, A-Z in lower case; with fewer words, the
    whole sequence. Two documents are linked if ``100 * intersection >= percent * union``;
    ``component_id`` is the smallest id reachable by links. Null texts and texts without words have an
    empty set and no links. Rows with the same id count as one document for the component. Ids are
    whole numbers. The input is read twice if tasks are lost, so it should be a table. Other columns
    are left out.
    """
    spark = df.sparkSession
    chosen = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = saved(_by_document(_shared(_packed(chosen, n, ranges)), percent), "ngrams")

    # Equal sets stand under one document. A set without n-grams of its own is fully in ``grams``.
    key = F.when(F.octet_length("grams") == 8 * F.col("size"), F.md5("grams")).otherwise(F.col("id").cast("string"))
    able = documents.where("grams is not null").withColumn("key", key)
    texts = saved(able.groupBy("key").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("rare").alias("rare"),
                                          F.first("grams").alias("grams")), "texts")
    roots = components(_similar(texts, percent).unionByName(
        able.select("id", "key").join(texts.select("key", F.col("id").alias("b")), "key").select(F.col("id").alias("a"), "b")))
    return (documents.select("id", "size").join(roots.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("root", "id").alias("component_id")))
