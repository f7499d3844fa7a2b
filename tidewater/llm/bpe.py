"""Byte-level BPE: whole texts to token ids, and ids back to bytes.

Short texts are encoded where they are read. A text longer than ``chunk_chars`` is cut into
overlapping chunks, so one huge document keeps many tasks busy instead of one:

1. every chunk is pre-tokenised on its own, from wherever it happens to start;
2. in the overlap of two neighbours, the first pre-token boundary that both found is where the
   later chunk is back in step with the text: pre-tokenising depends only on what follows, so
   from there on both agree for good;
3. the pieces between these points are encoded on their own and their ids put in order.

A boundary behind white space is no such point: whether a run of spaces ends in a token of its
own depends on the character after it, which a piece that ends there would not hold. Where two
chunks never fall into step (one endless word), the rest of the text is one piece.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
ONE_PIECE = r"(?s).+"
LONG_SPACE = regex.compile(r"\p{White_Space}{20000,}+")
# A chunk's last few boundaries may split a contraction such as 're at the cut.
UNSURE_CHARS = 8


def load_ranks(tokenizer_dir: str | None = None, file_name: str = RANKS_FILE) -> bytes:
    """The vocabulary file's content; the folder defaults to environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def token_ids(text: str, ranks: bytes) -> np.ndarray:
    """Ids of a text of any kind.

    The library's search for the end of a white-space run fails on very long ones. There the run is cut out
    as the split pattern would: all of it at the end of a text, else all but its last character.
    """
    encoder, done, parts = encoding(ranks), 0, []
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoder.encode_to_numpy(text[done:run.start()], disallowed_special=()),
                  encoding(ranks, ONE_PIECE).encode_to_numpy(text[run.start():end], disallowed_special=())]
        done = end
    parts.append(encoder.encode_to_numpy(text[done:], disallowed_special=()))
    return np.concatenate(parts).astype("<u4", copy=False)


@functools.lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> list[bytes]:
    pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines()))
    table = [b""] * (pairs[-1][0] + 1)
    for rank, token in pairs:
        table[rank] = token
    return table


def encode(df: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = 32_768, overlap_chars: int = 1_024) -> DataFrame:
    """Token ids of every text, as ``(id_col, ids)``: one row per row of ``df``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, without special tokens. A null or
    empty text has no ids. Repeated rows, and rows with a null id, each get their own row; other
    columns are left out.
    """
    if not UNSURE_CHARS < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be longer than a contraction and no longer than a chunk")
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    is_long = F.coalesce(F.length(text_col) > chunk_chars, F.lit(False))
    short = _encode_texts(df.where(~is_long), id_col, text_col, shared)

    texts = (df.where(is_long).groupBy(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .agg(F.count(F.lit(1)).cast("int").alias("copies")))
    pieces = _pieces(_chunks(texts, chunk_chars, overlap_chars), chunk_chars)
    encoded = _encode_texts(pieces.withColumn("key", F.struct("doc", "piece")), "key", "text", shared)
    in_order = F.array_sort(F.collect_list(F.struct(F.col("key.piece").alias("piece"), "ids")))
    long = (encoded.groupBy("key.doc").agg(in_order.alias("parts"))
            .select(F.col("doc.id").alias(id_col), F.explode(F.array_repeat(_joined("parts"), F.col("doc.copies"))).alias("ids")))
    return short.unionByName(long)


def decode(df: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes that ids stand for, as ``(id_col, ids, decoded)``: the tokens' raw bytes joined.

    Null ids decode like no ids. An id outside the vocabulary raises.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    id_type = df.schema[id_col].dataType.simpleString()

    def run(batches):
        table = token_bytes(shared.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = [b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                         for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.binary())],
                                                 names=[id_col, "ids", "decoded"])

    chosen = df.select(id_col, F.coalesce(F.col(ids_col), F.lit(b"")).alias("ids"))
    return chosen.mapInArrow(run, f"`{id_col}` {id_type}, ids binary, decoded binary")


def _encode_texts(df: DataFrame, id_col: str, text_col: str, shared) -> DataFrame:
    def rows(_, texts):
        return [[token_ids(t, shared.value).tobytes() for t in texts]]

    return map_texts(df, id_col, text_col, "ids binary", rows)


def _chunks(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Chunks with the boundaries found in the first (``head``) and last (``tail``) overlap."""
    id_type = texts.schema["id"].dataType.simpleString()
    key = f"doc struct<id: {id_type}, digest: bigint, copies: int>"

    def cut(batches):
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                starts = range(0, len(text), chunk_chars)
                for i in starts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc.as_py()], doc.type), pa.array([i], pa.int64()), pa.array([i + chunk_chars >= len(text)]),
                         pa.array([text[i:i + chunk_chars + overlap_chars]])], names=["doc", "start", "last", "text"])

    def bounded(batches):
        split = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            heads, tails = [], []
            for start, text in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist(), strict=True):
                found = [m.start() for m in split.finditer(text) if m.start() and not text[m.start() - 1].isspace()]
                heads.append([start + i for i in found if i < overlap_chars])
                tails.append([start + i for i in found if chunk_chars <= i < len(text) - UNSURE_CHARS])
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, kind), pa.array(tails, kind)],
                                             names=[*batch.schema.names, "head", "tail"])

    fields = f"{key}, start bigint, last boolean, text string"
    keyed = texts.select(F.struct("id", F.xxhash64("text").alias("digest"), "copies").alias("doc"), "text")
    spread = keyed.mapInArrow(cut, fields).repartition("doc", "start")
    return spread.mapInArrow(bounded, f"{fields}, head array<bigint>, tail array<bigint>")


def _pieces(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Texts between the points where neighbouring chunks are in step, as (doc, piece, text)."""
    by_doc = Window.partitionBy("doc").orderBy("start")
    so_far = by_doc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = F.when(F.col("start") == 0, F.lit(0)).otherwise(
        F.array_min(F.array_intersect("head", F.lag("tail").over(by_doc))))
    in_step = F.min(F.col("met").isNotNull()).over(so_far)
    placed = (chunks.withColumn("met", met)
              .withColumn("begin", F.when(in_step, F.col("met")))
              .withColumn("piece", F.max("begin").over(so_far))
              .withColumn("stop", F.coalesce(F.lead("begin").over(by_doc), F.when(~F.col("last"), F.col("start") + chunk_chars))))
    first = F.coalesce(F.col("begin"), F.col("start")) - F.col("start")
    size = F.coalesce(F.col("stop") - F.col("start"), F.length("text")) - first
    part = F.col("text").substr((first + 1).cast("int"), size.cast("int"))
    parts = placed.select("doc", "piece", F.struct("start", part.alias("text")).alias("part"))
    return (parts.groupBy("doc", "piece").agg(F.array_sort(F.collect_list("part")).alias("parts"))
            .select("doc", "piece", F.array_join(F.col("parts.text"), "").alias("text")))


def _joined(parts: str) -> Column:
    # By way of text: an aggregate would copy what it has so far for every part.
    return F.unhex(F.array_join(F.transform(parts, lambda part: F.hex(part["ids"])), ""))
