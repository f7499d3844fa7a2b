"""Packing tokenised texts into rows of equal length for training.

Texts are packed by best-fit decreasing: the longest first, each into the fullest row that still
has room. A segment tree over the amounts of room finds that row in logarithmic time. A text longer
than a row is cut into row-sized pieces and a rest, so no token is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = ("ids binary, n_tokens int, cumulative_lengths array<int>, position_resets array<int>, "
          "segment_ids array<{id}>, segment_starts array<int>")


class RoomTree:
    """Open rows by the room they have left; ``take(n)`` gives the one with the least room >= n."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.filled = bytearray(2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(self.size)]

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.size
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """A row and its room; None if no open row has room for ``least``."""
        node = least + self.size
        while not self.filled[node]:  # up, until a subtree to the right holds a row
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.filled[node] = 0
            while node > 1 and not (self.filled[node] or self.filled[node ^ 1]):
                node >>= 1
                self.filled[node] = 0
        return row, room


def best_fit(lengths: np.ndarray, row_tokens: int) -> list[list[int]]:
    """Numbers of the pieces in each row. No length may exceed ``row_tokens``."""
    tree, rows = RoomTree(row_tokens), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        row, room = tree.take(length) or (len(rows), row_tokens)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > length:
            tree.put(room - length, row)
    return rows


def pack(df: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", row_tokens: int = 2_048,
         pad_id: int = 0, block_tokens: int = 4_000_000) -> DataFrame:
    """Rows of a packed id matrix from texts' token ids (little-endian unsigned 32-bit integers).

    * ``ids``: ``row_tokens`` ids in the same format, filled up with ``pad_id``; ``n_tokens`` are real.
    * ``cumulative_lengths``: 0 and the end of every segment; attention must not cross them.
    * ``position_resets``: where positions start again from 0: at every segment.
    * ``segment_ids`` and ``segment_starts``: each segment's text, and the place of its first token
      in that text, which put cut texts together again.

    Tokens are packed in blocks of about ``block_tokens`` as they are read, without a shuffle; the last
    rows of a block may be less full. Texts without tokens appear in no row. Repeated rows are packed each
    time they come, and those with a null id under null. Other columns are left out.
    """
    id_type = df.schema[id_col].dataType.simpleString()

    def rows_of(texts: list[tuple[object, np.ndarray]]) -> pa.RecordBatch:
        pieces = [(text, start, ids[start:start + row_tokens]) for text, ids in texts for start in range(0, len(ids), row_tokens)]
        rows = best_fit(np.array([len(p[2]) for p in pieces]), row_tokens)
        matrix = np.full((len(rows), row_tokens), pad_id, "<u4")
        ends = []
        for line, row in zip(matrix, rows, strict=True):
            bounds = np.cumsum([0, *(len(pieces[i][2]) for i in row)])
            line[:bounds[-1]] = np.concatenate([pieces[i][2] for i in row])
            ends.append(bounds.tolist())
        return pa.RecordBatch.from_pydict({
            "ids": pa.array([line.tobytes() for line in matrix], pa.binary()),
            "n_tokens": pa.array([e[-1] for e in ends], pa.int32()),
            "cumulative_lengths": pa.array(ends, pa.list_(pa.int32())),
            "position_resets": pa.array([e[:-1] for e in ends], pa.list_(pa.int32())),
            "segment_ids": pa.array([[pieces[i][0] for i in row] for row in rows], pa.list_(id_arrow)),
            "segment_starts": pa.array([[pieces[i][1] for i in row] for row in rows], pa.list_(pa.int32()))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = [], 0
        for batch in batches:
            for text, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.frombuffer(ids.as_buffer(), "<u4")
                if len(ids):
                    held.append((text, ids))
                    tokens += len(ids)
                if tokens >= block_tokens:
                    yield rows_of(held)
                    held, tokens = [], 0
        if held:
            yield rows_of(held)

    from pyspark.sql.pandas.types import to_arrow_type
    id_arrow = to_arrow_type(df.schema[id_col].dataType)
    return df.select(id_col, ids_col).where(F.col(ids_col).isNotNull()).mapInArrow(run, PACKED.format(id=id_type))
