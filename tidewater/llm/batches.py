"""Feeding text columns to Python functions one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 4_000_000


def pieces(batch: pa.RecordBatch, text_index: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``PIECE_CHARS`` bytes of text, so memory follows the text
    in hand and not the number of rows. A single longer text is a slice of its own."""
    lengths = pc.binary_length(batch.column(text_index)).to_pylist()
    start = held = 0
    for i, length in enumerate(lengths):
        if held and held + (length or 0) > PIECE_CHARS:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += length or 0
    if start < len(lengths):
        yield batch.slice(start)


def sampled(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most about ``max_rows`` rows, chosen by a hash of ``key``; all rows if there are no more."""
    steps = 1_000_000
    share = min(1.0, max_rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(key), F.lit(steps)) < int(share * steps))


def map_texts(df: DataFrame, id_col: str, text_col: str, schema: str,
              rows: Callable[[list, list], list]) -> DataFrame:
    """Apply ``rows(ids, texts)`` to slices of the two columns; null texts arrive as empty ones.

    ``rows`` returns one list of values per field after the first of ``schema``, all as long as
    ``ids``; the id column keeps its type and is put in front under its own name. Other columns
    of ``df`` are left out, so their names cannot clash with the results.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    full = f"`{id_col}` {id_type}, {schema}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                ids, texts = piece.column(0), piece.column(1).to_pylist()
                columns = rows(ids, texts)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(c if isinstance(c, pa.Array) else pa.array(c, t)
                            for c, t in zip(columns, types, strict=True))], names=names)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    arrow = to_arrow_schema(StructType.fromDDL(full))
    names, types = arrow.names, [f.type for f in arrow][1:]
    chosen = df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return chosen.mapInArrow(run, full)
