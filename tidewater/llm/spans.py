"""Found stretches of text as rows, and their written-out form."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# plain: found by a kind's own pattern in the text as it stands.
SPANS_DDL = "spans array<struct<kind: string, start: int, end: int, plain: boolean>>"
SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))

Span = tuple[str, int, int, bool]


def as_column(found: list[list[Span]], kinds: list[str]) -> pa.Array:
    """Spans of each text ordered by start, then by the order of ``kinds``."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    ordered = [sorted(spans, key=lambda s: (s[1], rank[s[0]], s[2])) for spans in found]
    fields = ("kind", "start", "end", "plain")
    return pa.array([[dict(zip(fields, s, strict=True)) for s in spans] for spans in ordered], SPANS_TYPE)


def written(spans: str | Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def plain(spans: str) -> Column:
    return F.filter(spans, lambda s: s["plain"])


def count_plain(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["plain"] & (s["kind"] == kind))).cast("long")
