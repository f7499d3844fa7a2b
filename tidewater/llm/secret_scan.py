"""Credentials in texts, found through a trigram index.

Every rule is a regular expression. Its literals give a Boolean query over trigrams that any
match must contain. Each slice of the corpus is indexed (trigram to the texts that hold it), the
postings are intersected, and only the texts left are searched with the expression itself. A rule
that no trigram is mandatory for searches every text.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidewater.llm.batches import map_texts
from tidewater.llm.spans import SPANS_DDL, Span, as_column


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``group`` must hold ``least`` characters at least; ``plain`` rules are the
    basic ones, the others look for the formats of known issuers."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False
    plain: bool = True

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", plain=False),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}", plain=False),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", plain=False),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", plain=False),
]
MOST_STRINGS = 64

# A query holds where each clause has an alternative of which all trigrams are there.
Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """The trigrams (in lower case) that every match of ``pattern`` contains; empty: none."""
    clauses: Query = []

    def close(strings: set[str]) -> None:
        if all(len(s) >= 3 for s in strings):
            clauses.append(sorted({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}, key=sorted))

    def strings_of(kind, value) -> set[str] | None:
        """All strings that one part matches, if they are few."""
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN and all(k is op.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is op.SUBPATTERN:
            return sequence(value[3])
        if kind is op.BRANCH:
            branches = [sequence(b) for b in value[1]]
            return None if None in branches else set().union(*branches)
        if kind is op.MAX_REPEAT and value[1] == 1:
            once = sequence(value[2])
            return None if once is None else once | ({""} if value[0] == 0 else set())
        return None

    def sequence(parts) -> set[str] | None:
        strings = {""}
        for part in parts:
            more = strings_of(*part)
            if more is None or len(strings) * len(more) > MOST_STRINGS:
                return None
            strings = {a + b for a, b in itertools.product(strings, more)}
        return strings

    run = {""}
    for part in parser.parse(pattern):
        more = strings_of(*part)
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = {a + b for a, b in itertools.product(run, more)}
        else:
            close(run)
            run = more if more is not None else {""}
    close(run)
    return clauses


class Index:
    """Finds, in a slice of texts, those that can match each query."""

    def __init__(self, queries: list[Query]):
        self.queries = queries
        grams = sorted({g for q in queries for clause in q for option in clause for g in option})
        # Only trigrams of bytes can be looked up; others never help to rule a text out.
        self.codes = {g: self._code(g.encode()) for g in grams if g.isascii()}
        self.sought = np.array(sorted(self.codes.values()), np.uint32)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self._slot(self.sought)] = True
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[ord("A"):ord("Z") + 1] += 32

    @staticmethod
    def _code(gram: bytes) -> int:
        return gram[0] | gram[1] << 8 | gram[2] << 16

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint32(2654435761)) >> np.uint32(16)

    def candidates(self, texts: pa.Array) -> list[np.ndarray]:
        """For each query, whether each text can match."""
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        joined = self.lower[np.frombuffer(b"".join(t.encode() for t in texts.to_pylist()), np.uint8)].astype(np.uint32)
        codes = joined[:-2] | joined[1:-1] << np.uint32(8) | joined[2:] << np.uint32(16)
        at = np.flatnonzero(self.maybe[self._slot(codes)])
        text_of = np.searchsorted(ends, at, side="right")
        postings = {}
        for gram, code in self.codes.items():
            postings[gram] = np.zeros(len(texts), bool)
            postings[gram][text_of[codes[at] == code]] = True
        everything = np.ones(len(texts), bool)
        return [np.logical_and.reduce([everything, *(
            np.logical_or.reduce([np.logical_and.reduce([everything, *(postings[g] for g in option if g in postings)]) for option in clause])
            for clause in query)]) for query in self.queries]


def secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Spans of secrets in every text, as ``(id_col, spans)``; one row per row of ``df``.

    Offsets count characters (code points), the end is exclusive. Null and empty texts have no
    spans. A match that is too short is dropped; the search goes on behind it. Other columns are
    left out.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]

    def rows(_, texts):
        index, patterns = Index(queries), [rule.compiled() for rule in rules]
        found: list[list[Span]] = [[] for _ in texts]
        for rule, pattern, able in zip(rules, patterns, index.candidates(pa.array(texts, pa.string())), strict=True):
            for i in np.flatnonzero(able).tolist():
                found[i] += [(rule.kind, *m.span(), rule.plain) for m in pattern.finditer(texts[i])
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [as_column(found, [rule.kind for rule in rules])]

    return map_texts(df, id_col, text_col, SPANS_DDL, rows)
