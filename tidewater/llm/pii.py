"""Personal data in texts: email addresses, IP addresses, card and phone numbers.

Besides the plain patterns, disguised forms are found: a transducer rewrites look-alike
characters, spelled-out digits and "at"/"dot" disguises into what they stand for, the same
patterns run over the rewritten text, and what they find is mapped back to the source characters.
"""

from __future__ import annotations

import bisect
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.batches import map_texts, pieces
from tidewater.llm.spans import SPANS_DDL, Span, as_column

KINDS = ["email", "ip", "card", "phone"]

_EMAIL_REST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}
# Cyrillic and Greek letters drawn like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһᴏοανι", "aeopcyxijsdhooavi", strict=True))
INVISIBLE = "­​‌‍⁠﻿"

_ANY_CASE = "|".join(form for word in DIGIT_WORDS for form in (word, word.capitalize(), word.upper()))
_DIGIT_WORD = re.compile(_ANY_CASE)
_SPELLED = re.compile(rf"(?:(?:plus|Plus|PLUS)[ -]+)?(?:{_ANY_CASE})(?:[ -]+(?:{_ANY_CASE}|[0-9]+)\b)+")
_BRACKETED = re.compile(r"[\[({<]\s*(at|dot)\s*[\])}>]\s*", re.IGNORECASE)
# A bare "at" counts only with a spelled "dot" behind it: "look at example.com" is no address.
_SPACED = re.compile(r"(?<=[A-Za-z0-9])\s+(?:at(?=\s+[A-Za-z0-9.-]+\s+dot\s+[A-Za-z0-9])|dot)\s+(?=[A-Za-z0-9])", re.IGNORECASE)
_ODD_CHARACTER = re.compile(f"[{''.join(LOOK_ALIKES)}{INVISIBLE}！-～]|(?![0-9])\\d")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found from each @ outwards.

    The local part is the run of its characters before the @, so long words cost nothing.
    """
    done = 0
    for m in _EMAIL_REST.finditer(text):
        start = m.start()
        while start > done and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        if start < m.start():
            yield start, m.end()
            done = m.end()


def ips(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups()))


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m.group())
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m.group())) <= 15)


DETECTORS = {"email": emails, "ip": ips, "card": cards, "phone": phones}


def rewrites(text: str) -> list[tuple[int, int, str]]:
    """Where the text is disguised: (start, end, what it stands for), ordered and disjoint."""
    found, done = [], 0
    for m in _BRACKETED.finditer(text):
        start = m.start()
        while start > done and text[start - 1].isspace():
            start -= 1
        found.append((start, m.end(), "@" if m[1].lower() == "at" else "."))
        done = m.end()
    if "dot" in text.lower():
        found += [(*m.span(), "@" if "at" in m.group().lower() else ".") for m in _SPACED.finditer(text)]
    for run in _SPELLED.finditer(text):
        digits = [(*m.span(), DIGIT_WORDS[m.group().lower()]) for m in _DIGIT_WORD.finditer(text, *run.span())]
        if run.group()[:4].lower() == "plus":
            found.append((run.start(), digits[0][0], "+"))
        found += digits
    if not text.isascii():
        for m in _ODD_CHARACTER.finditer(text):
            c = m.group()
            plain = LOOK_ALIKES.get(c) or ("" if c in INVISIBLE else unicodedata.normalize("NFKC", c) if c > "＀" else str(unicodedata.digit(c)))
            found.append((*m.span(), plain))
    found.sort()
    disjoint, end = [], 0
    for change in found:
        if change[0] >= end:
            disjoint.append(change)
            end = change[1]
    return disjoint


def disguised(text: str) -> Iterator[tuple[str, int, int]]:
    """Identifiers that only the rewritten text shows, as (kind, start, end) in the source."""
    changes = rewrites(text)
    if not changes:
        return
    # Piece i of the rewritten text starts at new[i] and stands for the source from old[i] on.
    parts, new, old, changed, length, at = [], [], [], [], 0, 0
    for start, end, plain in (*changes, (len(text), len(text), "")):
        for piece, source, is_change in ((text[at:start], at, False), (plain, start, True)):
            if piece:
                parts.append(piece)
                new.append(length)
                old.append((source, end if is_change else start))
                changed.append(is_change)
                length += len(piece)
        at = end
    rewritten = "".join(parts)
    for kind, detect in DETECTORS.items():
        for start, end in detect(rewritten):
            first, last = bisect.bisect_right(new, start) - 1, bisect.bisect_right(new, end - 1) - 1
            if any(changed[first:last + 1]):
                begin = old[first][0] if changed[first] else old[first][0] + start - new[first]
                stop = old[last][1] if changed[last] else old[last][0] + end - new[last]
                yield kind, begin, stop


def find(text: str) -> list[Span]:
    """All spans of one text; a disguised one is left out if it does not reach beyond the plain spans of its kind that it meets."""
    plain = {kind: list(detect(text)) for kind, detect in DETECTORS.items()}
    spans = [(kind, *span, True) for kind, own in plain.items() for span in own]
    for kind, start, end in disguised(text):
        before = bisect.bisect_left(plain[kind], (end,))  # plain spans are in order and disjoint
        if not before or plain[kind][before - 1][1] < end or plain[kind][before - 1][0] > start:
            spans.append((kind, start, end, False))
    return spans


def personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text, as ``(id_col, spans)``; one row per row of ``df``.

    Offsets count characters (code points), the end is exclusive. Null and empty texts have no
    spans. Other columns are left out.
    """
    return map_texts(df, id_col, text_col, SPANS_DDL, lambda _, texts: [as_column([find(t) for t in texts], KINDS)])


def mask(text: str) -> str:
    """The text with each span replaced by its kind in square brackets; an overlapping span joins
    the one before it."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(find(text), key=lambda s: (s[1], KINDS.index(s[0]))):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def masked(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with personal data in its texts masked; null texts and all other columns stay as they are."""
    place = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, place):
                texts = pa.array([None if t is None else mask(t) for t in piece.column(place).to_pylist()], pa.string())
                yield piece.set_column(place, text_col, texts)

    return df.mapInArrow(run, df.schema)
