"""Tokenising and cleaning text with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed before the vocabulary is counted: exclamation mark, comma, full stop.
VOCABULARY_MARKS = "!,."

# Anything that is not a Unicode letter, a decimal or other number, or one of the six
# whitespace characters (space, tab, line feed, carriage return, vertical tab, form feed).
JUNK_PATTERN = r"[^\p{L}\p{Nd}\p{No} \t\n\r\x0B\f]"

# Runs of those six whitespace characters separate cleaned words.
WHITESPACE_RUN = r"[ \t\n\r\x0B\f]+"


def space_split(value: Column, trimmed: Column | None = None) -> Column:
    """Split on every single space, dropping trailing empty pieces.

    This is the classic ``String.split(" ")`` rule: an empty string gives one empty token,
    a string of spaces gives none, a leading or doubled space gives an empty token and
    trailing spaces give nothing. Tabs and carriage returns stay inside tokens.
    ``trimmed`` may pass ``rtrim(value)`` already computed in an earlier projection.
    """
    trimmed = F.rtrim(value) if trimmed is None else trimmed
    return (F.when(value == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def strip_marks_lower(value: Column) -> Column:
    """Delete ``!``, ``,`` and ``.`` and lowercase by Unicode rules; nothing else changes."""
    return F.lower(F.translate(value, VOCABULARY_MARKS, ""))


def clean_text(value: Column) -> Column:
    """Delete every junk character, then lowercase."""
    return F.lower(F.regexp_replace(value, JUNK_PATTERN, ""))
