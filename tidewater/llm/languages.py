"""Language of texts, also of texts that mix languages.

Every word gets a score for each language from its character trigrams. The script of a word rules
out languages that are not written in it. The Viterbi algorithm then finds the most likely
sequence of languages, where each switch costs a penalty, so single odd words don't break a
passage up. A text's language is the one with the most letters.

Everything works on UTF-8 bytes: a trigram is three bytes of a word, with a space at either end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import map_texts, sampled
from tidewater.llm.words import joined_bytes

UNKNOWN = "und"
BUCKETS = 1 << 16
# First byte of a letter to its script: (from, to), both included. Latin also covers accented letters.
SCRIPTS = {"Latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA)], "Greek": [(0xCD, 0xCF)], "Cyrillic": [(0xD0, 0xD4)],
           "Hebrew": [(0xD6, 0xD7)], "Arabic": [(0xD8, 0xDD)], "Indic": [(0xE0, 0xE0)], "East Asian": [(0xE3, 0xE9)],
           "Hangul": [(0xEA, 0xED)]}


@dataclass
class Model:
    """``scores[bucket, language]``: log probability of a trigram; ``written[script, language]``."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray


@dataclass
class _Letters:
    """Trigram buckets of all letter bytes, and where each word begins among them."""

    buckets: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    script: np.ndarray


def _script_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for low, high in ranges:
            table[low:high + 1] = number
    return table


def _letters(texts: pa.Array) -> _Letters:
    data, ends = joined_bytes(texts)
    lower = np.arange(256, dtype=np.uint32)
    lower[ord("A"):ord("Z") + 1] += 32
    letter = np.zeros(256, bool)
    letter[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
    lower[~letter] = 32
    # A gap behind every text keeps words of two texts apart.
    gaps = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    padded = np.full(len(data) + len(ends) + 2, 32, np.uint8)
    padded[np.arange(len(data)) + gaps + 1] = data
    inside, folded = letter[padded], lower[padded]
    at = np.flatnonzero(inside)
    codes = folded[at - 1] | folded[at] << np.uint32(8) | folded[at + 1] << np.uint32(16)
    opens = ~inside[at - 1]
    first = np.flatnonzero(opens)
    begin, last = at[first], at[np.append(first[1:], len(at)) - 1] if len(at) else at
    text = np.searchsorted(ends + np.arange(1, len(ends) + 1), begin, side="right")
    return _Letters(((codes * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64), first, text,
                    begin - text - 1, last - text, _script_table()[padded[begin]])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 8_000,
          id_col: str = "doc_id") -> Model:
    """Learn trigram frequencies from at most about ``max_rows`` rows, chosen by a hash of the id, so the
    copies of a frequent text are not all chosen together.

    Rows without id, text or language are not used.
    """
    usable = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id")).dropna()
    sample = sampled(usable, "id", max_rows)

    def count(batches):
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            letters, langs = _letters(batch.column(1)), np.array(batch.column(0).to_pylist())
            word_of = np.repeat(np.arange(len(letters.first)), np.diff(np.append(letters.first, len(letters.buckets))))
            for lang in np.unique(langs).tolist():
                words = langs[letters.text] == lang
                trigrams, scripts = totals.setdefault(lang, (np.zeros(BUCKETS, np.int64), np.zeros(len(SCRIPTS) + 1, np.int64)))
                trigrams += np.bincount(letters.buckets[words[word_of]], minlength=BUCKETS)
                scripts += np.bincount(letters.script[words], minlength=len(SCRIPTS) + 1)
        for lang, (trigrams, scripts) in totals.items():
            seen = np.flatnonzero(trigrams)
            yield pa.RecordBatch.from_pydict({"lang": [lang], "buckets": [seen.astype(np.uint16).tobytes()],
                                              "counts": [trigrams[seen].astype(np.int32).tobytes()], "scripts": [scripts.tobytes()]})

    fields = "lang string, buckets binary, counts binary, scripts binary"
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    # The sample is bounded, and so are the trigrams seen in it, however many tasks count them.
    for lang, buckets, number, scripts in sample.repartition(4, "id").select("lang", "text").mapInArrow(count, fields).collect():
        total, written = counts.setdefault(lang, (np.zeros(BUCKETS, np.int64), np.zeros(len(SCRIPTS) + 1, np.int64)))
        total[np.frombuffer(buckets, np.uint16)] += np.frombuffer(number, np.int32)
        written += np.frombuffer(scripts, np.int64)
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool))
    trigrams = np.stack([counts[x][0] for x in languages], axis=1) + 0.5
    scripts = np.stack([counts[x][1] for x in languages], axis=1)
    return Model(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32),
                 scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1))


def _word_scores(letters: _Letters, model: Model) -> np.ndarray:
    scores = np.stack([np.add.reduceat(column[letters.buckets], letters.first) for column in model.scores.T], axis=1)
    able = model.written[letters.script]
    ruled_out = ~able & able.any(axis=1, keepdims=True)
    return np.where(ruled_out, scores.min(axis=1, keepdims=True) - 50, scores)


def _viterbi(scores: np.ndarray, first: np.ndarray, count: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word; all texts advance together, one word at a time."""
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    active = np.searchsorted(-count, -np.arange(count[0]), side="left")
    came_from = np.zeros(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    same = np.arange(scores.shape[1])
    best = scores[first[:active[0]]].copy()
    for t in range(1, int(count[0])):
        n = active[t]
        at, now = first[:n] + t, best[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        switch = switched > now
        came_from[at] = np.where(switch, top[:, None], same)
        best[:n] = np.where(switch, switched, now) + scores[at]
    path = np.empty(len(scores), came_from.dtype)
    state = best.argmax(axis=1)
    for t in range(int(count[0]) - 1, -1, -1):
        n = active[t]
        path[first[:n] + t] = state[:n]
        state[:n] = came_from[first[:n] + t, state[:n]]
    return path


def identify(df: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", switch_penalty: float = 12.0) -> DataFrame:
    """``(id_col, lang_pred, score, spans)`` for every row of ``df``.

    ``score`` is the share of the text's letters in its language. ``spans`` are the passages of one
    language: byte offsets of their first letter and behind their last one in the UTF-8 text. A text
    that is null or has no letters is ``und`` with score 0 and no spans; so is every text if the
    model knows no language. Equal shares go to the language that comes first in the alphabet.
    Other columns are left out.
    """
    def rows(_, texts):
        letters = _letters(pa.array(texts, pa.string()))
        found, share, spans = [UNKNOWN] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
        if len(letters.first) and model.languages:
            count = np.bincount(letters.text, minlength=len(texts))
            begin = np.cumsum(count) - count
            has = np.flatnonzero(count)
            path = _viterbi(_word_scores(letters, model), begin[has], count[has], switch_penalty)
            length, n = letters.stop - letters.start, len(model.languages)
            weight = np.bincount(letters.text * n + path, weights=length, minlength=len(texts) * n).reshape(-1, n)
            top = weight.argmax(axis=1)
            opens = np.ones(len(path), bool)
            opens[1:] = (path[1:] != path[:-1]) | (letters.text[1:] != letters.text[:-1])
            heads = np.flatnonzero(opens)
            tails = np.append(heads[1:], len(path)) - 1
            before = np.concatenate([[0], np.cumsum(np.diff(joined_bytes(pa.array(texts, pa.string()))[1], prepend=0))])[:-1]
            for head, tail in zip(heads.tolist(), tails.tolist(), strict=True):
                i = letters.text[head]
                spans[i].append({"lang": model.languages[path[head]], "start": int(letters.start[head] - before[i]),
                                 "end": int(letters.stop[tail] - before[i])})
            for i in has.tolist():
                if any(c.isalpha() for c in texts[i]):  # bytes beyond ASCII may also be signs
                    found[i], share[i] = model.languages[top[i]], weight[i, top[i]] / weight[i].sum()
                else:
                    spans[i] = []
        return [found, share, spans]

    schema = "lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"
    return map_texts(df, id_col, text_col, schema, rows)
