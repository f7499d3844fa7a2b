"""Ranked lexical search: the highest-scoring texts of a corpus for each of many questions.

Every text's impacts (what each of its terms adds to a score) are folded into a max-sketch: terms are
hashed to ``WIDTH`` coordinates, each of which keeps its largest impact. Looking up a question's
coordinates bounds the text's score from above, for all questions and a slice of texts in one
product. Texts are then scored exactly in descending order of their bounds, until no bound reaches the
lowest score still in the question's list.

Only terms of the questions are folded, as others never count. A text is scored where it is read; what leaves a task
is its best texts for each question.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.llm.batches import pieces
from tidewater.llm.words import NOT_ALPHANUMERIC, hashed_words

WIDTH = 1_024
BLOCK_ITEMS = 5_000  # questions answered in one pass over the texts
AT_ONCE = 64  # texts scored exactly before the bounds are looked at again


class Questions:
    """The terms of a block of questions, numbered so that terms of one coordinate are neighbours."""

    def __init__(self, texts: list[str], width: int = WIDTH):
        words = hashed_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        coordinates = (words.hashes % np.uint64(width)).astype(np.int64)
        order = np.lexsort((words.hashes, coordinates))
        self.terms = words.hashes[order][np.diff(words.hashes[order], prepend=~words.hashes[order][:1]) != 0]
        self.coordinate = (self.terms % np.uint64(width)).astype(np.int64)
        self.by_hash = np.argsort(self.terms)
        self.sorted = self.terms[self.by_hash]
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.terms >> np.uint64(48)).astype(np.int64)] = True
        asked = self.numbers(words.hashes)
        self.of = [np.unique(asked[words.text == i], return_counts=True) for i in range(len(texts))]
        self.lookup = np.zeros((width, len(texts)))
        np.add.at(self.lookup, (coordinates, words.text), 1)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each term; -1 if no question has it."""
        found = np.full(len(hashes), -1, np.int64)
        near = np.flatnonzero(self.maybe[(hashes >> np.uint64(48)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.sorted, hashes[near]), len(self.sorted) - 1)
        found[near] = np.where(self.sorted[at] == hashes[near], self.by_hash[at], -1) if len(self.sorted) else -1
        return found


@dataclass
class Occurrences:
    """How often each text holds each term of the questions: by text, then by term."""

    lengths: np.ndarray  # all terms of each text
    text: np.ndarray
    term: np.ndarray
    times: np.ndarray


def occurrences(texts: pa.Array, questions: Questions) -> Occurrences:
    words = hashed_words(texts, NOT_ALPHANUMERIC)
    number = questions.numbers(words.hashes)
    known = number >= 0
    keys, times = np.unique(words.text[known] * max(len(questions.terms), 1) + number[known], return_counts=True)
    return Occurrences(np.bincount(words.text, minlength=len(texts)), *np.divmod(keys, max(len(questions.terms), 1)), times)


@dataclass
class Corpus:
    """``texts`` with a term or more, all their ``terms``, and a weight for each term of the questions."""

    texts: int
    terms: int
    weights: np.ndarray


def _corpus(rows: DataFrame, questions: Questions) -> Corpus:
    """Count texts and terms over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, texts, terms = np.zeros(len(questions.terms), np.int64), 0, 0
        for batch in batches:
            for piece in pieces(batch):
                found = occurrences(piece.column(1), questions)
                holding += np.bincount(found.term, minlength=len(holding))
                texts += int((found.lengths > 0).sum())
                terms += int(found.lengths.sum())
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *seen.tolist()], pa.int64()), pa.array([texts, terms, *holding[seen].tolist()], pa.int64())],
                                         names=["term", "n"])

    counted = dict(rows.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())  # a row for each term of the questions
    texts = counted.get(-2, 0)
    weights = [math.floor(1_000 * math.log((2 * texts + 2) / (2 * counted.get(t, 0) + 1))) for t in range(len(questions.terms))]
    return Corpus(texts, counted.get(-1, 0), np.array(weights, np.int64))


def impacts(found: Occurrences, corpus: Corpus) -> np.ndarray:
    """What each occurrence adds to a score: more for rare terms and for short texts, less and less for repeats."""
    damping = 75 + 25 * found.lengths * corpus.texts // max(corpus.terms, 1)
    return corpus.weights[found.term] * (1_000_000_000 * found.times // (1_000 * found.times + 12 * damping[found.text]))


def bounds(found: Occurrences, impact: np.ndarray, questions: Questions) -> np.ndarray:
    """Upper bounds of the scores, by text and question. All numbers are whole and exact in doubles."""
    sketches = np.zeros((len(found.lengths), len(questions.lookup)))
    if len(impact):
        coordinate = questions.coordinate[found.term]
        first = np.flatnonzero((np.diff(found.text, prepend=-1) != 0) | (np.diff(coordinate, prepend=-1) != 0))
        sketches[found.text[first], coordinate[first]] = np.maximum.reduceat(impact, first)
    return sketches @ questions.lookup


class Best:
    """The best texts of one question so far, highest score first, equal scores by id."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The lowest score that can still enter the list."""
        return max(int(self.scores[-1]), 1) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores[scores > 0]]), np.concatenate([self.ids, ids[scores > 0]])
        order = np.lexsort((ids, -scores))[:self.top]
        self.scores, self.ids = scores[order], ids[order]


def rescore(bound: np.ndarray, ids: np.ndarray, best: Best, exact) -> int:
    """Score texts exactly in descending order of their bounds while they can enter ``best``; how many were."""
    able = np.flatnonzero(bound >= best.least())
    able, done = able[np.argsort(-bound[able], kind="stable")], 0
    while done < len(able) and bound[able[done]] >= best.least():
        some = able[done:done + AT_ONCE]
        best.add(exact(some), ids[some])
        done += len(some)
    return done


def _answers(rows: DataFrame, ids: pa.Array, questions: Questions, corpus: Corpus, schema: str, top: int) -> DataFrame:
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in questions.of]
        for batch in batches:
            for piece in pieces(batch):
                found = occurrences(piece.column(1), questions)
                impact, own = impacts(found, corpus), piece.column(0).to_numpy(zero_copy_only=False)
                keys, above = found.text * len(questions.terms) + found.term, bounds(found, impact, questions)
                for i, (terms, repeats) in enumerate(questions.of):
                    def exact(some: np.ndarray) -> np.ndarray:
                        wanted = some[:, None] * len(questions.terms) + terms
                        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                        return (np.where(keys[at] == wanted, impact[at], 0) * repeats).sum(axis=1)
                    rescore(above[:, i], own, best[i], exact)
        of = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        columns = [ids.take(pa.array(of)), *(np.concatenate([np.zeros(0, np.int64), *(getattr(b, c) for b in best)]) for c in ("ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)

    return rows.mapInArrow(answer, schema)


def best_texts(df: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", top: int = 20) -> DataFrame:
    """``(item_id_col, rank, id_col, score)``: the ``top`` texts of ``df`` for each row of ``items``, best first.

    Terms are runs of letters and digits, A-Z folded. A rare term counts for more; repeats and long texts
    count for less. Only scores above 0 are listed, equal ones by ascending id. Null and empty texts match
    nothing. Rows without an id are left out, though their texts count in the statistics. Repeated rows of ``df`` are ranked each; of several texts under one item id, the first in
    order is taken. Ids of ``df`` are whole numbers. Other columns are left out.
    """
    asked = items.where(F.col(item_id_col).isNotNull()).groupBy(F.col(item_id_col).alias("item")).agg(F.min(item_text_col).alias("text"))
    blocks = max(1, -(-asked.count() // BLOCK_ITEMS))
    rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = f"item {items.schema[item_id_col].dataType.simpleString()}, id long, score long"
    found = None
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        questions = Questions([t or "" for t in some["text"].to_pylist()])
        answers = _answers(rows.where("id is not null"), some["item"].combine_chunks(), questions, _corpus(rows, questions), schema, top)
        found = answers if found is None else found.unionByName(answers)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select(
        F.col("item").alias(item_id_col), "rank", F.col("id").alias(id_col), "score")
