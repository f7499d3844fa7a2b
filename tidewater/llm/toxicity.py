"""Toxicity by a classifier chain.

The categories are predicted one after the other. Each model sees the words of a text and the
probabilities that the earlier models gave it. In training these are out-of-fold predictions, so
a later model learns from probabilities as good as those it will meet, not from memorised labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import map_texts, sampled
from tidewater.llm.linear import WordModel, fit, sigmoid
from tidewater.llm.words import NOT_ALPHANUMERIC, hashed_words


@dataclass
class Chain:
    categories: list[str]
    models: list[WordModel]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One column for each category, in chain order."""
        words = hashed_words(texts, NOT_ALPHANUMERIC)
        known = np.zeros((len(texts), 0))
        for model in self.models:
            p = sigmoid(model.logits(words.hashes, words.text, len(texts), known))
            known = np.column_stack([known, p])
        return known


def train(labelled: DataFrame, categories: list[str], text_col: str = "text", max_rows: int = 8_000,
          max_words: int = 200, folds: int = 3) -> Chain:
    """Fit a chain on at most about ``max_rows`` rows of ``labelled``, chosen by a hash of the text.

    ``categories`` are columns of 0 and 1, in the order of the chain. Rows with a null label or
    text are not used. Copies of a text fall into one fold. Without rows of both labels a
    category's model gives every text the share of the label it saw (a half without any row).
    """
    sample = (sampled(labelled.dropna(subset=[text_col, *categories]), text_col, max_rows)
              .select(F.struct(F.xxhash64(text_col).alias("digest"), *categories).alias("row"), F.col(text_col).alias("text")))

    def distinct_words(_, texts):
        words = hashed_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        order = np.lexsort((words.hashes, words.text))
        hashes, text = words.hashes[order], words.text[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        cuts = np.searchsorted(text[new], np.arange(len(texts) + 1))
        return [[hashes[new][a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]]

    rows = map_texts(sample, "row", "text", "words binary", distinct_words).collect()
    rows.sort(key=lambda r: (r[0], bytes(r[1])))
    sets = [np.frombuffer(r[1], np.uint64) for r in rows]
    hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    fold = np.array([r[0]["digest"] % folds for r in rows], int)
    known, models = np.zeros((len(rows), 0)), []
    for i, category in enumerate(categories):
        label = np.array([float(r[0][category] == 1) for r in rows])
        models.append(_fit(hashes, text, label, known, max_words))
        if i + 1 < len(categories):
            p = np.zeros(len(rows))
            for k in range(folds):
                inside, held = np.flatnonzero(fold != k), fold == k
                place = np.cumsum(fold != k) - 1
                used = ~held[text]
                model = _fit(hashes[used], place[text[used]], label[inside], known[inside], max_words)
                p[held] = sigmoid(model.logits(hashes, text, len(rows), known))[held]
            known = np.column_stack([known, p])
    return Chain(categories, models)


def _fit(hashes, text, label, known, max_words) -> WordModel:
    if 0 < label.sum() < len(label):
        return fit(hashes, text, label, known, max_words)
    odds = (label.sum() + 0.5) / (len(label) - label.sum() + 0.5)
    return WordModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(known.shape[1]), float(np.log(odds)))


def score(df: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, p_<category>...)`` for every row of ``df``; a null text counts as an empty one.

    Whole texts are read, however long, and rows that come again get the same values again. Other columns are left out.
    """
    def rows(_, texts):
        return list(chain.probabilities(pa.array(texts, pa.string())).T)

    return map_texts(df, id_col, text_col, ", ".join(f"`p_{c}` double" for c in chain.categories), rows)
