"""How words relate to one another: probable misspellings, and pairs that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import WHITESPACE_RUN, clean_text
from tidewater.operators.graphs import saved

LEAST_LETTERS = 4


def _with_one_left_out(words: DataFrame) -> DataFrame:
    """Each word as it is (``at`` 0) and with each of its characters left out, which is ``gone``."""
    places = words.select("word", "count", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    left = F.concat(F.substring("word", F.lit(1), F.col("at") - 1), F.substring("word", F.col("at") + 1, F.length("word")))
    return places.select("word", "count", "at", F.when(F.col("at") == 0, F.col("word")).otherwise(left).alias("rest"),
                         F.when(F.col("at") > 0, F.substring("word", F.col("at"), F.lit(1))).alias("gone"))


def misspelled_words(counts: DataFrame, times: int = 50) -> DataFrame:
    """``(word, count, correction, correction_count)``: words one slip away from a word that is ``times`` as frequent.

    A slip is a character put in, left out or replaced, or two neighbours swapped. Words that are one slip
    apart become equal when one character is left out of each or of one, so they meet in
    a join on what is left, and no word is compared with all others. Only words of four letters or more and nothing but letters count.
    The correction is the most frequent such word, the first in code point order of equals.
    """
    words = counts.where((F.length("word") >= LEAST_LETTERS) & F.col("word").rlike(r"^\p{L}+$")).select("word", "count")
    rare, frequent = _with_one_left_out(words).alias("a"), _with_one_left_out(words.where(F.col("count") >= times)).alias("b")
    one_slip = F.expr("a.at = 0 OR b.at = 0 OR a.at = b.at OR (abs(a.at - b.at) = 1 AND a.gone = b.gone)")
    met = rare.join(frequent, "rest").where(one_slip & (F.col("a.word") != F.col("b.word")) & (F.col("b.count") >= times * F.col("a.count")))
    best = F.min(F.struct((-F.col("b.count")).alias("rank"), F.col("b.word").alias("word"))).alias("best")
    return met.groupBy(F.col("a.word").alias("word"), F.col("a.count").alias("count")).agg(best).select(
        "word", "count", F.col("best.word").alias("correction"), (-F.col("best.rank")).alias("correction_count"))


def word_pairs(lines: DataFrame, value: str = "value", least: int = 5, least_score: float = 10.83) -> DataFrame:
    """Neighbouring cleaned words of a line that occur together more often than chance explains.

    Output ``(first_word, second_word, occurrences, expected, score)``. The score is the log-likelihood ratio
    of the pair against independent words; 10.83 is reached by chance once in a thousand times. Pairs
    are counted once, and the counts of first and second words are sums of these counts.
    """
    words = lines.select(F.array_remove(F.split(clean_text(F.col(value)), WHITESPACE_RUN), "").alias("w")).where(F.size("w") > 1)
    pair = F.explode(F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second"))).alias("p")
    counts = words.select(pair).groupBy(F.col("p.first").alias("first_word"), F.col("p.second").alias("second_word")).agg(F.count(F.lit(1)).alias("occurrences"))
    counts = saved(counts, "word_pairs")  # read four times below
    firsts = counts.groupBy("first_word").agg(F.sum("occurrences").alias("starts"))
    seconds = counts.groupBy("second_word").agg(F.sum("occurrences").alias("ends"))
    total = counts.agg(F.sum("occurrences")).scalar()
    found = (counts.where(F.col("occurrences") >= least).join(firsts, "first_word").join(seconds, "second_word")
             .withColumn("total", total).withColumn("expected", F.col("starts") * F.col("ends") / F.col("total")))
    both, starts, ends, total = (F.col(c).cast("double") for c in ("occurrences", "starts", "ends", "total"))
    cells = [(both, starts * ends), (starts - both, starts * (total - ends)), (ends - both, (total - starts) * ends),
             (total - starts - ends + both, (total - starts) * (total - ends))]
    score = 2 * sum((F.when(seen > 0, seen * F.log(seen * total / product)).otherwise(0.0) for seen, product in cells), F.lit(0.0))
    return (found.where(both > F.col("expected")).withColumn("score", score).where(F.col("score") >= least_score)
            .select("first_word", "second_word", "occurrences", "expected", "score"))
