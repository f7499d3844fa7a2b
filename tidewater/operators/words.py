"""Word counting over lines of text.

Two tokenisations are used. *Raw* tokens split a line on single spaces and keep everything
else (case, punctuation, tabs, the empty token). *Cleaned* words drop junk characters,
fold case and split on whitespace runs. Every count is a partial aggregate per task
followed by one shuffle on the word, so a very frequent word costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import WHITESPACE_RUN, clean_text, space_split, strip_marks_lower
from tidewater.operators.ranking import top_k


def _split_lines(lines: DataFrame, value: Column, keep: list[str]) -> DataFrame:
    # The line and its right-trimmed form are projected once, so the split expression
    # does not recompute them for each of its branches.
    return lines.select(*[F.col(c) for c in keep], value.alias("_line")).withColumn("_trimmed", F.rtrim("_line"))


def _tokens() -> Column:
    return space_split(F.col("_line"), F.col("_trimmed"))


def tokenize(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One ``word`` row per raw token of every line, split on single spaces."""
    keep = keep or []
    return _split_lines(lines, F.col(value), keep).select(*keep, F.explode(_tokens()).alias("word"))


def line_tokens(lines: DataFrame, line_id: str = "line_id", value: str = "value") -> DataFrame:
    """``(line_id, pos, word)`` for every raw token, ``pos`` counted from 1."""
    return (_split_lines(lines, F.col(value), [line_id])
            .select(F.col(line_id), F.posexplode(_tokens()).alias("pos0", "word"))
            .select(F.col(line_id), (F.col("pos0") + 1).cast("int").alias("pos"), "word"))


def normalize_lines(lines: DataFrame, line_id: str = "line_id", value: str = "value") -> DataFrame:
    """Each line with ``!``, ``,`` and ``.`` deleted and lowercased."""
    return lines.select(F.col(line_id), strip_marks_lower(F.col(value)).alias(value))


def _counts(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_raw(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(word, count)`` for every raw token, case and punctuation kept."""
    return _counts(tokenize(lines, value))


def cleaned_words(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One ``word`` row per cleaned word of every line.

    The cleaned line is split on whitespace runs and the empty pieces are dropped after the
    explode, which keeps the whole step inside Spark's generated code.
    """
    keep_cols = [F.col(c) for c in (keep or [])]
    pieces = F.split(clean_text(F.col(value)), WHITESPACE_RUN)
    return lines.select(*keep_cols, F.explode(pieces).alias("word")).where(F.col("word") != "")


def word_count_clean(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(word, count)`` for every cleaned word."""
    return _counts(cleaned_words(lines, value))


def vocabulary_tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """One ``word`` row per token, made by deleting ``!,.``, lowercasing and splitting on single spaces."""
    return _split_lines(lines, strip_marks_lower(F.col(value)), []).select(F.explode(_tokens()).alias("word"))


def vocabulary_size(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row, ``vocabulary_size``: distinct tokens after deleting ``!,.`` and lowercasing.

    Tokens are split on single spaces, so the empty token counts when a line yields it.
    """
    return vocabulary_tokens(lines, value).agg(F.count_distinct("word").cast("bigint").alias("vocabulary_size"))


def vocabulary_size_per_file(lines: DataFrame, file_name: str = "file_name", value: str = "value") -> DataFrame:
    """``(file_name, vocabulary_size)`` for every file; 0 for a file without tokens.

    Distinct ``(file, word)`` pairs are found first, spread by word, so one very large file
    does not land in a single task.
    """
    tokens = (_split_lines(lines, strip_marks_lower(F.col(value)), [file_name])
              .select(F.col(file_name), F.explode_outer(_tokens()).alias("word")))
    return tokens.groupBy(file_name).agg(F.count_distinct("word").cast("bigint").alias("vocabulary_size"))


def clean_vocabulary_size(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row, ``words``: the exact number of distinct cleaned words."""
    return cleaned_words(lines, value).agg(F.count_distinct("word").cast("bigint").alias("words"))


def file_keywords(lines: DataFrame, file_name: str = "file_name", value: str = "value", k: int = 10) -> DataFrame:
    """The ``k`` cleaned words that best tell each file from the others.

    A word scores its occurrences in the file times the logarithm of the number of files over
    the number of files that hold it, rounded to six decimals; ties go to the smaller word.
    Output ``(file_name, rank, word, occurrences, files, score)``; a file without words has no row.
    """
    counts = (cleaned_words(lines, value, [file_name]).groupBy(F.col(file_name).alias("file_name"), "word")
              .agg(F.count(F.lit(1)).alias("occurrences")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = counts.agg(F.count_distinct("file_name")).scalar()
    score = F.round(F.col("occurrences") * F.log(all_files / F.col("files")), 6)
    order = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("file_name", "rank", "word", "occurrences", "files", "score"))


def approx_vocabulary_size(lines: DataFrame, value: str = "value", lg_config_k: int = 14) -> DataFrame:
    """One row, ``approx_words``: a HyperLogLog sketch estimate of the distinct cleaned words.

    Each task builds a sketch and only the sketches are merged, so no shuffle carries the
    words themselves; with ``lg_config_k=14`` one relative standard error is about 0.8%.
    """
    return cleaned_words(lines, value).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k)).cast("bigint").alias("approx_words"))


def approx_frequent_words(lines: DataFrame, value: str = "value", support: float = 0.001) -> DataFrame:
    """Cleaned words whose count is at least ``support`` of all word occurrences.

    Counts are exact (partial aggregation, one shuffle); the total comes from a scalar
    subquery over the same counts, evaluated once and used as a literal in the filter.
    """
    counts = word_count_clean(lines, value)
    total = counts.agg(F.sum("count")).scalar()
    return (counts.where(F.col("count") >= F.lit(support) * total)
            .select("word", F.col("count").alias("approx_count")))


def prefix_word_total(counts: DataFrame, prefix: str = "a") -> DataFrame:
    """One row, ``total``: summed counts of words starting with ``prefix``; 0 when none do."""
    return (counts.where(F.col("word").startswith(prefix))
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total")))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, word, count)`` for the ``k`` most frequent words; ties go to the smaller word."""
    return top_k(counts, "count", "word", k)


def most_frequent_word(counts: DataFrame) -> DataFrame:
    """``(word, count)`` of the most frequent word; no row for an empty text."""
    return top_k(counts, "count", "word", 1).select("word", "count")
