"""Word counts, vocabularies and token tables over the ``text_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import word_relations, words
from tidewater.operators.partitioning import spread
from tidewater.session import fresh_dir
from tidewater.sources.sinks import save_table
from tidewater.sources.text import scan_text
from tidewater.tables import read_table


def _lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    # Tokenising is the costly step: make sure it runs on every core.
    return spread(read_table(spark, data_dir, "text_lines").select(*(columns or ("value",))))


def count_distinct_words(spark: SparkSession, path: str) -> DataFrame:
    """Vocabulary size of the text files under ``path``, read line by line.

    Lines end at line feeds only, so a carriage return before one stays in the line, as it
    does in the stored table. Returns one row, ``vocabulary_size``.
    """
    return words.vocabulary_size(spread(scan_text(spark, path, keep_returns=True)))


def vocabulary_size_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size of each text file separately."""
    return words.vocabulary_size_per_file(_lines(spark, data_dir, "file_name", "value"))


def raw_word_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Saved ``(word, count)`` table of raw tokens, case and punctuation kept."""
    counts = words.word_count_raw(_lines(spark, data_dir))
    return save_table(counts, out or fresh_dir(spark, "raw_word_counts"))


def clean_word_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Saved ``(word, count)`` table of cleaned words."""
    counts = words.word_count_clean(_lines(spark, data_dir))
    return save_table(counts, out or fresh_dir(spark, "clean_word_counts"))


def most_frequent_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent cleaned word and its count."""
    return words.most_frequent_word(words.word_count_clean(_lines(spark, data_dir)))


def top_ten_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent cleaned words with rank and count."""
    return words.top_words(words.word_count_clean(_lines(spark, data_dir)), 10)


def prefix_word_total(spark: SparkSession, data_dir: str, prefix: str = "a") -> DataFrame:
    """Total occurrences of cleaned words starting with ``prefix``."""
    return words.prefix_word_total(words.word_count_clean(_lines(spark, data_dir)), prefix)


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, pos, word)`` for every raw token."""
    return words.line_tokens(_lines(spark, data_dir, "line_id", "value"))


def normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, value)`` with ``!,.`` removed and lowercased."""
    return words.normalize_lines(read_table(spark, data_dir, "text_lines"))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best characterise each text file: frequent in it, rare in the others."""
    return words.file_keywords(_lines(spark, data_dir, "file_name", "value"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct cleaned words."""
    return words.approx_vocabulary_size(_lines(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned words making up at least one in a thousand word occurrences."""
    return words.approx_frequent_words(_lines(spark, data_dir))


def clean_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct cleaned words."""
    return words.clean_vocabulary_size(_lines(spark, data_dir))


# Raw tokens of a line: split on single spaces, trailing empty pieces dropped.
def misspelled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare words that are one slip away from a much more frequent word, with that word."""
    return word_relations.misspelled_words(clean_word_counts(spark, data_dir))


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words that occur together more often than chance explains."""
    return word_relations.word_pairs(_lines(spark, data_dir))


_RAW_TOKENS = """CASE WHEN {v} = '' THEN ['']
            WHEN rtrim({v}, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim({v}, ' '), ' ') END"""

# Cleaned words of a line: junk deleted, lowercased, split on whitespace runs, empties dropped.
_CLEAN_WORDS = r"""list_filter(regexp_split_to_array(
            lower(regexp_replace({v}, '[^\p{{L}}\p{{Nd}}\p{{No}} \t\n\r\x0B\f]', '', 'g')),
            '[ \t\n\r\x0B\f]+'), lambda w: w <> '')"""

_CLEAN_COUNTS = f"""SELECT word, count(*)::BIGINT AS count
    FROM (SELECT unnest({_CLEAN_WORDS.format(v='value')}) AS word FROM text_lines)
    GROUP BY word"""

_VOCAB_TOKENS = _RAW_TOKENS.format(v="lower(regexp_replace(value, '[!,.]', '', 'g'))")

VOCABULARY_SIZE_SQL = f"""
SELECT count(DISTINCT word)::BIGINT AS vocabulary_size
FROM (SELECT unnest({_VOCAB_TOKENS}) AS word FROM text_lines)
"""

VOCABULARY_SIZE_PER_FILE_SQL = f"""
SELECT file_name, count(DISTINCT word)::BIGINT AS vocabulary_size
FROM (SELECT file_name, unnest(CASE WHEN len(t) = 0 THEN [NULL] ELSE t END) AS word
      FROM (SELECT file_name, {_VOCAB_TOKENS} AS t FROM text_lines))
GROUP BY file_name
"""

RAW_WORD_COUNTS_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_RAW_TOKENS.format(v='value')}) AS word FROM text_lines)
GROUP BY word
"""

CLEAN_WORD_COUNTS_SQL = _CLEAN_COUNTS

MOST_FREQUENT_WORD_SQL = f"""
SELECT word, count FROM ({_CLEAN_COUNTS}) ORDER BY count DESC, word LIMIT 1
"""

TOP_TEN_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM ({_CLEAN_COUNTS}) ORDER BY count DESC, word LIMIT 10
"""

PREFIX_WORD_TOTAL_SQL = f"""
SELECT coalesce(sum(count), 0)::BIGINT AS total FROM ({_CLEAN_COUNTS}) WHERE starts_with(word, 'a')
"""

LINE_TOKENS_SQL = f"""
SELECT line_id, unnest(range(1, len(t) + 1))::INTEGER AS pos, unnest(t) AS word
FROM (SELECT line_id, {_RAW_TOKENS.format(v='value')} AS t FROM text_lines)
"""

NORMALIZED_LINES_SQL = """
SELECT line_id, lower(regexp_replace(value, '[!,.]', '', 'g')) AS value FROM text_lines
"""

CLEAN_VOCABULARY_SIZE_SQL = f"""
SELECT count(*)::BIGINT AS words FROM ({_CLEAN_COUNTS})
"""

APPROX_FREQUENT_WORDS_SQL = f"""
WITH c AS ({_CLEAN_COUNTS})
SELECT word, count AS approx_count FROM c WHERE count >= 0.001 * (SELECT sum(count) FROM c)
"""

FILE_KEYWORDS_SQL = f"""
WITH c AS (SELECT file_name, word, count(*)::BIGINT AS occurrences
           FROM (SELECT file_name, unnest({_CLEAN_WORDS.format(v='value')}) AS word FROM text_lines)
           GROUP BY file_name, word),
     s AS (SELECT *, round(occurrences * ln((SELECT count(DISTINCT file_name) FROM c) / files), 6) AS score
           FROM c JOIN (SELECT word, count(*)::BIGINT AS files FROM c GROUP BY word) USING (word))
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word))::INTEGER AS rank,
       word, occurrences, files, score
FROM s QUALIFY rank <= 10
"""

WORD_PAIRS_SQL = f"""
WITH w AS (SELECT {_CLEAN_WORDS.format(v='value')} AS w FROM text_lines),
     p AS (SELECT unnest(list_zip(w[1:-2], w[2:])) AS p FROM w WHERE len(w) > 1),
     c AS (SELECT p[1] AS a, p[2] AS b, count(*)::DOUBLE AS o FROM p GROUP BY ALL),
     m AS (SELECT *, sum(o) OVER (PARTITION BY a) AS s, sum(o) OVER (PARTITION BY b) AS e, sum(o) OVER () AS n FROM c),
     g AS (SELECT *, 2 * (o * ln(o * n / (s * e)) + CASE WHEN s > o THEN (s - o) * ln((s - o) * n / (s * (n - e))) ELSE 0 END
                          + CASE WHEN e > o THEN (e - o) * ln((e - o) * n / ((n - s) * e)) ELSE 0 END
                          + CASE WHEN n - s - e + o > 0 THEN (n - s - e + o) * ln((n - s - e + o) * n / ((n - s) * (n - e))) ELSE 0 END) AS score FROM m)
SELECT a AS first_word, b AS second_word, o::BIGINT AS occurrences, s * e / n AS expected, score
FROM g WHERE o >= 5 AND o > s * e / n AND score >= 10.83
"""
