import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import rows
from tidewater.functions.text import space_split, strip_marks_lower
from tidewater.operators import words
from tidewater.plans.text import count_distinct_words


def java_split(line: str) -> list[str]:
    """Model of String.split(" "): split on every space, then drop trailing empty pieces."""
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def split_all(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = df.select("i", space_split(F.col("value")).alias("t")).orderBy("i").collect()
    return [r.t for r in got]


def test_space_split_follows_the_classic_rule(spark):
    lines = ["", " ", "a ", " a", "a  b", "a b  ", "   ", "a\tb c", "x\r", "é é", "a,b. c!"]
    assert split_all(spark, lines) == [java_split(v) for v in lines]
    assert split_all(spark, ["", " ", "a ", " a", "a  b"]) == [[""], [], ["a"], ["", "a"], ["a", "", "b"]]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t\r.é", max_size=8), min_size=1, max_size=20))
def test_space_split_matches_model_on_random_lines(spark, lines):
    assert split_all(spark, lines) == [java_split(v) for v in lines]


def test_strip_marks_lower_changes_only_marks_and_case(spark):
    df = spark.createDataFrame([("Hello, World! Ünï.;\t\r",)], "value string")
    assert df.select(strip_marks_lower(F.col("value"))).first()[0] == "hello world ünï;\t\r"


def test_clean_words_drop_junk_and_fold_case(spark):
    # Made-up line: an apostrophe, a combining accent, digits, a superscript and a Roman numeral letter.
    df = spark.createDataFrame([("Bob's  CAFÉ, 42x² Ⅷ -- \t Ünï",)], "value string")
    assert [r.word for r in words.cleaned_words(df).collect()] == ["bobs", "cafe", "42x²", "ünï"]


def test_word_counts_sum_to_token_count(spark):
    lines = ["a b a", "", "  ", "B b", " lead", "trail  "]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    counts = dict(rows(words.word_count_raw(df)))
    assert sum(counts.values()) == sum(len(java_split(v)) for v in lines)
    assert counts[""] == 2 and counts["b"] == 2 and counts["B"] == 1


def test_vocabulary_counts_the_empty_token(spark):
    df = spark.createDataFrame([("Sed, sed. SED!",), ("",), ("   ",)], "value string")
    assert rows(words.vocabulary_size(df)) == [(2,)]


def test_vocabulary_per_file_reports_files_without_tokens(spark):
    df = spark.createDataFrame([("f1", "a b"), ("f1", "A"), ("f2", "   "), ("f3", "")],
                               "file_name string, value string")
    assert sorted(rows(words.vocabulary_size_per_file(df))) == [("f1", 2), ("f2", 0), ("f3", 1)]


def test_count_distinct_words_reads_files(spark, tmp_path):
    folder = tmp_path / "text"
    folder.mkdir()
    (folder / "one.txt").write_bytes(b"Alpha beta,\r\n\nalpha!\n")
    (folder / "empty.txt").write_bytes(b"")
    # Tokens: "alpha", "beta\r" (the carriage return stays in the line), "" and "alpha" again.
    assert rows(count_distinct_words(spark, str(folder))) == [(3,)]


def test_count_distinct_words_of_empty_file_is_zero(spark, tmp_path):
    (tmp_path / "empty.txt").write_bytes(b"")
    assert rows(count_distinct_words(spark, str(tmp_path / "empty.txt"))) == [(0,)]


def test_count_distinct_words_needs_a_path(spark):
    import pytest
    with pytest.raises(ValueError):
        count_distinct_words(spark, None)


def test_top_words_breaks_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "word string, count long")
    assert rows(words.top_words(counts, 3)) == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]
    assert rows(words.most_frequent_word(counts)) == [("c", 5)]
    assert rows(words.most_frequent_word(counts.limit(0))) == []


def test_prefix_total_is_zero_without_matches(spark):
    counts = spark.createDataFrame([("apple", 2), ("ant", 3), ("ábc", 7)], "word string, count long")
    assert rows(words.prefix_word_total(counts)) == [(5,)]
    assert rows(words.prefix_word_total(counts, "z")) == [(0,)]


def test_line_tokens_positions(spark):
    df = spark.createDataFrame([(1, " a  b "), (2, "   "), (3, "")], "line_id long, value string")
    assert sorted(rows(words.line_tokens(df))) == [(1, 1, ""), (1, 2, "a"), (1, 3, ""), (1, 4, "b"), (3, 1, "")]


def test_approximations_stay_within_bounds(spark):
    vocab = [f"w{i}" for i in range(3000)]
    lines = [" ".join(vocab[i:i + 30]) for i in range(0, 3000, 30)] + ["hot " * 50] * 4
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    exact = rows(words.clean_vocabulary_size(df))[0][0]
    approx = rows(words.approx_vocabulary_size(df))[0][0]
    assert exact == 3001 and abs(approx - exact) <= 0.05 * exact
    frequent = dict(rows(words.approx_frequent_words(df)))
    assert frequent == {"hot": 200}


def python_clean_words(line: str) -> list[str]:
    """Model of the cleaning rule with Python's Unicode categories."""
    import unicodedata
    keep = "".join(c for c in line if unicodedata.category(c)[0] == "L" or unicodedata.category(c) in ("Nd", "No")
                   or c in " \t\n\r\x0b\f")
    return [w for w in re.split("[ \t\n\r\x0b\f]+", keep.lower()) if w]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="aZé́'’-.,!? \t1²Ⅻ ß", max_size=12), min_size=1, max_size=15))
def test_clean_words_match_python_model(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = sorted((r.i, r.word) for r in words.cleaned_words(df, keep=["i"]).collect())
    assert got == sorted((i, w) for i, v in enumerate(lines) for w in python_clean_words(v))


def test_top_words_do_not_depend_on_partitioning(spark):
    lines = [f"w{i % 7} w{i % 3} x" for i in range(60)]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    first = rows(words.top_words(words.word_count_clean(df), 5))
    for parts in (1, 4, 9):
        assert rows(words.top_words(words.word_count_clean(df.repartition(parts)), 5)) == first


def test_word_pairs_are_counted_once(spark):
    from tidewater.operators.word_relations import word_pairs
    lines = spark.createDataFrame([("new york is big",)] * 6 + [("a big new day",)] * 6, "value string")
    found = word_pairs(lines)
    assert "split(" not in found._jdf.queryExecution().optimizedPlan().toString()  # the lines are not read again
    assert ("new", "york", 6) in {(r.first_word, r.second_word, r.occurrences) for r in found.collect()}
