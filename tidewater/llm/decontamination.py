"""Benchmark questions in training texts, also with other numbers, names or units.

Texts and benchmark items are cut into words in two ways: as they are, and with placeholders for
numbers, names and units. Windows of words are joined by hash, at every word of both. Windows that
the same items have make a passage, which stands under the first of these items: a text meets
the passage once, however many items share it. An item may be made of several passages. Where a text
meets more than one of them, they are put together again, so the item counts as a whole.

What a text shares with a passage is grouped by how far the two are shifted against each other, so
each word of the text meets the one word that stands in its place. Windows with the item's own
values count in any case. The others count if most values of the original stand for
one value each in the copy. Everything is built-in functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.graphs import saved

WINDOW = 7
LEAST_WORDS = 4  # of a window, besides placeholders: else lists of numbers would match each other
LONG_RUN = 13
_LETTER = r"[a-z\p{L}\p{M}]"
# Common words that open sentences: capital letters do not make them names.
_OPENERS = ("A|An|And|Are|As|At|But|By|Can|Do|Does|Each|Every|Find|For|From|He|Her|His|How|I|If|In|Is|It|Its|My|No|Not|Of|On|One|Or|Our|"
            "She|So|Some|That|The|Their|Then|There|These|They|This|Those|To|Two|Was|We|Were|What|When|Where|Which|While|Who|Why|With|You|Your")
_NAME = rf"(?=\p{{Lu}})(?!(?:{_OPENERS})(?!{_LETTER}))\p{{Lu}}\p{{Ll}}*+(?!{_LETTER})"
_NUMBER = r"\d++(?:[.,:/]\d++)*+"
_UNITS = ("km|cm|mm|m|kg|mg|g|lb|oz|l|ml|s|ms|min|h|seconds?|minutes?|hours?|days?|weeks?|months?|years?|"
          "miles?|feet|inch(?:es)?|met(?:er|re)s?|lit(?:er|re)s?|dollars?|euros?|cents?|percent|USD|EUR")
_UNIT = rf"(?:{_UNITS})(?!{_LETTER}|\d)"
_SIGN = r"[%€$](?<=\d\s?.)|°[CcFf](?<=\d\s?..)(?![\p{L}\p{M}\d])"
_WORD = rf"{_LETTER}++|{_NUMBER}|{_SIGN}"
# The same words, but only ordinary ones are in the group: it is empty for names, numbers and units.
_ORDINARY = rf"{_NAME}|{_NUMBER}|{_SIGN}|(?=[a-zEU]){_UNIT}(?<=\d\s?{_LETTER}{{1,7}})|({_LETTER}++)"


def _worded(df: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """A row for each text: hashes of its lower-case words as they are (``said``) and with 0 for placeholders (``form``)."""
    said = F.regexp_extract_all(F.lower(text_col), F.lit(_WORD), F.lit(0))
    form = F.split(F.lower(F.array_join(F.regexp_extract_all(text_col, F.lit(_ORDINARY), F.lit(1)), " ")), " ")
    return df.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias(name), F.transform(said, lambda w: F.xxhash64(w)).alias("said"),
        F.transform(form, lambda w: F.when(w == "", F.lit(0).cast("bigint")).otherwise(F.xxhash64(w))).alias("form"))


def _windows(worded: DataFrame, size: Column, *others: str) -> DataFrame:
    """Up to two rows for each run of ``size`` words: with the hash of the words as they are and, if there is
    a placeholder, with that of their form. ``values`` has what stands in the window."""
    each = worded.select("*", F.explode(F.sequence(F.lit(1), F.greatest(F.size("said") - size + 1, F.lit(1)))).alias("place"))
    said, form = (F.slice(words, F.col("place"), size) for words in ("said", "form"))
    hashes = F.array(F.struct(F.xxhash64(said).alias("hash"), F.lit(True).alias("own"), F.lit(None).cast("array<bigint>").alias("values")),
                     F.when(F.array_contains(form, F.lit(0).cast("bigint")), F.struct(F.xxhash64(form, F.lit(1)).alias("hash"), F.lit(False).alias("own"), said.alias("values"))))
    return each.where(F.size("said") >= size).select(*others, "place", form.alias("form"), F.explode(hashes).alias("window")).where(
        "window IS NOT NULL").select(*others, "place", "form", "window.*")


def _item_windows(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every window of every item, with the item's length; of equal windows of one item the first.

    ``slots`` tells for each placeholder how far away the item has the same value for the first time. Where it
    is the same for two items, they stand for the same changes of values, whatever their own values are."""
    worded = _worded(benchmark, id_col, text_col, "item").withColumn("length", F.size("said"))
    each = _windows(worded.withColumn("size", F.least("length", F.lit(WINDOW))), F.col("size"), "item", "length", "size", "said")
    ordinary = F.size(F.array_remove("form", F.lit(0).cast("bigint")))
    slots = F.transform("values", lambda v, i: F.when(F.get("form", i) == 0, F.array_position("said", v) - F.col("place")))
    return each.where(ordinary >= F.when(F.col("own"), 1).otherwise(LEAST_WORDS)).withColumn("slots", F.coalesce(slots, F.array().cast("array<bigint>"))).groupBy(
        "hash", "own", "item").agg(F.min(F.struct("place", "form", "values", "slots")).alias("first"), F.min("length").alias("length"), F.min("size").alias("size")).select(
        "*", "first.slots")


def _mix(*columns: str) -> Column:
    """One number for a set of rows, in whatever order they come."""
    return F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))


def _passages(windows: DataFrame) -> DataFrame:
    """``windows`` by hash, each with the passage it belongs to: one for each set of items that share windows."""
    shared = windows.groupBy("hash", "own", "slots").agg(
        F.min(F.struct("item", "first")).alias("shown"), F.count("*").alias("items"), F.min("length").alias("length"), F.min("size").alias("size"),
        _mix("item").alias("mix"), F.min("first.values").eqNullSafe(F.max("first.values")).alias("one_wording"))
    return shared.select("hash", "own", "slots", F.xxhash64("shown.item", "items", "mix").alias("passage"), F.col("shown.item").alias("item"), "items", "length", "size",
                         "one_wording", F.col("shown.first").alias("first"))


def _whole_items(windows: DataFrame) -> DataFrame:
    """``(item_id, passage, item, items, length)``: the passage that stands for an item as a whole, with the first of the items that have the same windows."""
    each = windows.groupBy("item").agg(_mix("hash", "own").alias("words"), F.min("length").alias("length"))
    same = each.groupBy("words").agg(F.min("item").alias("item"), F.count("*").alias("items"), F.min("length").alias("length"), _mix("item").alias("mix"))
    return each.select("words", F.col("item").alias("item_id")).join(same, "words").select(
        "item_id", F.xxhash64("item", "items", "mix").alias("passage"), "item", "items", "length")


def _parts(windows: DataFrame, passages: DataFrame) -> DataFrame:
    """``(passage, item_id)``: the passages that each item is made of."""
    return windows.join(passages.select("hash", "own", "slots", "passage"), ["hash", "own", "slots"]).select("passage", windows.item.alias("item_id")).distinct()


def passage_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(passage, item_id)``: all items that hold each passage reported by ``contaminated``."""
    windows = _item_windows(benchmark, id_col, text_col)
    return _parts(windows, _passages(windows)).union(_whole_items(windows).select("passage", "item_id")).distinct()


def _covered(windows: str) -> Column:
    """How many of the item's words are in the windows that start at these places."""
    size = F.least("length", F.lit(WINDOW))
    return F.size(F.array_distinct(F.flatten(F.transform(windows, lambda at: F.sequence(at, at + size - 1)))))


def _counted(met: DataFrame) -> DataFrame:
    """What each text has of each passage, from the windows both have (``first`` is the item's, the others are the text's)."""
    slots = F.filter(F.arrays_zip(F.col("first.form").alias("form"), F.col("first.values").alias("of_item"), F.col("values").alias("of_text")), lambda s: s["form"] == 0)
    key = ["doc", "passage", "item", "items", "length"]
    met = met.select(*key, (F.col("place") - F.col("first.place")).alias("shift"),
                     F.when(F.col("own"), F.col("first.place")).alias("own"), F.when(~F.col("own"), F.col("first.place")).alias("other"),
                     F.when(~F.col("own"), F.transform(slots, lambda s: F.struct(s["of_item"].alias("of_item"), s["of_text"].alias("of_text")))).alias("values"))
    aligned = met.groupBy(*key, "shift").agg(
        F.collect_set("own").alias("own"), F.collect_set("other").alias("other"), F.array_distinct(F.flatten(F.collect_set("values"))).alias("values"))
    # A value of the item may by chance stand for two in the copy; most values must not.
    different = F.size(F.array_distinct(F.col("values.of_item")))
    consistent = 2 * (F.size("values") - different) <= different
    windows = F.concat("own", F.when(consistent, F.col("other")).otherwise(F.slice("other", 1, 0)))
    by_item = aligned.withColumn("windows", windows).where(F.size("windows") > 0).groupBy(*key).agg(
        F.array_distinct(F.flatten(F.collect_set("windows"))).alias("windows"), F.max(_covered("windows")).alias("run"),
        F.flatten(F.collect_set("own")).alias("own"))
    return by_item.select(
        "doc", F.col("item").alias("item_id"), "passage", F.col("items").alias("n_items"), F.size("windows").cast("bigint").alias("n_windows"),
        (F.size(F.array_except("windows", "own")) == 0).alias("exact"), _covered("windows").alias("n_words"), "run", "length")


def _put_together(by_passage: DataFrame, found: DataFrame, windows: DataFrame, parts: DataFrame) -> DataFrame:
    """Rows for whole items of which a text meets several passages.

    An item has one if the text meets words that only this item has, or if the passages suffice together
    and none of them is a long run, which tells of all its items already."""
    whole = _whole_items(windows).where("item_id = item")
    # Texts that meet the same passages have the same items in question.
    texts = by_passage.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("passage", (F.col("run") >= LONG_RUN).alias("long")))).alias("met"))
    texts = saved(texts.where(F.size("met") > 1).select("doc", "met", F.xxhash64("met").alias("key")), "texts")
    met = texts.groupBy("key").agg(F.first("met").alias("met")).select("key", F.inline("met"))
    asked = met.join(parts, "passage").join(whole.select("item_id", F.col("passage").alias("whole")), "item_id").groupBy("key", "item_id").agg(
        F.count("*").alias("n"), F.bool_or("long").alias("long"), F.bool_or(F.col("passage") == F.col("whole")).alias("alone"))
    pairs = texts.select("doc", "key").join(asked.where("n > 1 AND (alone OR NOT long)"), "key").select("doc", "item_id", "alone")
    wanted = pairs.join(whole, "item_id").join(windows.select(F.col("item").alias("item_id"), "hash", "own", "first"), "item_id")
    rows = _counted(found.join(wanted, ["doc", "hash", "own"]).where(F.col("own") | ~F.col("values").eqNullSafe(F.col("first.values"))))
    rows = rows.join(pairs, ["doc", "item_id"])
    return rows.where("alone").unionByName(enough(rows.where("NOT alone"), 0)).drop("alone")


def contaminated(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id_col, item_id, passage, n_items, n_windows, exact, n_words, run, length)``: texts that hold at least one
    window of a benchmark item, or the whole of an item that is shorter than a window.

    Items that share windows share a passage: the text has one row for it, with the first of its ``n_items``
    items; ``passage_items`` lists the others. An item of which the text has several passages has a row of its own, with
    all of them. ``exact`` tells that the text has each of these windows with the values that all these items have.
    ``n_words`` words of the item are found, ``run`` of them at most without a word put in or left out
    between them. ``length`` is that of the shortest item with the passage. One window may be a stock phrase; see
    ``enough``. Null texts and items have no rows; nor have those without id. Rows with the same id count as one text.
    Other columns are left out.
    """
    windows = saved(_item_windows(benchmark, item_id_col, item_text_col), "items")
    wanted = saved(_passages(windows), "benchmark")
    sizes = [r["size"] for r in wanted.select("size").distinct().collect()] or [WINDOW]  # at most WINDOW numbers
    worded = _worded(df, id_col, text_col, "doc").select("*", F.explode(F.array(*map(F.lit, sorted(sizes)))).alias("size"))
    found = _windows(worded, F.col("size"), "doc").drop("form")
    # The passages' windows are a saved table, so Spark knows their size when it picks the join.
    # Where a text has the values of all these items, its form tells nothing new.
    met = found.join(wanted, ["hash", "own"]).where(F.col("own") | ~F.col("one_wording") | ~F.col("values").eqNullSafe(F.col("first.values")))
    parts = _parts(windows, wanted)
    several = parts.groupBy("item_id").count().where("count > 1")
    if several.isEmpty():
        return _counted(met).withColumnRenamed("doc", id_col)
    by_passage = saved(_counted(met), "passages")
    together = saved(_put_together(by_passage, found, windows, parts.join(several, "item_id", "left_semi")), "together")
    rows = by_passage.join(together, ["doc", "passage"], "left_anti").unionByName(together)
    return rows.withColumnRenamed("doc", id_col)


def enough(found: DataFrame, least_words: int = 5) -> DataFrame:
    """The rows of ``contaminated`` that a stock phrase does not explain: a long run of the item's words,
    or most of the item, which takes more than one window unless the item is no longer than that.

    Items of fewer than ``least_words`` words never suffice: clean texts hold such phrases too.
    """
    most = F.greatest(F.ceil(F.col("length") * 0.8), F.least("length", F.lit(WINDOW + 1)), F.lit(least_words))
    return found.where((F.col("run") >= LONG_RUN) | (F.col("n_words") >= most))
