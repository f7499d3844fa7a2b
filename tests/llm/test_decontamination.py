"""Benchmark passages in texts, as they are and re-parameterised. All texts are made up."""

import random

from tidewater.llm.decontamination import contaminated, enough, passage_items

ITEM = "In the morning Tom buys 12 apples for 3 dollars each and gives 12 of them to his friend Anna before walking 5 km home"
OTHER = "which of these rivers crosses the old border twice before it reaches the sea"
SCHEMA = "doc_id long, text string, item_id string"


def test_copies_and_re_parameterised_questions(spark):
    items = spark.createDataFrame([(1, ITEM), (2, OTHER), (3, None), (4, "short"), (5, "1 2 3 4 5 6 7 8 9"), (1, ITEM)], "item_id long, text string")
    changed = ITEM.replace("12", "40").replace("3 dollars", "9 euros").replace("Tom", "Max").replace("km", "miles")
    mixed = ITEM.replace("buys 12", "buys 40")
    texts = [None, "", "some words " * 3 + ITEM + " and more", "x " + changed, "y y " + mixed, OTHER.upper() + "!", OTHER[:30],
             "9 8 7 6 5 4 3 2 1 0 1 2 3 4", "word " * 40_000]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2 + [(None, ITEM, "")], SCHEMA)
    got = sorted((r.doc_id, r.item_id, r.exact) for r in contaminated(df, items).collect())
    assert got == [(2, 1, True), (3, 1, False), (4, 1, False), (5, 2, True)]
    assert contaminated(df.limit(0), items).collect() == [] == contaminated(df, items.limit(0)).collect()


def found(spark, texts, items):
    df, benchmark = (spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string") for rows, name in ((texts, "doc_id"), (items, "item_id")))
    return contaminated(df, benchmark)


def test_verbatim_passages_count_whatever_else_is_alike(spark):
    item = "A train travels at 60 km per hour for 3 hours and a second train travels at 80 km per hour"
    rows = found(spark, [item, item + " or else " + item.replace("60", "70")], [item]).collect()
    assert sorted((r.doc_id, r.exact) for r in rows) == [(0, True), (1, True)]


def test_short_items_are_found_at_every_place(spark):
    items = ["name the three longest rivers that cross the old border", "what is the capital of France?"]
    texts = ["so " * n + item + " and so on" for item in items for n in range(7)]
    assert sorted((r.doc_id, r.item_id) for r in found(spark, texts, items).collect()) == [(i, i // 7) for i in range(14)]


def test_names_may_open_a_sentence(spark):
    item = "Tom has 12 apples and gives 5 to his sister."
    assert [r.exact for r in found(spark, ["Max has 9 apples and gives 4 to his sister."], [item]).collect()] == [False]


def test_a_stock_phrase_is_not_enough(spark):
    items = ["In 1998 the City of Paris was chosen for a large fair", "Which of the following is the best way to cross a river in the winter?", "what is the capital of France?"]
    texts = ["In 2019 the University of Oxford was chosen", "Which of the following is the best soup?", "x " + items[1], "y " + items[2], "z " + items[0].replace("Paris", "Rome")]
    rows = found(spark, texts, items)
    assert {r.doc_id for r in rows.collect()} == {0, 1, 2, 3, 4}
    assert {r.doc_id for r in enough(rows).collect()} == {2, 3, 4}


def test_items_that_share_a_passage_stand_under_one(spark):
    shared = "every lamp along the quiet harbour road was lit before the last ferry came in"
    items = [f"{shared} and number {w} was new" for w in ("apple", "grape", "melon", "peach", "plum")]
    texts = [f"once {shared} they say" for _ in range(30)] + [items[3]]
    df, benchmark = (spark.createDataFrame(list(enumerate(t)), f"{n} long, text string") for t, n in ((texts, "doc_id"), (items, "item_id")))
    rows = contaminated(df, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.n_items) for r in rows) == [*((i, 0, 5) for i in range(31)), (30, 3, 1)]
    members = passage_items(benchmark).collect()
    for r in rows:
        assert len({m.item_id for m in members if m.passage == r.passage}) == r.n_items
    assert enough(contaminated(df, benchmark)).select("doc_id").distinct().count() == 31


def test_an_item_made_of_shared_passages_is_found_as_a_whole(spark):
    a, b = "every lamp along the quiet harbour road was lit", "before the last ferry came in from the islands"
    items = [f"{a} {b}", f"{a} while nobody in the whole town was awake to see it", f"they had all gone home to sleep {b}"]
    got = {(r.doc_id, r.item_id) for r in enough(found(spark, [f"once {a} {b} they say", f"{b} and then {a}", a], items)).collect()}
    assert got == {(0, 0), (1, 0)}


def test_passages_of_several_items_together_make_an_item(spark):
    a, b, c = "one grey heron stood beside our small wooden boat", "when seven loud geese flew over that frozen lake", "so nobody heard how this thin ice began cracking"
    items = [f"{a} {b} {c}", f"{a} {b}", f"{b} {c}", f"{a} today", f"{b} today", f"{c} today"]
    rows = found(spark, [f"{a} x {b} y {c}"], items)
    got = {(r.item_id, r.n_items, r.n_words) for r in enough(rows).collect()}
    assert {(0, 1, 27), (1, 1, 18), (2, 1, 18)} <= got


def test_questions_that_differ_in_their_numbers_are_all_found(spark):
    items = ["Tom has 3 apples and buys 3 pears for his aunt", "Max has 4 apples and buys 5 pears for his aunt", "Eve has 6 apples and buys 7 pears for his aunt"]
    df, benchmark = (spark.createDataFrame(list(enumerate(t)), f"{n} long, text string") for t, n in ((items, "doc_id"), (items, "item_id")))
    rows = enough(contaminated(df, benchmark)).select("doc_id", "passage").join(passage_items(benchmark), "passage")
    assert {(r.doc_id, r.item_id) for r in rows.collect()} == {(d, i) for d in range(3) for i in range(3)}


def test_one_value_for_two_does_not_hide_a_copy(spark):
    items = ["Tom has 3 apples and buys 3 pears for his aunt",
             "The old ship left the port at dawn with forty men. The new captain kept her course until the storm."]
    texts = ["Max has 4 apples and buys 5 pears for his aunt", items[1].replace(". The", ". A")]
    rows = found(spark, texts, items)
    assert sorted((r.doc_id, r.item_id) for r in enough(rows).collect()) == [(0, 0), (1, 1)]


def test_short_items_need_the_words_asked_for(spark):
    rows = found(spark, ["it is the capital of Peru today"], ["the capital of Peru"])
    assert rows.count() == 1 and enough(rows).count() == 0 and enough(rows, least_words=4).count() == 1


WORDS = "lamp road ship storm port dawn captain apple river field stone wood glass bread cloud".split()


def test_changed_slots_equal_comparing_all_windows(spark):
    rng = random.Random(4)

    def sentence(n):
        return [rng.choice([*WORDS, *WORDS, "Tom", "Anna", "12", "7"]) for _ in range(n)]

    def slot(word):
        return word[0].isupper() or word.isdigit()

    items = [sentence(rng.randrange(7, 25)) for _ in range(12)]
    texts = [sentence(5) + [rng.choice(["Max", "Eve", "12", "95"]) if slot(w) and rng.random() < 0.5 else w for w in rng.choice(items)[rng.randrange(5):]] + sentence(4)
             for _ in range(60)]

    def windows(words, keep):
        runs = [words[i:i + 7] for i in range(len(words) - 6)]
        return {tuple(w if keep or not slot(w) else "" for w in run) for run in runs if keep or 4 <= sum(not slot(w) for w in run) < 7}

    same, alike = ({(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if windows(t, keep) & windows(item, keep)} for keep in (True, False))
    got = {(r.doc_id, r.item_id) for r in found(spark, [" ".join(t) for t in texts], [" ".join(t) for t in items]).collect()}
    assert same <= got <= same | alike and len(got) > len(same)
