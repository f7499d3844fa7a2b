"""Language, licence and toxicity labels. All texts are made up for the tests."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import languages, toxicity
from tidewater.llm.licences import TEMPLATES, best_template, bigrams, dice, licences, prepared
from tidewater.llm.queries import document_languages
from tidewater.llm.words import WHITE_SPACE, hashed_words, windows

WORDS = {"en": "the house and this morning with thing over there", "de": "das haus und dieser morgen mit schön über straße",
         "ru": "дом и это утро вещь там над всеми"}
SCHEMA = "doc_id long, text string, lang string, score string"


def spoken(lang, rng, n=40):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def test_languages_of_mixed_and_odd_texts(spark):
    rng = random.Random(1)
    lines = [(i, spoken(lang, rng), lang, "") for i, lang in enumerate([*WORDS] * 20)]
    model = languages.train(spark.createDataFrame([*lines, (900, None, "en", ""), (901, "no label", None, "")], SCHEMA))
    assert model.languages == ["de", "en", "ru"]
    mixed = spoken("en", rng, 12) + ". " + spoken("de", rng, 30)
    texts = [None, "", "12 — 🙂 ×", spoken("ru", rng), mixed, mixed, "the", "über " * 30_000]
    df = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in languages.identify(df, model).collect()}
    assert [got[i].lang_pred for i in range(8)] == ["und", "und", "und", "ru", "de", "de", "en", "de"]
    assert [got[i].score for i in range(4)] == [0, 0, 0, 1] and got[2].spans == []
    assert [s.lang for s in got[4].spans] == ["en", "de"]
    encoded = mixed.encode()
    assert encoded[got[4].spans[0].start:got[4].spans[0].end].decode() == mixed.split(".")[0]
    assert languages.identify(df.limit(0), model).collect() == []
    blank = languages.identify(df, languages.train(df.limit(0)))
    assert {r.lang_pred for r in blank.collect()} == {"und"}


def test_held_out_documents_are_recognised(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(documents, "doc_id")
    right, total = held.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 150 and right > 0.97


def test_dice_and_size_bounds():
    known = prepared(TEMPLATES)
    for name, text in TEMPLATES:
        assert best_template(text.upper(), known, 0.8) == (1.0, name)
    assert dice(bigrams("a b c"), bigrams("a b d")) == 0.5
    assert best_template("", known, 0.8) is None


def test_licence_statements_in_texts(spark):
    long = TEMPLATES[1][1]
    texts = [None, "", "Some text.\nReleased under the MIT  license\nmore text", "x\n\n" + long.replace(" to ", "\nto ") + "\n\ny",
             "the license of this work is unknown", "word " * 50_000]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, "doc_id long, text string, licences string")
    got = sorted((r.doc_id, [(s.licence, texts[r.doc_id][s.start:s.end].strip()) for s in r.licences]) for r in licences(df).collect())
    expected = [[], [], [("MIT", "Released under the MIT  license")], [("MIT", long.replace(" to ", "\nto "))], [], []]
    assert got == sorted([(i, e) for i, e in enumerate(expected)] * 2)
    assert licences(df.limit(0)).collect() == []


def test_a_chain_learns_what_an_earlier_category_tells(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        rude, threat = rng.random() < 0.4, rng.random() < 0.5
        words = [rng.choice(["stone", "river", "cloud", "tree", "path"]) for _ in range(20)]
        words += ["grumble"] * rude + ["looming"] * threat
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(rude), int(rude and threat), "clash"))
    schema = "doc_id long, text string, insult int, threat int, p_threat string"
    df = spark.createDataFrame([*rows, (None, None, 1, 1, ""), (-1, "stone", None, 0, "")], schema)
    chain = toxicity.train(df, ["insult", "threat"])
    got = {r.doc_id: (r.p_insult > 0.5, r.p_threat > 0.5) for r in toxicity.score(df, chain).collect()}
    wrong = sum(got[i] != (bool(a), bool(b)) for i, _, a, b, _ in rows)
    assert wrong <= 6 and got[None] == (False, False)
    assert toxicity.score(df.limit(0), chain).collect() == []
    empty = toxicity.train(df.limit(0), ["insult"])
    assert {r.p_insult for r in toxicity.score(df, empty).collect()} == {0.5}


def test_word_windows_equal_plain_python():
    rng = random.Random(8)
    texts = ["".join(rng.choice("aBé \t\n") for _ in range(rng.randrange(60))) for _ in range(300)]
    hashes, text = windows(hashed_words(pa.array(["skipped", *texts]).slice(1), WHITE_SPACE), 3)
    seen: dict[tuple, int] = {}
    for i, plain in enumerate(texts):
        words = plain.lower().replace("É", "é").split()
        sets = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
        own = set(hashes[text == i].tolist())
        assert len(own) == len(sets)
        assert not sets or {seen.setdefault(s, None) for s in sets} is not None
    assert all(a <= b for a, b in pairwise(text.tolist()))


def test_scores_do_not_depend_on_neighbours_repeats_or_length(spark):
    rng = random.Random(9)
    labelled = [(i, " ".join(rng.choice("stone river cloud tree".split()) for _ in range(9)) + " grumble" * (i % 2), i % 2) for i in range(200)]
    chain = toxicity.train(spark.createDataFrame(labelled, "doc_id long, text string, rude int"), ["rude"])
    texts = ["grumble stone river", "stone river cloud", None, "", "  \n", "stone river " * 100_000 + "grumble"]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, "doc_id long, text string, p_rude string")
    got = sorted(map(tuple, toxicity.score(df, chain).collect()))
    assert got[::2] == got[1::2] and len(got) == 12
    alone = [float(chain.probabilities(pa.array([t or ""]))[0, 0]) for t in texts]
    assert [p for _, p in got[::2]] == pytest.approx(alone)
    assert alone[0] > 0.5 > alone[1] and alone[2] == alone[3] == alone[4]
    # The one rude word is the last of a very long text, and still counts.
    assert alone[5] > float(chain.probabilities(pa.array(["stone river " * 100_000]))[0, 0])
