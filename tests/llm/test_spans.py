"""Personal data and secrets against the patterns themselves. All identifiers are made up."""

import random
import re

from tidewater.llm import pii, secret_scan
from tidewater.llm.secret_scan import RULES, Index, secrets, trigram_query

SCHEMA = "doc_id long, text string, spans string"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    total = 0
    for i, d in enumerate(reversed(number)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def spans_by_pattern(text):
    yield "email", [m.span() for m in EMAIL.finditer(text)]
    yield "ip", [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
    yield "card", [m.span() for m in CARD.finditer(text) if 14 <= len(digits(m.group())) <= 19 and luhn(digits(m.group()))]
    yield "phone", [m.span() for m in PHONE.finditer(text) if 10 <= len(digits(m.group())) <= 15]


def test_plain_identifiers_equal_the_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("a1@.-+ b_9é") if rng.random() < 0.5 else rng.choice("0123456789 +-.") for _ in range(rng.randrange(50)))
        for kind, spans in spans_by_pattern(text):
            assert list(pii.DETECTORS[kind](text)) == spans, (kind, text)


def test_disguised_identifiers_map_back_to_the_source():
    cases = {
        "write jo.hn (at) mail [dot] example dot com now": ("email", "jo.hn (at) mail [dot] example dot com"),
        "john at example dot com": ("email", "john at example dot com"),
        "john at mail.example dot com": ("email", "john at mail.example dot com"),
        "ask john {at} example.com": ("email", "john {at} example.com"),
        "call plus four nine one five one two three four five six seven, ok": ("phone", "plus four nine one five one two three four five six seven"),
        "x ｊohn@exаmple.com": ("email", "ｊohn@exаmple.com"),
        "pay four two 42 four two 4242 4242 4242.": ("card", "four two 42 four two 4242 4242 4242"),
    }
    for text, (kind, source) in cases.items():
        assert [(k, text[a:b], plain) for k, a, b, plain in pii.find(text)] == [(kind, source, False)]
    assert pii.find("we met at noon, one or two of us, and put a dot there") == []
    assert pii.find("put a dot there and look at example.com") == []


def test_disguised_identifiers_may_hold_plain_ones():
    text = "ask jane [dot] doe@example.com now"
    assert [(text[a:b], plain) for _, a, b, plain in pii.find(text)] == [("doe@example.com", True), ("jane [dot] doe@example.com", False)]
    assert pii.mask(text) == "ask [email] now"


def test_long_runs_take_linear_time():
    text = "(at)" + " " * 500_000 + "dot " + "a@b.cd one two " * 5_000
    assert len(pii.find(text)) == 5_000


def test_odd_rows_and_masking(spark):
    texts = [None, "", "é a@b.de 10.0.0.1", "é a@b.de 10.0.0.1", "1" * 50_000, "a" * 50_000 + "@"]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "x@y.zz", "")], SCHEMA)
    found = pii.personal_data(df).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found}
    assert spans == {0: [], 1: [], 2: [("email", 2, 8), ("ip", 9, 17)], 3: [("email", 2, 8), ("ip", 9, 17)], 4: [], 5: [], None: [("email", 0, 6)]}
    masked = {r.doc_id: r for r in pii.masked(df).collect()}
    assert masked[2].text == "é [email] [ip]" and masked[0].text is None and masked[1].text == "" and masked[5].text == texts[5]
    assert {r.spans for r in masked.values()} == {"clash", ""}
    assert pii.mask("mail +49 151 2345678@web.de, thanks") == "mail [phone], thanks"
    assert pii.personal_data(df.limit(0)).collect() == []


def test_trigram_queries_never_rule_out_a_match():
    import pyarrow as pa
    rng = random.Random(5)
    parts = ["password", "PassWd", "api_key", "apikey", "token", "AKIA", "ABCDEFGHIJKLMNOP1234", '"', "'", " ", "=", ":", "abc123", "deadbeef" * 4,
             "ghp_" + "a" * 36, "xoxb-" + "1" * 12, "-----BEGIN RSA PRIVATE KEY-----", "é"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(7))) for _ in range(3_000)]
    able = Index([trigram_query(r.pattern) for r in RULES]).candidates(pa.array(texts))
    for rule, mask in zip(RULES, able, strict=True):
        assert all(mask[i] for i, t in enumerate(texts) if rule.compiled().search(t))
    assert trigram_query(r"[0-9a-f]+") == [] and trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]
    assert sum(able[0]) < len(texts)


def test_repeated_beginnings_of_a_token_take_linear_time():
    rule = next(r for r in RULES if r.kind == "web_token")
    token = "eyJ" + "a" * 9 + ".eyJ" + "b" * 9 + ".c"  # made up for the test
    text = "eyJ" * 300_000 + " " + token
    assert [m.group() for m in rule.compiled().finditer(text)] == [token]


def test_secrets_equal_the_patterns_and_odd_rows(spark):
    texts = [None, "", 'é Token = "abcdef" token=abc', "AKIA" + "Q" * 16 + " AKIAQ", "x" + "0a" * 12 + " 0a0a", "0" * 50_000]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, SCHEMA)
    found = sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in secrets(df).collect())
    expected = [[], [], [("assign", 2, 17)], [("access", 0, 20)], [("hex", 1, 25)], [("hex", 0, 50_000)]]
    assert found == sorted([(i, s) for i, s in enumerate(expected)] * 2)
    assert secrets(df.limit(0)).collect() == []
    assert [r.kind for r in secret_scan.RULES if r.plain] == ["assign", "access", "hex"]
