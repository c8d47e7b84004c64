"""Personal data against plain pattern searches over the whole text. All names and numbers are made up for these tests."""

import hashlib
import random
import re

from tests.llm.rows import SCHEMA
from vitrine.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    total = 0
    for i, d in enumerate(reversed(number)):
        total += d if i % 2 == 0 else sum(map(int, str(2 * d)))
    return total % 10 == 0


def valid(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def plain_search(text):
    return sorted((m.start(), list(PATTERNS).index(k), k, m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0]))


def base(text):
    return [(s.start, s.order, s.kind, s.stop) for s in personal_data.find(text) if s.kind in PATTERNS]


def test_random_texts_match_plain_searches():
    rnd = random.Random(5)
    parts = ["a", "b.c", "@", ".", "@x.org", "1", "22", "255", "256", "0", "-", " ", "+", "+1 ", "(", ")", "é", "4111111111111111", "1.2.3.4", "%", "\n", "007.1.", "://"]
    found = 0
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 14)))
        assert base(text) == plain_search(text), text
        found += len(base(text))
    for _ in range(3_000):  # digits only, so that many numbers pass the card check
        text = "".join(rnd.choices("0123456789 -", weights=[9] * 10 + [2, 2], k=rnd.randint(10, 60)))
        assert base(text) == plain_search(text), text
        found += len(base(text))
    assert found > 5_000


def test_cued_items():
    def items(text):
        return [(s.kind, text[s.start : s.stop]) for s in personal_data.find(text)]

    assert items('é token = "9f14a7029c85" ok') == [("secret", "9f14a7029c85")]
    assert items("PASSWORD: hunter2hunter2") == [("secret", "hunter2hunter2")]
    assert items("the token = something_else and tokens of 12345678") == []
    assert items("see https://ann:pw@host.example/x") == [("login", "https://ann:pw@host.example"), ("email", "pw@host.example")]
    assert items("https://host.example/page") == []
    assert items("IBAN: DE89 3704 0044 0532 0130 00.") == [("account", "DE89 3704 0044 0532 0130 00")]
    assert items("IBAN: DE88 3704 0044 0532 0130 00.") == []
    assert items("on account of 1234567, account no. 12-345-67") == [("account", "12-345-67")]


def test_masking_keeps_the_rest():
    assert personal_data.mask("mail é.x.1@b.org, +1 (555) 010-9999!") == "mail é<email>, <phone>!"
    assert personal_data.mask("https://ann:pw@host.example/x") == "<login>/x"
    assert personal_data.mask("nothing here") == "nothing here"


def test_tables_with_odd_rows(spark):
    long = "word " * 50_000 + "x@y.org " + "1" * 20_000 + " 10.0.0.1"
    rows = [(1, "a@b.org", "en", "s", 7, "clash"), (1, "a@b.org", "en", "s", 7, None), (2, None, None, None, None, None),
            (3, "", "en", "s", 0, None), (None, "10.0.0.256 10.0.0.7", None, None, None, None), (4, long, "en", "s", 1, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(((r.doc_id, [(s.kind, s.start, s.stop) for s in r.spans]) for r in personal_data.personal_data(docs).collect()), key=str)
    expected = sorted(((r[0], [(k, a, b) for a, _, k, b in plain_search(r[1] or "")]) for r in rows), key=str)
    assert found == expected
    masked = personal_data.masked(docs)
    assert masked.schema == docs.schema
    assert sorted(str(r.text)[:20] for r in masked.collect()) == sorted(["<email>", "<email>", "None", "", "10.0.0.256 <ip>", long[:20]])
    assert personal_data.personal_data(docs.limit(0)).count() == 0


def test_every_document(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = personal_data.run_personal_data(spark, sf001).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        spans = plain_search(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[2] == k for s in spans) for k in PATTERNS]
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in spans).encode()).hexdigest()
        assert set(f"{k}:{a}:{b}" for a, _, k, b in spans) <= set(r.spans.split(","))
