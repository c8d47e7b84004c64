"""Personal data in texts, found from anchors.

An Aho-Corasick automaton walks each text once and stops only at characters and words that can belong to
personal data: at-signs, plus signs, digits, URL schemes and cues such as ``iban`` or ``password``. A parser for
that anchor then widens it to the whole item and checks it, so text without anchors costs one pass in C.

``email``, ``ip``, ``card`` and ``phone`` items are exactly the leftmost matches, one after another, of
their patterns, less those whose check fails:

* ``email``: a local part, an at-sign and a domain of two labels or more;
* ``ip``: four numbers of at most 255 with dots between them;
* ``card``: 12 to 19 digits, single spaces or hyphens between them allowed, that pass the Luhn check;
* ``phone``: a plus sign and 9 to 15 digits, with spaces, dots, hyphens and brackets between them.

Three more kinds need an anchor of their own: ``login`` (a URL that carries a user name), ``account`` (an IBAN
that passes its check, or a number of six digits or more after a cue such as ``account`` or ``passport``)
and ``secret`` (a value with a digit assigned to a cue such as ``password`` or ``token``).
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import map_batches, read_table

#: All kinds, in the order in which items that start together are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
BASE_KINDS = KINDS[:4]
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "api-key", "apikey")
ACCOUNT_CUES = ("account", "acct", "passport", "ssn", "tax id")
SPANS = "array<struct<kind:string,start:int,stop:int>>"

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_SCHEME = string.ascii_letters + string.digits + "+.-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@]++@[A-Za-z0-9.-]+(?::[0-9]+)?")
_IBAN = re.compile(r"[ \t]{0,3}[:=#]?[ \t]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?:[ \t](?:number|no\.?))?[ \t]{0,3}[:=#]?[ \t]{0,3}([A-Z]{0,3}[0-9](?:[ -]?[0-9])++)")
_SECRET = re.compile(r"[\"']?[ \t]{0,3}[:=][ \t]{0,3}[\"']?([^\s\"']{8,})")


class Span(NamedTuple):
    """An item of personal data: its kind and its place in code points, ``stop`` excluded."""

    start: int
    order: int
    stop: int

    @property
    def kind(self) -> str:
        return KINDS[self.order]


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in string.digits:
        found.add_word(digit, ("digit", 1))
    for sign, parser in (("@", "email"), ("+", "phone"), ("://", "login")):
        found.add_word(sign, (parser, len(sign)))
    for parser, cues in (("iban", ("iban",)), ("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for written in {cue, cue.upper(), cue.capitalize()}:
                found.add_word(written, (parser, len(written)))
    found.make_automaton()
    return found


_ANCHORS = _anchors()


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_iban(text: str) -> bool:
    """Whether an account number's two check digits fit the others."""
    packed = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97 == 1


def _small(part: str) -> bool:
    value = part.lstrip("0")
    return len(value) < 4 and int(value or 0) <= 255


def _tail(text: str, start: int, stop: int, allowed: str) -> int:
    """Where the run of ``allowed`` characters that ends at ``stop`` begins, not before ``start``."""
    return start + len(text[start:stop].rstrip(allowed))


def find(text: str) -> list[Span]:
    """All personal data of a text, by start and then by kind."""
    found: list[Span] = []
    after = dict.fromkeys(("email", "ip", "card", "phone", "login", "account", "secret"), 0)  # where each kind's search goes on

    def add(kind: str, start: int, stop: int, valid: bool = True) -> None:
        after[kind] = stop
        if valid:
            found.append(Span(start, KINDS.index(kind), stop))

    for last, (anchor, size) in _ANCHORS.iter(text):
        at, end = last - size + 1, last + 1
        if anchor == "digit":
            if at >= after["card"]:
                match = _CARD.match(text, at)
                if match:
                    digits = match[0].replace(" ", "").replace("-", "") if match.end() - at >= 12 else ""
                    add("card", at, match.end(), 12 <= len(digits) <= 19 and passes_luhn(digits))
            if at >= after["ip"] and not (at and text[at - 1] in string.digits):
                match = _IP.match(text, at)
                if match:
                    add("ip", at, match.end(), all(map(_small, match[0].split("."))))
        elif anchor == "email":
            start, match = _tail(text, after["email"], at, _LOCAL), _DOMAIN.match(text, end)
            add("email", start, match.end() if match and start < at else end, bool(match) and start < at)
        elif anchor == "phone":
            match = _PHONE.match(text, at)
            if match:
                add("phone", at, match.end(), 9 <= sum(c in string.digits for c in match[0]) <= 15)
        elif anchor == "login":
            start, match = _tail(text, after["login"], at, _SCHEME), _LOGIN.match(text, end)
            add("login", start, match.end() if match and start < at else end, bool(match) and start < at)
        elif at >= after["secret" if anchor == "secret" else "account"] and not (at and text[at - 1].isalnum()):
            if anchor == "secret":
                match = _SECRET.match(text, end)
                if match:
                    add("secret", match.start(1), match.end(), any(c in string.digits for c in match[1]))
            else:
                match = (_IBAN if anchor == "iban" else _ACCOUNT).match(text, end)
                if match:
                    valid = is_iban(match[1]) if anchor == "iban" else sum(c in string.digits for c in match[1]) >= 6
                    add("account", match.start(1), match.end(1), valid)
    return sorted(found)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs(doc_id, text)``: the kind and place of its personal data.

    A null text counts as empty and has none. Rows with a null or repeated ``doc_id`` give a row each;
    other columns, whatever their names, are ignored. An empty table gives no rows.
    """
    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[{"kind": s.kind, "start": s.start, "stop": s.stop} for s in find(t)] if t else [] for t in batch.column("text").to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        return pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), scan, f"doc_id long, spans {SPANS}")


def mask(text: str) -> str:
    """The text with each item of personal data replaced by its kind, such as ``<email>``; of items that
    overlap, the first, or else the longest, names the place, and all their characters go."""
    parts, done = [], 0
    for span in sorted(find(text), key=lambda s: (s.start, -s.stop, s.order)):
        if span.start >= done:
            parts += [text[done : span.start], f"<{span.kind}>"]
        done = max(done, span.stop)
    return "".join([*parts, text[done:]])


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data of every ``text`` masked; all other columns and null texts as they are."""
    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.schema.get_field_index("text")
        texts = pa.array([t and mask(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
        return batch.set_column(at, batch.schema.field(at), texts)

    return map_batches(docs, scan, docs.schema)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: items of each pattern kind, a hash that names them, and all spans."""
    found = personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
