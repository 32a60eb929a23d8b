"""Personal data in texts: one Aho-Corasick pass finds anchors, small parsers expand each to exact bounds.

Anchors are at-signs, plus signs, digits, URL schemes and words that introduce an identifier
("account", "token"). Most texts have few, so the parsers look at a tiny part of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.common import whole_text

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")
SPANS = "array<struct<kind:string,start:long,end:long>>"

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/:@]+:[^\s/@]+)@[A-Za-z0-9-]")
ACCOUNT = re.compile(r"(?:[ _-](?:no|nr|number|id|key))?\.?[ \t]*[:=#][ \t]*[\"']?([A-Za-z0-9][A-Za-z0-9_-]{5,})")
ACCOUNT_CUES = ("account", "acct", "iban", "passport", "customer", "token", "secret", "api", "password")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int, str]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1] in LOCAL_CHARACTERS:
        start -= 1
    found = DOMAIN.match(text, at) if start < at else None
    return found and (start, found.end(), True)


def _ip(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = IP.match(text, at)
    parts = found[0].split(".") if found else []
    return found and (at, found.end(), all(len(x) <= 3 and int(x or 0) <= 255 for x in (p.lstrip("0") for p in parts)))


def _card(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = CARD.match(text, at)
    if not found:
        return None
    digits = _digits(found[0])
    return at, found.end(), 14 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = PHONE.match(text, at)
    return found and (at, found.end(), 10 <= len(_digits(found[0])) <= 15)


def _login(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = LOGIN.match(text, at)
    return found and (*found.span(1), True)


def _account(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """The identifier after a cue word that ends at `at`; it must hold a digit."""
    found = ACCOUNT.match(text, at)
    return found and (*found.span(1), bool(_digits(found[1])))


Parser = Callable[[str, int, int], tuple[int, int, bool] | None]
PARSERS: dict[str, Parser] = {
    "email": _email,
    "ip": _ip,
    "card": _card,
    "phone": _phone,
    "login": _login,
    "account": _account,
}


@cache
def _anchors() -> ahocorasick.Automaton:
    """Each anchor with the kinds to try and where to start, counted from the anchor's end."""
    found = ahocorasick.Automaton()
    found.add_word("@", (("email",), 0))
    found.add_word("+", (("phone",), 0))
    found.add_word("://", (("login",), -2))
    for digit in "0123456789":
        found.add_word(digit, (("ip", "card"), 0))
    for cue in ACCOUNT_CUES:
        for word in (cue, cue.capitalize(), cue.upper()):
            found.add_word(word, (("account",), 1))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[Span]:
    """All spans as (start, end, kind), by start and then by kind.

    Spans of one kind don't overlap: the leftmost match wins and the next begins after it, even
    if the match is then rejected for its number of digits, checksum or range.
    """
    free = dict.fromkeys(KINDS, 0)
    spans = []
    for end, (kinds, shift) in _anchors().iter(text):
        at = end + shift
        for kind in kinds:
            if at < free[kind]:
                continue
            if kind in ("ip", "card") and at > free[kind] and "0" <= text[at - 1] <= "9":
                continue  # inside a run of digits that was tried from its start
            if found := PARSERS[kind](text, at, free[kind]):
                start, stop, valid = found
                free[kind] = stop
                if valid:
                    spans.append((start, stop, kind))
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the id and `spans`, each with its kind and place in code points, end exclusive.

    Kinds: email, ip, card and phone by fixed patterns and checks; login for credentials inside a
    URL; account for identifiers that follow a cue word. Null and empty texts have no spans;
    repeated rows are searched row by row.
    """
    rows = docs.select(F.col(doc_id), whole_text(text).alias("__text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [
                [{"kind": k, "start": s, "end": e} for s, e, k in find_spans(value.as_py())] for value in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=[doc_id, "spans"])

    schema = rows.select(doc_id).withColumn("spans", F.lit(None).cast(SPANS)).schema
    return rows.mapInArrow(search, schema)


def mask(text: str) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans share one."""
    out, done = [], 0
    for start, end, kind in find_spans(text):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with personal data in `text` masked. Other columns, null texts and repeated rows stay as they are."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            masked = [x if x is None else mask(x) for x in (v.as_py() for v in batch.column(at))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(masked, batch.schema.field(at).type))

    return docs.mapInArrow(replace, docs.schema)
