import re

import pytest

from lanecast.llm.personal import find_spans, mask, passes_luhn, personal_data, without_personal_data

# Made-up addresses and numbers.
TEXTS = [
    "write to ab.c-1@mail.example.com, or x@y or a@b.c@d.e and ..@-.-",
    "10.0.0.1 256.1.1.1 1.2.3.4.5 0001.2.3.4 1.2.3 9.9.9.9.9.9.9.9",
    "pay 4111 1111 1111 1111 or 4111-1111-1111-1112, 41111111111111111 5500005555555559",
    "+1 (212) 555-0100, +12, ++44 20 7946 0958 x +123456789012345678",
    "é ü 4111111111111111@example.org +1.555.010.0199 10.1.1.1",
    "https://joe:pw1@example.org/x account no: AB12-3456-77 token = \"abc123def\" accountable: nothing",
    "",
    None,
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected(text, kind):
    for m in re.finditer(PATTERNS[kind], text):
        digits = re.sub("[^0-9]", "", m[0])
        if (
            kind == "email"
            or (kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")))
            or (kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits))
            or (kind == "phone" and 10 <= len(digits) <= 15)
        ):
            yield (*m.span(), kind)


@pytest.mark.parametrize("kind", PATTERNS)
def test_spans_equal_a_plain_pattern_search(kind):
    mixed = [a + b for a in filter(None, TEXTS) for b in filter(None, TEXTS)]
    for text in mixed:
        assert [x for x in find_spans(text) if x[2] == kind] == list(expected(text, kind)), text


def test_cues_add_logins_and_accounts():
    found = {(kind, TEXTS[5][start:end]) for start, end, kind in find_spans(TEXTS[5])}
    assert {("login", "joe:pw1"), ("account", "AB12-3456-77"), ("account", "abc123def")} <= found
    assert not find_spans("accountable: nothing to report, our account: closed")


def test_long_identifiers_are_found_to_their_end():
    for key in ("a1" * 50, "x" * 90 + "7", "k-" * 3000 + "0"):  # made up
        assert find_spans(f"token: {key}, next") == [(7, 7 + len(key), "account")]
        assert mask(f"token: {key}, next") == "token: <account>, next"


def test_tables_keep_rows_and_columns(documents):
    docs = documents(TEXTS + TEXTS[:1])
    found = {r.doc_id: len(r.spans) for r in personal_data(docs).collect()}
    assert found == {i: len(find_spans(t or "")) for i, t in enumerate(TEXTS + TEXTS[:1])}
    masked = without_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()}[7] is None
    assert mask("mail a@b.cd now") == "mail <email> now"
    assert personal_data(docs.limit(0)).count() == 0


def test_very_long_numbers():
    zeros = "0" * 5000
    assert find_spans(f"1.{zeros}.1.1") == [(0, 5006, "ip")]
    assert find_spans(f"1.{zeros}256.1.1") == find_spans("9" * 6000) == []
