"""Spans are compared with a plain search by the simple forms of the patterns.
All addresses, numbers and accounts here are made up."""

import hashlib
import re

from stratus.llm.personal_data import find_personal_data, personal_data_report
from tests.llm.conftest import noise


def passes_luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        value = int(c) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
]


def plain_spans(text):
    return sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, holds) in enumerate(PLAIN)
                  for m in re.finditer(pattern, text or "") if holds(m[0]))


def test_base_spans_equal_a_plain_search(frame, rng):
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "4111111111111112", "378282246310005"]
    texts = [None, "", " ", "@", "é@b.c", "a@b@c.de", "a@b.c%x@y.z", "x.y@b a..b@c-.d.", "1.2.3.4.5.6.7.8", "0000255.1.1.1",
             "256.1.1.1", "99999999999999999999.1.1.1", "𝒳 a@b.cd é 1.2.3.4", "+1 (555) 010-9999.", "+12345678", "+1+1+123 456 789 0",
             *cards, " ".join(cards), "1 " * 3000, "a" * 50_000, "9" * 50_000]
    texts += [noise(rng, list("a.@-%1 2+é()") + ["255", ".7", "4111111111111111", "\n"], 60) for _ in range(400)]
    rows = list(enumerate(texts)) + [(None, "a@b.cd"), (1, "")]
    report = personal_data_report(frame(rows)).collect()
    assert len(report) == len(rows)
    for row in report:
        if row.doc_id is None:
            continue
        spans = plain_spans(texts[row.doc_id])
        said = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert row.base_sha256 == hashlib.sha256(said.encode()).hexdigest(), texts[row.doc_id][:80]
        for kind, *_ in PLAIN:
            assert row[f"n_{kind}"] == sum(s[3] == kind for s in spans)
        assert {f"{k}:{a}:{b}" for a, _, b, k in spans} <= set(row.spans.split(",")) | {""}


def test_added_kinds_need_their_checksum_or_context(frame):
    texts = ["pay to DE89 3704 0044 0532 0130 00.", "pay to DE88 3704 0044 0532 0130 00.", "GB82WEST12345698765432",
             "my ssn is 123-45-6789", "part 123-45-6789", "ssn 000-45-6789"]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans if s.kind in ("iban", "ssn")]
             for r in find_personal_data(frame(list(enumerate(texts)))).collect()}
    assert found == {0: [("iban", "DE89 3704 0044 0532 0130 00")], 1: [], 2: [("iban", "GB82WEST12345698765432")],
                     3: [("ssn", "123-45-6789")], 4: [], 5: []}


def test_many_matches_in_one_text(frame):
    row = personal_data_report(frame([(1, "to a@b.cd now " * 60_000)])).first()
    assert row.n_email == 60_000 and row.spans.endswith(f"email:{14 * 59_999 + 3}:{14 * 59_999 + 9}")


def test_empty_table(frame):
    assert personal_data_report(frame([])).count() == 0
