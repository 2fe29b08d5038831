"""Personal data patterns against plain regular expressions, and spans that only the random field finds."""

import hashlib
import re

import pytest

from hybridrec.llm import personal_data as p

SLOW = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# All made up for these tests.
TRICKY = [
    "write to a.b+c@mail.example.org. or x@y or @z.com",
    "a@b@c.de and a@b.c@d.ef, ..@--.-",
    "at 1.2.3.4.5.6.7.8 and 300.1.2.3 and 001.02.3.4",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 5500000000000004 12",
    "call +1 (415) 555-0100 or +49 30 1234567. +1 2, ++44 20 7946 0958--",
    "é漢🙂 ana@example.com 🙂 10.0.0.1",
    "9" * 40 + ".1.1.1 +" + "1" * 30,
    "",
]


def slow_spans(text):
    found = []
    for kind, pattern in SLOW.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits)))
            if kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) < 256 or kind == "card" and 14 <= len(digits) <= 19 and luhn % 10 == 0 or kind == "phone" and 10 <= len(digits) <= 15:
                found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], list(SLOW).index(s[0])))


@pytest.mark.parametrize("text", TRICKY)
def test_patterns(text):
    assert p.pattern_spans(text) == slow_spans(text)


def test_every_document(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    n = 0
    for r in p.personal_data_spans(spark, path).collect():
        spans = slow_spans(texts[r.doc_id])
        n += len(spans)
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in SLOW]
        assert {f"{k}:{a}:{b}" for k, a, b in spans} <= set(r.spans.split(","))
    assert n


def test_masking(spark, odd_docs, no_docs):
    # Made-up data; the last number has no form that the patterns know.
    rows = [(1, "Mail ana@example.com now"), (2, "nothing here"), (3, None), (4, "phone: (415) 555-0134 today")]
    got = {r.doc_id: r.text for r in p.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "Mail [EMAIL] now", 2: "nothing here", 3: None, 4: "phone: [PHONE] today"}
    masked = p.mask_personal_data(odd_docs)
    assert masked.columns == odd_docs.columns
    assert sorted(str(r.text) for r in masked.collect()) == sorted(str(r.text) for r in odd_docs.collect())
    assert p.mask_personal_data(no_docs).count() == 0
