"""Personal data in texts: exact patterns plus a random field over word shapes.

Patterns find well-formed mail addresses, IP addresses, card numbers and
international phone numbers. Numbers written in other ways (national phone
numbers, spaced or dotted cards) are found by a linear-chain conditional random
field that sees only the shapes of words, never the words themselves.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from hybridrec.sources.catalog import read_table

from . import words as w
from .crf import Chain
from .tables import pieces

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["O"] + [f"{edge}-{kind}" for kind in KINDS for edge in "BI"]

MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Stretches that may hold a number; the number patterns look only inside these.
NUMBER_ZONE = re.compile(r"[0-9+][0-9+ ().-]*+")
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
WORD = re.compile("[^\x20\x09-\x0D]+")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in found.split("."))
    n = sum(c.isdigit() for c in found)
    if kind == "card":
        return 14 <= n <= 19 and luhn(re.sub("[ -]", "", found))
    return 10 <= n <= 15


def _mails(text: str) -> Iterable[Span]:
    """Addresses from left to right; the name part is sought backwards from each @, so long words cost little."""
    low = at = 0
    while (at := text.find("@", at)) >= 0:
        name = text[low:at]
        start = low + len(name.rstrip(MAIL_NAME))
        host = MAIL_HOST.match(text, at) if start < at else None
        if host:
            yield "email", start, host.end()
        at = low = host.end() if host else at + 1


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of the exact patterns, in code points; matches that fail a check are dropped."""
    found = list(_mails(text)) if "@" in text else []
    for zone in NUMBER_ZONE.finditer(text):
        if zone.end() - zone.start() < 7:
            continue
        for kind, pattern in NUMBERS.items():
            for m in pattern.finditer(zone[0]):
                if _valid(kind, m[0]):
                    found.append((kind, zone.start() + m.start(), zone.start() + m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# ------------------------------------------------------------- word shapes


@lru_cache(65536)
def _shape(word: str) -> tuple[str, str, str]:
    """Full shape, shape with runs collapsed, and digit count with check-digit result."""
    full = re.sub("[^\\W\\d_]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", word[:40])))
    digits = re.sub("[^0-9]", "", word)
    return full, re.sub(r"(.)\1+", r"\1\1", full), f"{min(len(digits), 20)}{'v' if len(digits) > 13 and luhn(digits) else ''}"


def features(words: list[str]) -> list[list[str]]:
    """Per word: its shapes and digit count, and the collapsed shapes around it."""
    s = [("", "", "")] * 2 + [_shape(x) for x in words] + [("", "", "")] * 2
    return [
        [
            "0" + s[i][0], "1" + s[i][1], "2" + s[i][2], "3" + s[i - 1][1], "4" + s[i + 1][1],
            "5" + s[i - 1][2] + "," + s[i][2], "6" + s[i][2] + "," + s[i + 1][2], "7" + s[i - 2][2] + "," + s[i + 2][2],
        ]
        for i in range(2, len(words) + 2)
    ]


# Formats of numbers in running text, each # a digit. All examples are made up.
MARKED = {
    "phone": [
        "(###) ###-####", "###-###-####", "###.###.####", "0### #######", "0###/######", "0## #### ####", "0# ## ## ## ##",
        "00## ### #######", "+## ### ### ###", "+# (###) ###-####", "+## (0) ## #### ####", "(0###) ######",
    ],
    "card": ["#### #### #### ####", "####-####-####-####", "####.####.####.####", "#### ###### #####"],
    "ip": ["###.##.###.#", "##.###.##.###"],
    "email": ["aaa.##@aaaa#.aaaaaaa.aaa", "aaaaaa@aaaa.aaa", "aaa_aaa@aaa.aa"],
}
PLAIN = [
    "####", "##", "#", "##.##.####", "####-##-##", "##/##/####", "#.#", "#.#.#", "version #.#.", "##:##", "##:##:##", "####-####", "#,###.##",
    "$##.##", "## %", "##-##", "a########a##aa#a###a##aa", "aaaa = \"##a##a#a##a###aa####a\"", "################", "##########", "############",
    "######", "###", "##.###", "(####)", "[##]", "###-#-##-######-#", "pp. ###-###", "## x ##", "#### #### ####", "##, ##, ##", "## ### ###",
]
AROUND = [("aaa aaaa", "aa aaaaa"), ("Aaaa, aa", "aaa."), ("aaaaaa.", "Aaa aa"), ("", "aaaa aa"), ("aa aaa:", ""), ("| aaaa |", "| aaa |")]


def example_table() -> list[tuple[str, str | None, int, int]]:
    """Labelled examples by rule: (text, kind or None, start, end), each format among words of several shapes."""
    rows = []
    for kind, formats in [*MARKED.items(), (None, PLAIN)]:
        for i, form in enumerate(formats):
            for j, (before, after) in enumerate(AROUND):
                digits = iter(range(3 * i + j + 1, 1000, 3))
                body = re.sub("#", lambda _: str(next(digits) % 10), form)
                end = [".", ",", "", "", "!!", ""][j] if after else ""
                text = " ".join(x for x in (before, body + end, after) if x)
                start = len(before) + 1 if before else 0
                rows.append((text, kind, start, start + len(body)))
    return rows


def train(examples: list[tuple[str, str | None, int, int]]) -> Chain:
    """A random field from labelled examples of one span (or none) each."""
    sequences, tags = [], []
    for text, kind, start, end in examples:
        words = list(WORD.finditer(text))
        own = [kind is not None and m.start() < end and m.end() > start for m in words]
        sequences.append(features([m[0] for m in words]))
        tags.append(["O" if not x else f"{'I' if i and own[i - 1] else 'B'}-{kind}" for i, x in enumerate(own)])
    return Chain.train(sequences, tags, LABELS)


def _shaped(texts: list[str], runs: list[tuple[int, int, int]], model: Chain) -> dict[int, list[Span]]:
    """Spans that the field finds in stretches (text, start, end), by text."""
    words = [[m for m in WORD.finditer(texts[i], a, b)] for i, a, b in runs]
    found: dict[int, list[Span]] = {}
    for (i, _, _), own, tags in zip(runs, words, model.decode([features([m[0] for m in x]) for x in words])):
        k = 0
        while k < len(tags):
            if tags[k] == "O":
                k += 1
                continue
            kind, first = tags[k][2:], k
            k += 1
            while k < len(tags) and tags[k] == f"I-{kind}":
                k += 1
            start, end = own[first].start(), own[k - 1].end()
            body = texts[i][start:end]
            start += len(body) - len(body.lstrip("|\"'<[{:;,.!?*#$%&="))
            end -= len(body) - len(body.rstrip("|\"'>]}:;,.!?*#$%&="))
            n = sum("0" <= c <= "9" for c in texts[i][start:end])
            if start < end and (kind == "email" and "@" in body or kind == "phone" and 7 <= n <= 15 or kind == "card" and 14 <= n <= 19 and luhn(re.sub("[^0-9]", "", body))):
                found.setdefault(i, []).append((kind, start, end))
    return found


def _spans(column: pa.Array, model: Chain) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text as (kind, start, end, by pattern).

    The field reads the stretches within three words of a digit or an @; plain
    words further away can't change its choice there by more than rounding.
    """
    t = w.Texts(column)
    telling = (t.data == 64) | ((t.data >= 48) & (t.data <= 57))
    sums = np.concatenate([[0], np.cumsum(telling)])
    hit = np.flatnonzero(sums[t.end] > sums[t.start])
    out: list[list[tuple[str, int, int, bool]]] = [[] for _ in range(t.rows)]
    if not len(hit):
        return out
    rows = np.unique(t.row[hit])
    texts = {int(i): column[int(i)].as_py() for i in rows}
    points = np.concatenate([[0], np.cumsum((t.data & 0xC0) != 0x80)])
    low = np.maximum(hit - 3, t.first[t.row[hit]])
    high = np.minimum(hit + 4, t.first[t.row[hit] + 1])
    new = np.concatenate([[True], (low[1:] > high[:-1]) | (t.row[hit][1:] != t.row[hit][:-1])])
    first, last = low[new], high[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(hit) - 1]])]
    row = t.row[first]
    base = points[t.offsets[row]]
    runs = list(zip(row.tolist(), (points[t.start[first]] - base).tolist(), (points[t.end[last - 1]] - base).tolist()))
    more = _shaped(texts, runs, model)
    for i, text in texts.items():
        exact = pattern_spans(text)
        extra = [s for s in more.get(i, []) if not any(a < s[2] and s[1] < b for _, a, b in exact)]
        both = [(*s, True) for s in exact] + [(*s, False) for s in extra]
        out[i] = sorted(both, key=lambda s: (s[1], KINDS.index(s[0])))
    return out


SPAN = StructType(
    [StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("exact", BooleanType())]
)


def span_finder(model: Chain) -> Callable[[str], Column]:
    """A column function: the spans of a text, in order; none for a null or empty text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))

    @F.arrow_udf(ArrayType(SPAN))
    def spans(text: pa.Array) -> pa.Array:
        found = [[dict(zip(SPAN.names, s)) for s in row] for piece in pieces(text) for row in _spans(piece, model)]
        return pa.array(found, kind)

    return spans.asNondeterministic()


def masker(model: Chain) -> Callable[[str], Column]:
    """A column function: the text with every span replaced by its kind in brackets; null stays null."""

    @F.arrow_udf(StringType())
    def masked(text: pa.Array) -> pa.Array:
        done = []
        for piece in pieces(text):
            rows = _spans(piece, model)
            changed = [i for i, r in enumerate(rows) if r]
            values = []
            for i in changed:
                body, out, at = piece[i].as_py(), [], 0
                for kind, start, end, _ in rows[i]:
                    if end > at:
                        out += [body[at : max(at, start)], f"[{kind.upper()}]"]
                        at = end
                values.append("".join([*out, body[at:]]))
            mask = np.zeros(len(piece), bool)
            mask[changed] = True
            done.append(piece.cast(pa.string()) if not changed else pa.compute.replace_with_mask(piece, mask, pa.array(values, piece.type)).cast(pa.string()))
        return pa.concat_arrays(done) if done else text.cast(pa.string())

    return masked.asNondeterministic()


def mask_personal_data(docs: DataFrame, model: Chain | None = None) -> DataFrame:
    """The same rows and columns with personal data masked in ``text``, and ``n_chars`` set to the new length."""
    out = docs.withColumn("text", masker(model or train(example_table()))("text"))
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def personal_data_spans(spark: SparkSession, path: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``spans`` lists kind:start:end of all spans; ``base_sha256`` fingerprints
    those of the exact patterns, so that two runs can be compared.
    """
    docs = read_table(spark, path, "documents").select("doc_id", "text")
    found = docs.select("doc_id", span_finder(train(example_table()))("text").alias("s"))
    listed = "concat_ws(',', transform({}, x -> concat_ws(':', x.kind, x.start, x.end)))"
    return found.select(
        "doc_id",
        *[F.expr(f"bigint(size(filter(s, x -> x.exact AND x.kind = '{k}')))").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.expr(listed.format("filter(s, x -> x.exact)")), 256).alias("base_sha256"),
        F.expr(listed.format("s")).alias("spans"),
        F.expr("bigint(size(filter(s, x -> NOT x.exact)))").alias("n_by_shape"),
    )
