"""Parsing of dump text into typed values, as built-in Spark expressions.

The catalogue dump stores integers as text and identifies rows with text ids
such as ``v17``. These helpers turn such text into typed columns without any
Python UDF, so that parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest id number whose packed key 3 * n + 2 still fits in a signed 64-bit long.
MAX_ID_NUMBER = 3074457345618258601

# The id letters and their offsets in the packed key space: novel, member, tag.
ID_OFFSETS = {"v": 0, "u": 1, "g": 2}


@lru_cache(maxsize=1)
def _decimal_digit_map() -> tuple[str, str]:
    """Every non-ASCII decimal digit of the Basic Multilingual Plane and its value.

    A vote written with, say, Arabic-Indic digits is a valid integer for the
    dump's integer parser, which reads any single-character decimal digit. The
    table is derived from the Unicode database rather than listed by hand.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_int(c: Column | str) -> Column:
    """Value of a text as a 32-bit integer, or NULL when it is not one.

    Accepts an optional ``+`` or ``-`` followed by one or more decimal digits
    and nothing else: no spaces, no fraction, no exponent. Out-of-range values
    are NULL. Non-ASCII decimal digits count as their digit values.
    """
    src, dst = _decimal_digit_map()
    t = F.translate(_as_column(c), src, dst)
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("int"))


def is_java_int(c: Column | str) -> Column:
    """True when :func:`java_int` gives a value; never NULL."""
    return java_int(c).isNotNull()


def parse_text_id(c: Column | str, kinds: str = "vug") -> tuple[Column, Column]:
    """Split a text id into (kind, number); both NULL when it is not valid.

    A valid id is one lower-case letter among ``kinds`` followed by one or more
    ASCII digits and nothing else, with a number of at most
    :data:`MAX_ID_NUMBER` (leading zeros allowed).
    """
    col = _as_column(c)
    pattern = r"\A([" + kinds + r"])([0-9]+)\z"
    digits = F.regexp_extract(col, pattern, 2)
    # Drop leading zeros so that the length test bounds the value.
    trimmed = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    number = trimmed.try_cast("bigint")
    ok = (
        col.rlike(pattern)
        & (F.length(trimmed) <= 19)
        & number.isNotNull()
        & (number <= F.lit(MAX_ID_NUMBER))
    )
    kind = F.when(ok, F.regexp_extract(col, pattern, 1))
    return kind, F.when(ok, number)


def id_number(c: Column | str, kind: str) -> Column:
    """Number of a text id of one kind (``'v'``, ``'u'`` or ``'g'``), else NULL."""
    return parse_text_id(c, kind)[1]


def packed_key(kind: Column, number: Column) -> Column:
    """Pack (kind, number) into one collision-free BIGINT: 3 * number + offset."""
    offset = (
        F.when(kind == "v", F.lit(0))
        .when(kind == "u", F.lit(1))
        .when(kind == "g", F.lit(2))
    )
    return number * F.lit(3) + offset.cast("bigint")


def unpack_key(key: str) -> Column:
    """Text id of a packed key column: the letter of key mod 3, then key div 3."""
    k = F.col(key)
    letter = (
        F.when(F.pmod(k, F.lit(3)) == 0, F.lit("v"))
        .when(F.pmod(k, F.lit(3)) == 1, F.lit("u"))
        .otherwise(F.lit("g"))
    )
    return F.concat(letter, F.expr(f"`{key}` div 3").cast("string"))


def text_id(novel_id: Column | str, kind: str = "v") -> Column:
    """Text id of a plain number, e.g. ``v17`` for novel 17."""
    return F.concat(F.lit(kind), _as_column(novel_id).cast("string"))


def java_int_sql(expr: str) -> str:
    """SQL (DuckDB dialect) for :func:`java_int` of a text expression; used by reference queries."""
    src, dst = _decimal_digit_map()
    t = f"translate({expr}, '{src}', '{dst}')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END)"
