"""Deterministic ordering and rounding of scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared at this many decimals, so that the last bits of a double
# sum, which depend on summation order, never decide a rank.
RANK_DECIMALS = 9


def rank_key(c: Column | str) -> Column:
    """Score rounded for ranking; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, RANK_DECIMALS)


def round_half_up(c: Column | str, decimals: int = 2) -> Column:
    """Round with halves toward +infinity: -0.125 gives -0.12 at two decimals."""
    col = F.col(c) if isinstance(c, str) else c
    scale = float(10**decimals)
    return F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC, e.g. ``utc_instant("2026-01-01 00:00:00")``."""
    return F.lit(text + "Z").cast("timestamp")
