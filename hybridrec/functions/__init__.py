"""Column expressions shared by the operators: parsing, ids, ordering keys."""

from hybridrec.functions.parsing import (
    MAX_ID_NUMBER,
    is_java_int,
    java_int,
    parse_text_id,
    text_id,
)
from hybridrec.functions.ordering import rank_key, round_half_up

__all__ = [
    "MAX_ID_NUMBER",
    "is_java_int",
    "java_int",
    "parse_text_id",
    "rank_key",
    "round_half_up",
    "text_id",
]
