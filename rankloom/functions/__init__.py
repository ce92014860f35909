"""Column expressions shared by the readers, operators and reports."""

from rankloom.functions.text import (
    ASCII_WS,
    first_two_tokens,
    is_integer_text,
    parse_rank,
    strip_ws,
    tokens,
)
from rankloom.functions.ids import fold_id, url_host

__all__ = [
    "ASCII_WS",
    "first_two_tokens",
    "fold_id",
    "is_integer_text",
    "parse_rank",
    "strip_ws",
    "tokens",
    "url_host",
]
