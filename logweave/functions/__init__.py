"""Column -> Column helpers: decoding, line and token splitting, report layouts."""

from logweave.functions.text import (
    decode_utf8,
    floor_div,
    split_lines,
    split_words,
    utf8_bytes,
    is_valid_utf8,
)
from logweave.functions.layouts import (
    count_line,
    debug_line,
    numbered_payload,
    pair_line,
    range_line,
    receipt_line,
    record_text,
    show_null,
)

__all__ = [
    "decode_utf8", "floor_div", "split_lines", "split_words", "utf8_bytes", "is_valid_utf8",
    "count_line", "debug_line", "numbered_payload", "pair_line", "range_line",
    "receipt_line", "record_text", "show_null",
]
