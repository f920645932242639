"""Report line layouts.

Each layout renders a null value as the text ``null``, as Java string
concatenation does; ``format_string`` with ``%s``
behaves that way, while ``concat`` would return null.  Numbers are printed in
plain decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def show_null(c: Column | str) -> Column:
    """Text with null written as the four letters ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def count_line(word: Column | str, cnt: Column | str) -> Column:
    """``<word>: <cnt>``, the word count report line."""
    return F.format_string("%s: %s", _col(word), _col(cnt))


def pair_line(key: Column | str, value: Column | str) -> Column:
    """``key=<key> value=<value>``, the key/value print line."""
    return F.format_string("key=%s value=%s", _col(key), _col(value))


def range_line(topic: Column | str, partition: Column | str,
               from_offset: Column | str, until_offset: Column | str) -> Column:
    """``<topic> <partition> <from> <until>``, one offset range."""
    return F.format_string("%s %s %s %s", _col(topic), _col(partition),
                           _col(from_offset), _col(until_offset))


# The rule printed above each offset range.
RANGE_RULE = "=" * 24


def record_text(key: Column | str, value: Column | str,
                partition: Column | str, offset: Column | str) -> Column:
    """The four labelled lines of a received record."""
    return F.format_string(
        "Record Key %s\nRecord value %s\nRecord partition %s\nRecord offset %s",
        _col(key), _col(value), _col(partition), _col(offset))


def receipt_line(msg_id: Column | str, partition: Column | str, offset: Column | str) -> Column:
    """One delivery receipt sentence; the message number is called its key."""
    return F.format_string("Record sent with key %s to partition %s with offset %s",
                           _col(msg_id), _col(partition), _col(offset))


# Debug line of the round-trip check: six '=', 'Record', eight '=', key,
# then ',====' and the value.
DEBUG_HEAD = "======Record========"
DEBUG_SEP = ",===="


def debug_line(key: Column | str, value: Column | str) -> Column:
    """Key and value after runs of ``=``, as the round-trip debug print."""
    return F.format_string(DEBUG_HEAD + "%s" + DEBUG_SEP + "%s", _col(key), _col(value))


def numbered_payload(prefix: str, id_col: Column | str) -> Column:
    """``<prefix><id>`` with the id in plain decimal."""
    return F.concat(F.lit(prefix), _col(id_col).cast("string"))
