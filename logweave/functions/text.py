"""String functions on Columns, all JVM-side built-ins (no Python UDFs).

Text in a log arrives as bytes.  ``decode_utf8`` turns bytes into text the
way a lenient UTF-8 string deserializer does: null stays null and every
malformed byte sequence becomes U+FFFD.  Splitting follows the rules of a
plain single-space split: lines end at ``\\n``, ``\\r\\n`` or ``\\r``, tokens are
separated by one U+0020, trailing empty tokens are dropped, an empty line is
one empty token and a line of only spaces has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CR LF, a lone CR or a lone LF.
LINE_BREAK = "\r\n|\r|\n"
# One line terminator at the very end of a text.
FINAL_BREAK = "(\r\n|\r|\n)\\z"
# The only token separator: one space character U+0020.
SPACE = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text; malformed UTF-8 sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def utf8_bytes(c: Column | str) -> Column:
    """Text to its UTF-8 bytes; null stays null."""
    return _col(c).cast("binary")


def split_lines(c: Column | str) -> Column:
    """Text to its array of lines.

    A terminator at the very end adds no line, so ``"a\\n"`` is one line, an
    empty text has no lines and ``"\\n"`` is one empty line.  Null gives null.
    The final terminator is cut first, so the text is split only once.
    """
    text = _col(c)
    body = F.regexp_replace(text, FINAL_BREAK, "")
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK, -1))


def split_words(c: Column | str) -> Column:
    """A line to its tokens, split at every single space.

    Leading and inner empty tokens are kept, trailing ones dropped:
    ``"a  b"`` gives ``[a, "", b]``, ``"a  "`` gives ``[a]``, ``""`` gives
    ``[""]`` and ``"   "`` gives ``[]``.  Tabs and other white space are
    part of the token.  Null gives null.
    """
    line = _col(c)
    trimmed = F.rtrim(line, F.lit(SPACE))
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, SPACE, -1)))


def floor_div(c: Column | str, divisor: int) -> Column:
    """Integer division rounded toward minus infinity, exact for longs."""
    x = _col(c)
    return ((x - F.pmod(x, F.lit(divisor))) / F.lit(divisor)).cast("bigint")
