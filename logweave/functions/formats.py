"""Patterns of the message formats, for whole values (Java regular expressions)."""

from __future__ import annotations

SPACE = r"\p{IsWhite_Space}"
NAME = r"[^\p{IsWhite_Space}]+"

# First line of an application log record: level, service, message and request.
LOG_LINE = r"(?s)\A([^ ]+) ([^ ]+) (.+?) req=.*\z"
# The same where it also states the response time.
TIMED_LOG_LINE = r"(?s)\A([^ ]+) ([^ ]+) (.+?) req=[^ ]+ ms=([0-9]{1,9})(?: .*)?\z"

# What a topic's values have to look like, by the format that the catalog names.
VALUE_FORMATS = {
    "order_text": rf"(?s)\Aorder [0-9]+ for product {NAME} qty [0-9]+(?: .*)?\z",
    "name_number": rf"\A{NAME}{SPACE}+-?[0-9]+\z",
    "log_line": rf"(?s)\A{NAME} {NAME} [^\n]+ req=.*\z",
}
