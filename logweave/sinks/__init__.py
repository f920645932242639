"""Writers: text reports, the message log, and idempotent per-batch tables."""

from logweave.sinks.text import escape_line, unescape_line, write_lines, read_written_lines
from logweave.sinks.log import append_messages, kafka_write_options, read_log, to_kafka_frame
from logweave.sinks.tables import merge_batch, read_batches, read_merged, write_once

__all__ = [
    "escape_line", "unescape_line", "write_lines", "read_written_lines",
    "append_messages", "kafka_write_options", "read_log", "to_kafka_frame",
    "merge_batch", "read_batches", "read_merged", "write_once",
]
