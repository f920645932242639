"""Readers: archived tables, topic logs (batch, file stream or Kafka) and text."""

from logweave.sources.tables import read_table
from logweave.sources.topics import (
    RAW_SCHEMA,
    kafka_read_options,
    read_kafka_stream,
    read_topic_stream,
    read_topics,
)
from logweave.sources.text import read_lines, write_text_files

__all__ = [
    "read_table", "RAW_SCHEMA", "kafka_read_options", "read_kafka_stream",
    "read_topic_stream", "read_topics", "read_lines", "write_text_files",
]
