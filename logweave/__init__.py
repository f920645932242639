"""logweave: PySpark jobs for partitioned message logs and landed text files.

The package reads an archived topic log (or a live Kafka topic), decodes it,
reports offset ranges and consumer positions, checks delivery against the
producer outbox, keeps running counts and counters as streaming state, and
counts words in text.  Everything is a DataFrame transformation planned by
Catalyst; I/O sits at the edges in ``sources`` and ``sinks``.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "session"]
