"""Structured Streaming jobs over topic streams.

Streams come from ``sources.topics`` (Kafka, or archive files landing in a
folder).  Per-batch work runs in ``foreachBatch`` handlers; counts, counters
and sketches live in Spark's checkpointed state.  What a batch writes is kept
by its number, so a retried batch replaces its own rows and nothing else.
"""
