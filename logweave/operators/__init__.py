"""DataFrame -> DataFrame operators over logs, text, commits and counters."""
