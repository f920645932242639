"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on;
the last one writes the token store and returns each document's place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm import corpus_jobs
from logweave.llm.shared import saved
from logweave.sources.tables import read_table

STAGES = [
    ("language", corpus_jobs.keep_known_languages),
    ("near duplicates", corpus_jobs.keep_distinct),
    ("benchmark passages", corpus_jobs.remove_benchmark),
    ("source mix", corpus_jobs.mix_sources),
    ("token ids", corpus_jobs.tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each on what the one before has written."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
