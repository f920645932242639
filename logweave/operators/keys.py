"""Per-key reports over a topic log: hot keys, key counts, sizes, compaction.

Keys are skewed: one key may hold a large share of a topic.  Every report
here aggregates with partial (map-side) aggregation first, so a hot key adds
one row per task to a shuffle, never all its records to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import decode_utf8
from logweave.operators.records import record_columns


def top_n_per_group(rows: DataFrame, group: list[str], order: list[Column], n: int,
                    spread: Column, buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Exact top ``n`` rows per group, without one task sorting a whole group.

    Rows are first ranked inside (group, bucket of ``spread``) and only each
    bucket's best ``n`` survive; the final ranking per group then sees at most
    ``n * buckets`` rows.  Any row of a group's top ``n`` is in its bucket's
    top ``n``, so the result is exact.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(spread), F.lit(buckets)))
    w_bucket = Window.partitionBy(*group, "_bucket").orderBy(*order)
    best = (bucketed.withColumn("_r", F.row_number().over(w_bucket))
            .filter(F.col("_r") <= n).drop("_r", "_bucket"))
    w_group = Window.partitionBy(*group).orderBy(*order)
    return (best.withColumn(rank_col, F.row_number().over(w_group))
            .filter(F.col(rank_col) <= n))


def key_counts(raw: DataFrame, decoded: bool = True) -> DataFrame:
    """Distinct records per (topic, key); null keys form their own group.

    Keys are decoded before they are grouped, since different malformed bytes
    can decode to the same text.
    """
    key = decode_utf8("key") if decoded else F.col("key")
    records = record_columns(raw, "key").select("topic", key.alias("key"))
    return records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n_records"))


def top_keys(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most distinct records per topic.

    Ties are broken by key in code-point order; null keys are left out.
    Ranking is exact and done per (topic, key bucket) first, so a topic with
    very many keys is not sorted in one task.
    """
    counts = key_counts(raw).filter(F.col("key").isNotNull())
    ranked = top_n_per_group(counts, ["topic"],
                             [F.col("n_records").desc(), F.col("key").asc()], n,
                             spread=F.col("key"))
    return ranked.select("topic", F.col("rank").cast("int").alias("rank"), "key", "n_records")


def approx_distinct_keys(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per topic, and exact rows.

    Keys are hashed as bytes; each task ships a fixed-size sketch per topic.
    ``rsd`` 0.01 keeps the typical relative error near 1%.
    """
    return (raw.groupBy("topic")
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys"),
                 F.count(F.lit(1)).alias("exact_rows")))


def value_size_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of value size in bytes per topic, exact max and count.

    Sizes of distinct records with non-null values.  The percentile sketch
    returns sizes that occur, with rank error at most ``1/accuracy``.
    """
    sizes = (record_columns(raw.withColumn("size", F.octet_length("value")), "size")
             .where("size is not null"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (sizes.groupBy("topic")
            .agg(q.alias("q"), F.max("size").cast("bigint").alias("max_bytes"),
                 F.count(F.lit(1)).alias("n_values"))
            .select("topic",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99"),
                    "max_bytes", "n_values"))


def hot_key_partition_load(raw: DataFrame) -> DataFrame:
    """Share of each topic partition's records carried by its busiest key.

    Keys are compared as bytes and the null key counts as a key.  When
    several key groups tie for the largest, ``top_key_is_null`` is true if
    any of them is the null group.
    """
    per_key = (record_columns(raw, "key").select("topic", "partition", "key")
               .groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n")))
    return (per_key.groupBy("topic", "partition")
            .agg(F.sum("n").cast("bigint").alias("n_records"),
                 F.max("n").alias("top_key_records"),
                 F.max(F.when(F.col("key").isNull(), F.col("n"))).alias("_null_n"))
            .select("topic", "partition", "n_records", "top_key_records",
                    (F.col("top_key_records") / F.col("n_records")).alias("top_share"),
                    F.coalesce(F.col("_null_n") == F.col("top_key_records"), F.lit(False))
                    .alias("top_key_is_null")))


def compacted_snapshot(raw: DataFrame, compact_topics: DataFrame) -> DataFrame:
    """What full compaction keeps: the latest value per (topic, partition, key).

    The record with the largest offset wins; if its value is null (a delete
    marker) the key is gone.  Keys are compared as bytes.  ``max_by`` is a
    partial aggregate, so a hot key is reduced in every task before the
    shuffle.
    """
    topics = compact_topics.select("topic").distinct()
    keyed = (record_columns(raw.join(topics, "topic", "left_semi"), "key", "value")
             .filter(F.col("key").isNotNull())
             .select("topic", "partition", "key", "offset", "value"))
    latest = (keyed.groupBy("topic", "partition", "key")
              .agg(F.max_by(F.struct(F.col("value").isNull().alias("deleted"),
                                     F.col("value").alias("value")), F.col("offset")).alias("w"),
                   F.max("offset").alias("offset")))
    return (latest.filter(~F.col("w.deleted"))
            .select("topic", "partition", decode_utf8("key").alias("key"),
                    decode_utf8(F.col("w.value")).alias("value"), "offset"))


def compact_topics(catalog: DataFrame) -> DataFrame:
    """Topics whose cleanup policy is compaction."""
    return catalog.filter(F.col("cleanup_policy") == "compact").select("topic")
