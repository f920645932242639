"""Record, offset, key and counter operators on small hand-made logs."""

import re

from pyspark.sql import Row
from pyspark.sql import functions as F

from logweave.functions.layouts import debug_line, pair_line, record_text
from logweave.operators.commits import commit_regressions, consumer_lag, latest_positions
from logweave.operators.counters import counter_trace, counter_values, global_counter
from logweave.operators.keys import top_keys
from logweave.operators.offsets import offset_gaps, offset_ranges, positions, with_ranges
from logweave.operators.ordered import previous_in_order
from logweave.operators.records import decode_records, distinct_records, malformed_values, redelivered_records

RAW = ("topic string, partition int, offset long, key binary, value binary, "
       "batch_id long, msg_id long")


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_decode_and_layouts(spark):
    df = decode_records(raw(spark, [("t", 0, 0, None, b"x", 0, None),
                                    ("t", 0, 1, b"k", b"a\xffb", 0, None),
                                    ("t", 0, 2, b"k", None, 0, None)]))
    got = df.select(pair_line("key", "value").alias("p"), debug_line("key", "value").alias("d"),
                    record_text("key", "value", "partition", "offset").alias("r")).collect()
    assert got[0].p == "key=null value=x"
    assert got[1].p == "key=k value=a�b"
    assert got[2].p == "key=k value=null"
    assert got[0].d == "======Record========null,====x"
    assert got[1].r == "Record Key k\nRecord value a�b\nRecord partition 0\nRecord offset 1"


def test_malformed_only_bad_bytes(spark):
    df = raw(spark, [("t", 0, 0, None, b"ok", 0, None), ("t", 0, 1, None, b"", 0, None),
                     ("t", 0, 2, None, None, 0, None), ("t", 0, 3, None, b"\xe2\x82", 0, None)])
    got = malformed_values(df).collect()
    assert [(r.offset, bytes(r.raw), r.repaired) for r in got] == [(3, b"\xe2\x82", "�")]


def test_distinct_keeps_first_arrival(spark):
    df = raw(spark, [("t", 0, 5, b"late", b"v2", 3, 1), ("t", 0, 5, b"early", b"v1", 2, 1),
                     ("t", 0, 5, b"early", b"v1", 2, 1)])
    r = distinct_records(df, keep_first_batch=True).collect()
    assert len(r) == 1 and bytes(r[0].key) == b"early" and r[0].first_batch_id == 2


def test_ranges_with_gaps_and_shared_partitions(spark):
    df = raw(spark, [("a", 0, 0, None, b"", 0, None), ("a", 0, 1, None, b"", 0, None),
                     ("a", 0, 5, None, b"", 0, None), ("a", 0, 5, None, b"", 0, None),
                     ("b", 0, 10, None, b"", 0, None), ("b", 7, 3, None, b"", 0, None),
                     ("b", 2, 4, None, b"", 0, None)])
    ranges = {(r.topic, r.partition): (r.from_offset, r.until_offset, r.n_records, r.n_missing)
              for r in offset_ranges(df, with_missing=True).collect()}
    assert ranges[("a", 0)] == (0, 6, 3, 3)
    assert ranges[("b", 0)] == (10, 11, 1, 0)
    assert ranges[("b", 7)] == (3, 4, 1, 0) and ranges[("b", 2)] == (4, 5, 1, 0)
    tagged = with_ranges(df.dropDuplicates(["batch_id", "topic", "partition", "offset"]))
    assert tagged.count() == 6
    assert tagged.filter((F.col("offset") < F.col("from_offset"))
                         | (F.col("offset") >= F.col("until_offset"))).count() == 0
    assert offset_ranges(df.limit(0)).count() == 0


def test_positions_from_ranges(spark):
    df = raw(spark, [("orders", i % 3, i // 3, None, f"order-{i}".encode(), 0, i)
                     for i in range(12)])
    pos = {(r.topic, r.partition): r.next_offset for r in positions(offset_ranges(df)).collect()}
    assert pos == {("orders", 0): 4, ("orders", 1): 4, ("orders", 2): 4}


def test_offset_gaps_across_slices(spark):
    offs = [0, 1, 4, (1 << 20) - 1, (1 << 20) + 3, 3 << 20]
    df = spark.createDataFrame([("t", 1, o) for o in offs], "topic string, partition int, offset long")
    got = sorted((r.gap_from, r.gap_until, r.n_missing) for r in offset_gaps(df).collect())
    want = [(a + 1, b, b - a - 1) for a, b in zip(offs, offs[1:]) if b > a + 1]
    assert got == sorted(want)


def test_previous_in_order_across_slices(spark):
    rows = [("g", t, v) for t, v in [(1, 5), (2, 3), (9, 4), (10, 1), (25, 2)]]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    out = previous_in_order(df, ["g"], ["t"], ["v"], F.floor(F.col("t") / 8))
    got = {r.t: r.prev_v for r in out.collect()}
    assert got == {1: None, 2: 5, 9: 3, 10: 4, 25: 1}


def test_top_keys_ties_and_nulls(spark):
    rows = [("t", 0, i, k, b"", 0, None) for i, k in
            enumerate([b"b", b"a", b"b", b"a", b"c", None, None, None])]
    got = [(r.rank, r.key, r.n_records) for r in top_keys(raw(spark, rows), n=2).orderBy("rank")
           .collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


OPS = "counter_key string, seq long, reset_to long"


def test_counter_increment_reset_scenario(spark):
    ops = [("c", i, None) for i in range(20)]
    assert counter_values(spark.createDataFrame(ops, OPS)).first().counter == 20
    ops.append(("c", 20, 2))
    assert counter_values(spark.createDataFrame(ops, OPS)).first().counter == 2
    ops += [("c", 21 + i, None) for i in range(3)] + [("c", 21, None)]
    df = spark.createDataFrame(ops, OPS)
    assert counter_values(df).first().counter == 5
    g = global_counter(df).first()
    assert (g.counter, g.n_ops, g.n_resets) == (5, 24, 1)


def test_counter_trace_across_slices(spark):
    ops = [("k", 1, None), ("k", 2, None), ("j", 3, 7), ("k", 5, 10), ("k", 9, None),
           ("k", 17, None), ("j", 18, None), ("k", 33, 1), ("k", 40, None)]
    df = spark.createDataFrame(ops, OPS)
    got = {r.seq: r.value_after for r in counter_trace(df, slice_size=8).collect()}
    assert got == {1: 1, 2: 2, 3: 7, 5: 10, 9: 11, 17: 12, 18: 8, 33: 1, 40: 2}
    last = {r.counter_key: r.counter for r in counter_values(df).collect()}
    assert last == {"k": 2, "j": 8}


COMMITS = "group_id string, topic string, partition int, next_offset long, committed_at timestamp"


def test_redelivered_records_are_found_in_ranges(spark):
    got = [("a", 0, o, b) for b in (1, 2) for o in range(640 * b, 640 * b + 640)]  # nothing twice
    again = [("a", 0, 63, 4), ("a", 0, 63, 9), ("a", 0, 63, 9), ("a", 0, 640, 3), ("a", 0, 640, 2), ("a", 1, 64, 5), ("a", 1, 64, 5),
             ("a", 0, -1, 7), ("a", 0, -1, 8)]
    found = redelivered_records(spark.createDataFrame(got + again, "topic string, partition int, offset long, batch_id long"))
    assert sorted(map(tuple, found.collect())) == [("a", 0, -1, 2, 7, 8), ("a", 0, 63, 2, 4, 9), ("a", 0, 640, 3, 1, 3)]
    assert "hashpartitioning(topic#" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert not re.search(r"hashpartitioning\([^)]*offset#", plan)  # no shuffle has a row per record


def test_positions_regressions_and_lag(spark):
    import datetime as dt

    t = dt.datetime(2026, 11, 1)
    commits = spark.createDataFrame([
        ("g", "a", 0, 5, t), ("g", "a", 0, 8, t + dt.timedelta(days=1)),
        ("g", "a", 0, 6, t + dt.timedelta(days=3)), ("g", "a", 0, 6, t + dt.timedelta(days=3)),
        ("g", "a", 1, 2, t), ("h", "a", 0, 100, t)], COMMITS)
    pos = {(r.group_id, r.partition): r.next_offset for r in latest_positions(commits).collect()}
    assert pos == {("g", 0): 6, ("g", 1): 2, ("h", 0): 100}
    reg = [(r.next_offset, r.prev_next_offset) for r in commit_regressions(commits).collect()]
    assert reg == [(6, 8)]
    recs = spark.createDataFrame([("a", 0, o) for o in [1, 5, 6, 7, 9, 9]],
                                 "topic string, partition int, offset long")
    lag = {(r.group_id, r.partition): (r.position, r.end_offset, r.lag, r.n_pending)
           for r in consumer_lag(commits, recs, block=4).collect()}
    assert lag[("g", 0)] == (6, 10, 4, 3)
    assert lag[("g", 1)] == (2, None, None, 0)
    assert lag[("h", 0)] == (100, 10, -90, 0)


def test_ordinal_across_slices(spark):
    from logweave.operators.ordered import ordinal_in_order

    offs = [3, 9, 1, 17, 16, 40, 8]
    df = spark.createDataFrame([("t", o) for o in offs] + [("u", 5)], "g string, o long")
    got = {(r.g, r.o): r.ordinal
           for r in ordinal_in_order(df, ["g"], "o", F.floor(F.col("o") / 8)).collect()}
    want = {("t", o): i + 1 for i, o in enumerate(sorted(offs))}
    want[("u", 5)] = 1
    assert got == want


def test_starting_offsets_json(spark, odd):
    import json

    from logweave.plans.commit_reports import group_starting_offsets
    from tests import brute

    latest = {}
    for c in brute.table(odd, "consumer_commits"):
        k = (c["group_id"], c["topic"], c["partition"])
        v = (c["committed_at"], c["next_offset"])
        latest[k] = max(latest.get(k, v), v)
    want = {}
    parts = {(r["topic"], r["partition"]) for r in brute.table(odd, "topic_records")}
    for g, t in {(g, t) for g, t, _ in latest}:
        want[g, t] = {t: {str(p): -2 for u, p in parts if u == t}}
    for (g, t, p), (_, n) in latest.items():
        want.setdefault((g, t), {}).setdefault(t, {})[str(p)] = n
    got = {(r.group_id, r.topic): json.loads(r.starting_offsets)
           for r in group_starting_offsets(spark, odd).collect()}
    assert got == want


def test_keys_that_decode_alike_are_one_key(spark):
    from logweave.operators.keys import key_counts, top_keys

    # Made-up malformed keys.
    raw = spark.createDataFrame(
        [("t", 0, o, bytearray(k), 0) for o, k in enumerate((b"a\xff", b"a\xfe", b"b"))],
        "topic string, partition int, offset bigint, key binary, batch_id bigint")
    assert {(r.key, r.n_records) for r in key_counts(raw).collect()} == {("a\ufffd", 2), ("b", 1)}
    assert [(r.rank, r.key) for r in top_keys(raw).collect()] == [(1, "a\ufffd"), (2, "b")]


def test_starting_offsets_name_partitions_without_commits(spark):
    import json

    from logweave.operators.commits import starting_offsets_json

    commits = spark.createDataFrame([("g", "t", 1, "2026-11-01", 7)],
                                    "group_id string, topic string, partition int, "
                                    "committed_at string, next_offset bigint")
    partitions = spark.createDataFrame([("t", 0), ("t", 1), ("u", 0)], "topic string, partition int")
    row = starting_offsets_json(commits, partitions).first()
    assert json.loads(row.starting_offsets) == {"t": {"0": -2, "1": 7}}
