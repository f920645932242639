"""Streaming jobs on small landed files: drains, restarts, state and sinks."""

import datetime as dt
import os
import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logweave.session import scratch_folder
from logweave.sources.topics import RAW_SCHEMA, kafka_read_options, read_topic_stream
from logweave.sinks.files import list_names
from logweave.sinks.log import kafka_write_options
from logweave.sinks.tables import merge_batch, read_batches, read_merged, write_once
from logweave.streaming import jobs, state
from logweave.streaming.consume import consume, each_record

ARROW = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                   ("key", pa.binary()), ("value", pa.binary()),
                   ("timestamp", pa.timestamp("us")), ("timestamp_type", pa.int32()),
                   ("msg_id", pa.int64()), ("batch_id", pa.int64())])


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def land(folder, batch_id, rows):
    """Write one arrival file; later batches get later modification times."""
    os.makedirs(_local(folder), exist_ok=True)
    cols = {n: [] for n in ARROW.names}
    for r in rows:
        for n in ARROW.names:
            cols[n].append(r.get(n))
    path = os.path.join(_local(folder), f"batch-{batch_id:06d}-{uuid.uuid4().hex[:6]}.parquet")
    pq.write_table(pa.table(cols, schema=ARROW), path)
    os.utime(path, (1_700_000_000 + batch_id, 1_700_000_000 + batch_id))


def rec(batch, topic, part, off, key=None, value=b"v", ts=None):
    return {"topic": topic, "partition": part, "offset": off, "key": key, "value": value,
            "timestamp": ts or dt.datetime(2026, 11, 1), "timestamp_type": 0, "msg_id": None,
            "batch_id": batch}


def stream(spark, folder, files=1):
    from pyspark.sql import types as T

    ntz = T.StructType([T.StructField(f.name, T.TimestampNTZType() if f.name == "timestamp"
                                      else f.dataType) for f in RAW_SCHEMA.fields])
    return read_topic_stream(spark, folder, files_per_trigger=files, schema=ntz)


@pytest.fixture
def work(spark):
    return scratch_folder(spark, "stream-test")


def six_six_three(folder, upto=3):
    files = [[rec(0, "orders", p, o) for p in range(3) for o in range(2)],
             [rec(1, "orders", p, o) for p in range(3) for o in range(2, 4)],
             [rec(2, "orders", p, o) for p in range(3) for o in range(4, 5)]]
    for b in range(upto):
        land(folder, b, files[b])


def test_drain_restart_and_new_checkpoint(spark, work):
    landing = f"{work}/landing"
    six_six_three(landing, upto=2)
    first = jobs.record_batches(stream(spark, landing), f"{work}/out", f"{work}/ck")
    assert Counter(r.batch_id for r in first.collect()) == {0: 6, 1: 6}
    again = jobs.record_batches(stream(spark, landing), f"{work}/out", f"{work}/ck")
    assert again.count() == 0
    land(landing, 2, [rec(2, "orders", p, 4) for p in range(3)])
    third = jobs.record_batches(stream(spark, landing), f"{work}/out", f"{work}/ck")
    assert Counter(r.batch_id for r in third.collect()) == {2: 3}
    fresh = jobs.record_batches(stream(spark, landing), f"{work}/out2", f"{work}/ck2")
    assert fresh.count() == 15


def test_running_count_per_batch(spark, work):
    landing = f"{work}/landing"
    six_six_three(landing)
    got = state.running_count(stream(spark, landing), f"{work}/out", f"{work}/ck")
    assert sorted((r.batch_id, r.total) for r in got.collect()) == [(0, 6), (1, 12), (2, 15)]


def test_write_once_survives_a_crash(spark, work):
    landing = f"{work}/landing"
    six_six_three(landing)
    marker = _local(f"{work}/failed")

    def fail_once(handler):
        def wrapped(batch, epoch):
            handler(batch, epoch)
            if epoch == 1 and not os.path.exists(marker):
                open(marker, "w").close()
                raise RuntimeError("made-up failure for the test")
        return wrapped

    with pytest.raises(Exception):
        jobs.write_once_table(stream(spark, landing), f"{work}/t", f"{work}/ck", fail_once)
    jobs.write_once_table(stream(spark, landing), f"{work}/t", f"{work}/ck", fail_once)
    table = read_batches(spark, f"{work}/t", jobs.decoded_schema(stream(spark, landing)))
    assert table.count() == 15
    assert dict(table.dtypes)["batch_id"] == "bigint"


def test_batch_in_two_files_keeps_all_rows_and_one_range(spark, work):
    landing = f"{work}/landing"
    land(landing, 0, [rec(0, "a", 0, o) for o in range(3)])
    land(landing, 0, [rec(0, "a", 0, o) for o in range(3, 5)])
    jobs.write_once_table(stream(spark, landing), f"{work}/t", f"{work}/ck")
    table = read_batches(spark, f"{work}/t", jobs.decoded_schema(stream(spark, landing)))
    assert sorted(r.offset for r in table.collect()) == [0, 1, 2, 3, 4]
    tagged = jobs.tag_with_ranges(stream(spark, landing), f"{work}/out", f"{work}/ck2")
    assert {(r.from_offset, r.until_offset) for r in tagged.collect()} == {(0, 5)}
    assert tagged.count() == 5


def test_tag_with_ranges_and_positions(spark, work):
    landing = f"{work}/landing"
    land(landing, 0, [rec(0, "a", 0, 0), rec(0, "a", 0, 5), rec(0, "b", 0, 7),
                      rec(0, "b", 0, 7)])
    land(landing, 1, [rec(1, "a", 0, 5), rec(1, "a", 2, 1)])
    got = jobs.tag_with_ranges(stream(spark, landing), f"{work}/out", f"{work}/ck")
    rows = sorted((r.batch_id, r.topic, r.partition, r.offset, r.from_offset, r.until_offset)
                  for r in got.collect())
    assert rows == [(0, "a", 0, 0, 0, 6), (0, "a", 0, 5, 0, 6), (0, "b", 0, 7, 7, 8),
                    (1, "a", 0, 5, 5, 6), (1, "a", 2, 1, 1, 2)]
    pos = {(r.topic, r.partition): r.next_offset
           for r in jobs.committed_positions(spark, f"{work}/out").collect()}
    assert pos == {("a", 0): 6, ("b", 0): 8, ("a", 2): 2}
    report = spark.read.text(f"{work}/out/report").collect()
    assert any(r.value.endswith("a 0 0 6") for r in report)


def test_consume_from_positions_skips_replays(spark, work):
    landing = f"{work}/landing"
    land(landing, 0, [rec(0, "o", 0, o) for o in range(5)] + [rec(0, "o", 1, 0)])
    land(landing, 1, [rec(1, "o", 0, o) for o in range(3, 7)])
    starts = spark.createDataFrame([("o", 0, 2)], "topic string, partition int, start_offset long")
    got = jobs.consume_from_positions(stream(spark, landing), starts, f"{work}/out", f"{work}/ck")
    assert sorted((r.partition, r.offset) for r in got.collect()) == \
        [(0, 2), (0, 3), (0, 4), (0, 5), (0, 6), (1, 0)]


def test_print_pairs_keeps_multiline_and_nulls(spark, work):
    landing = f"{work}/landing"
    land(landing, 0, [rec(0, "d", 0, 0, None, b"two\nlines"), rec(0, "d", 0, 1, b"k", None),
                      rec(0, "d", 0, 2, b"k", b""), rec(0, "d", 0, 3, b"\\n", b"a\xffb")])
    got = Counter(r.line for r in jobs.print_pairs(stream(spark, landing), f"{work}/s",
                                                   f"{work}/ck").collect())
    assert got == Counter(["key=null value=two\nlines", "key=k value=null", "key=k value=",
                           "key=\\n value=a�b"])
    vals = Counter(r.value for r in jobs.print_values(stream(spark, landing), f"{work}/s2",
                                                      f"{work}/ck2").collect())
    assert vals == Counter(["two\nlines", None, "", "a�b"])


def test_counter_stream_restart(spark, work):
    landing = f"{work}/landing"
    os.makedirs(_local(landing), exist_ok=True)
    sch = pa.schema([("counter_key", pa.string()), ("seq", pa.int64()), ("reset_to", pa.int64())])

    def land_ops(n, ops):
        path = os.path.join(_local(landing), f"ops-{n}.parquet")
        pq.write_table(pa.table(list(zip(*ops)), schema=sch), path)
        os.utime(path, (1_700_000_000 + n,) * 2)

    def run():
        s = (spark.readStream.schema("counter_key string, seq long, reset_to long")
             .option("maxFilesPerTrigger", 1).parquet(landing))
        return {r.counter_key: r.counter
                for r in state.counter_stream(s, f"{work}/out", f"{work}/ck").collect()}

    land_ops(0, [("c", i, None) for i in range(10)])
    land_ops(1, [("c", i, None) for i in range(10, 20)] + [("d", 100, 4)])
    assert run() == {"c": 20, "d": 4}
    land_ops(2, [("c", 19, None), ("c", 20, 2)])
    land_ops(3, [("c", 21, None), ("c", 22, None), ("c", 23, None), ("c", 21, None)])
    assert run() == {"c": 5, "d": 4}


def test_snapshot_upserts_are_idempotent(spark, work):
    landing = f"{work}/landing"
    land(landing, 0, [rec(0, "m", 0, 1, b"x", b"1"), rec(0, "m", 0, 2, b"y", b"2"),
                      rec(0, "m", 0, 3, b"x", b"3")])
    land(landing, 1, [rec(1, "m", 0, 4, b"y", None), rec(1, "m", 0, 5, b"X", b"5")])
    land(landing, 2, [rec(2, "m", 0, 1, b"x", b"1"), rec(2, "m", 0, 2, b"y", b"2")])
    got = state.snapshot_updates(stream(spark, landing), f"{work}/out", f"{work}/ck")
    assert sorted((r.key, r.value, r.offset) for r in got.collect()) == \
        [("X", "5", 5), ("x", "3", 3)]


def test_snapshot_keeps_the_first_value_of_an_offset(spark, work):
    landing = f"{work}/landing"
    land(landing, 0, [rec(0, "m", 0, 5, b"k", b"first"), rec(0, "m", 0, 6, b"j", b"old")])
    land(landing, 1, [rec(1, "m", 0, 5, b"k", b"replayed"), rec(1, "m", 0, 7, b"j", b"new")])
    got = state.snapshot_updates(stream(spark, landing), f"{work}/out", f"{work}/ck")
    assert {r.key: r.value for r in got.collect()} == {"k": "first", "j": "new"}


def test_approx_word_counts_bound(spark, work):
    landing = f"{work}/landing"
    words = [f"w{i % 37}" for i in range(400)] + ["hot"] * 300
    for b in range(3):
        chunk = " ".join(words[b::3]).encode()
        land(landing, b, [rec(b, "m", 0, b, None, chunk), rec(b, "m", 0, 10 + b, None, None)])
    got = {r.word: r.est_cnt
           for r in state.approx_word_counts(stream(spark, landing), f"{work}/out",
                                             f"{work}/ck").collect()}
    true = Counter(words)
    assert set(got) == set(true)
    for w, c in true.items():
        assert c <= got[w] <= c + 0.001 * len(words)


def test_busy_counter_over_several_slices(spark, work):
    landing = f"{work}/landing"
    ops = spark.createDataFrame([("hot", i, 100 if i == 13 else None) for i in range(40)],
                                "counter_key string, seq long, reset_to long").coalesce(1)

    def run():
        s = spark.readStream.schema(ops.schema).parquet(landing)
        return state.counter_stream(s, f"{work}/out", f"{work}/ck", slice_ops=8).first().counter

    ops.where("seq < 21").write.parquet(landing)
    assert run() == 107
    ops.where("seq >= 18").write.mode("append").parquet(landing)
    assert run() == 126


def test_sketch_goes_on_after_a_restart(spark, work):
    landing = f"{work}/landing"
    for batch in range(2):
        land(landing, batch, [rec(batch, "m", 0, batch, None, b"a b a")])
        got = state.approx_word_counts(stream(spark, landing), f"{work}/out", f"{work}/ck")
    assert {r.word: r.est_cnt for r in got.collect()} == {"a": 4, "b": 2}


def test_one_call_per_partition(spark, work):
    landing = f"{work}/landing"
    six_six_three(landing)

    def take_two(rows):
        assert next(rows)["value"] == "v"
        next(rows, None)

    got = jobs.call_per_partition(stream(spark, landing, files=2), take_two, f"{work}/out", f"{work}/ck")
    want = {(b, "orders", p, n, 2 * b, 2 * b + n - 1) for b, n in ((0, 2), (1, 2), (2, 1)) for p in range(3)}
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_calls_wait_for_the_whole_batch(spark, work):
    landing = f"{work}/landing"
    for batch, offsets in ((0, (0, 3)), (0, (3, 5)), (1, (5, 6)), (1, (6, 9))):
        land(landing, batch, [rec(batch, "a", 0, o) for o in range(*offsets)])
    got = jobs.call_per_partition(stream(spark, landing), lambda rows: list(rows), f"{work}/out", f"{work}/ck")
    assert sorted(map(tuple, got.collect())) == [(0, "a", 0, 5, 0, 4), (1, "a", 0, 4, 5, 8)]
    land(landing, 2, [rec(2, "a", 0, 9)])
    got = jobs.call_per_partition(stream(spark, landing), lambda rows: list(rows), f"{work}/out", f"{work}/ck")
    assert sorted(map(tuple, got.collect()))[2:] == [(2, "a", 0, 1, 9, 9)]


def test_positions_match_the_finished_batches(spark, work, monkeypatch):
    landing = f"{work}/landing"
    six_six_three(landing)
    write, crash = jobs.write_once, [True]

    def fails_once(batch, number, path, *args):
        if path.endswith("positions") and number == 4 and crash.pop():
            crash.append(False)
            raise RuntimeError("made-up failure for the test")
        return write(batch, number, path, *args)

    monkeypatch.setattr(jobs, "write_once", fails_once)
    with pytest.raises(Exception):
        jobs.tag_with_ranges(stream(spark, landing), f"{work}/out", f"{work}/ck")
    assert {r.next_offset for r in jobs.committed_positions(spark, f"{work}/out").collect()} == {2}
    tagged = jobs.tag_with_ranges(stream(spark, landing), f"{work}/out", f"{work}/ck")
    assert tagged.count() == 15
    assert {r.next_offset for r in jobs.committed_positions(spark, f"{work}/out").collect()} == {5}


def test_readers_see_whole_batches_only(spark, work):
    rows = spark.range(4).selectExpr("id", "id % 2 AS batch_id")
    write_once(rows, 0, f"{work}/t", ["batch_id"])
    # What a writer leaves that was stopped before it was done.
    rows.write.parquet(f"{work}/t/data/write=000000000001-0000-cut")
    assert read_batches(spark, f"{work}/t", rows.schema).count() == 4
    folder = write_once(rows.where("id > 0"), 0, f"{work}/t", ["batch_id"])
    assert {n for n in list_names(spark, folder) if "=" in n} == {"batch_id=0", "batch_id=1"}
    found = read_batches(spark, f"{work}/t", rows.schema)
    assert found.dtypes == rows.dtypes and sorted(r.id for r in found.collect()) == [1, 2, 3]


def test_merged_tables_stay_small(spark, work):
    def merge(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    path, schema = f"{work}/t", "k bigint, n bigint"
    for epoch in range(13):
        merge_batch(spark.range(3).selectExpr("id AS k", "id AS n"), epoch, path, merge, every=3)
        if epoch in (5, 11):  # a retry of a micro-batch that merges
            merge_batch(spark.range(3).selectExpr("id AS k", "id AS n"), epoch, path, merge, every=3)
        assert {r.k: r.n for r in read_merged(spark, path, schema, merge).collect()} == {
            k: k * (epoch + 1) for k in range(3)}
    assert len(list_names(spark, f"{path}/data")) == 0
    assert sum(len(list_names(spark, f"{path}/{part}/data")) for part in ("changes", "merged")) <= 6


def test_order_demand_corrects_itself(spark, work):
    landing = f"{work}/landing"
    hour = dt.datetime(2026, 11, 1, 7)

    def order(batch, part, off, no, product, qty, minutes=0, rest=""):
        value = f"order {no} for product {product} qty {qty}{rest}".encode()
        return rec(batch, "order_record", part, off, None, value, hour + dt.timedelta(minutes=minutes))

    def run():
        got = state.order_demand(stream(spark, landing), f"{work}/out", f"{work}/ck").collect()
        return {(r.hour_start.hour, r.product): (r.n_orders, r.quantity) for r in got}

    land(landing, 0, [order(0, 1, 5, "1", "sku-a", 3), order(0, 1, 6, "2", "sku-a", 4, 61), order(0, 1, 7, "1", "sku-b", 9)])
    # The same batch goes on: an earlier row of order 1 corrects the totals.
    land(landing, 0, [order(0, 0, 9, "1", "sku-c", 5), order(0, 0, 10, "3", "sku-a", 1, -300, " gift\nwrapped")])
    assert run() == {(7, "sku-c"): (1, 5), (8, "sku-a"): (1, 4), (2, "sku-a"): (1, 1)}
    bad = [order(1, 0, 20, "8", "a b", 1), order(1, 0, 21, "8", "a", 1234567890), order(1, 0, 22, "8", "a", 1, 0, "x"),
           rec(1, "order_record", 0, 23, None, b"order 8 for product \xff qty 1"), rec(1, "order_record", 0, 24, None, None)]
    land(landing, 1, [order(0, 1, 6, "2", "sku-a", 4, 61) | {"batch_id": 1}, order(1, 0, 19, "4", "sku-a", 2, 70), *bad])
    assert run() == {(7, "sku-c"): (1, 5), (8, "sku-a"): (2, 6), (2, "sku-a"): (1, 1)}


def test_orders_with_near_numbers_share_state(spark, work):
    landing, hour = f"{work}/landing", dt.datetime(2026, 11, 1, 7)
    numbers = [*map(str, range(9_000, 11_000)), "09000", "7"]
    for batch in (0, 1):  # the second batch sends all orders again
        land(landing, batch, [rec(batch, "order_record", 0, i, None, f"order {no} for product a qty 2".encode(), hour)
                              for i, no in enumerate(numbers)])
    got = state.order_demand(stream(spark, landing), f"{work}/out", f"{work}/ck").collect()
    assert [(r.n_orders, r.quantity) for r in got] == [(2002, 4004)]
    assert spark.read.format("statestore").load(f"{work}/ck").count() == 3  # "", "0" and "1"


def test_every_batch_is_measured(spark, work):
    landing = f"{work}/landing"
    for batch in range(105):  # more than Spark keeps reports of
        land(landing, batch, [rec(batch, "a", 0, 2 * batch), rec(batch, "a", 0, 2 * batch)][:1 + batch % 2])
    got = sorted(jobs.measured_batches(stream(spark, landing), f"{work}/out", f"{work}/ck").collect())
    assert [(r.batch_id, r.n_rows) for r in got] == [(b, 1 + b % 2) for b in range(105)]
    assert all(r.duration_ms >= 1 and r.rows_per_second == r.n_rows * 1000 / r.duration_ms for r in got)


def test_cores_share_a_large_landed_file(spark, work):
    landing = f"{work}/landing"
    os.makedirs(_local(landing))
    rows = pa.table({n: pa.array([r[n] for r in (rec(5, "a", 0, i, None, os.urandom(1000)) for i in range(3000))], ARROW.field(n).type)
                     for n in ARROW.names})
    pq.write_table(rows, f"{_local(landing)}/large.parquet", row_group_size=250)
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    got = jobs.measured_batches(stream(spark, landing), f"{work}/out", f"{work}/ck").collect()
    assert [(r.batch_id, r.n_rows) for r in got] == [(5, 3000)]
    folder = f"{work}/out/rows/data/{list_names(spark, f'{work}/out/rows/data')[0]}/batch_id=5"
    assert len(list_names(spark, folder, "part-*")) > 1  # one per task
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before


def test_an_empty_log_gives_empty_tables(spark, work):
    landing = f"{work}/landing"
    os.makedirs(_local(landing))
    runs = {"count": state.running_count, "keys": state.running_key_counts, "words": state.streaming_word_count,
            "sketch": state.approx_word_counts, "snapshot": state.snapshot_updates, "demand": state.order_demand,
            "tags": jobs.tag_with_ranges, "rows": jobs.record_batches, "latency": jobs.measured_batches}
    for name, run in runs.items():
        assert run(stream(spark, landing), f"{work}/{name}", f"{work}/{name}-ck").count() == 0, name
    assert jobs.committed_positions(spark, f"{work}/tags").count() == 0


def test_time_box_and_record_hook(spark, work):
    landing = f"{work}/landing"
    six_six_three(landing)
    seen = spark.sparkContext.accumulator(0)
    query = consume(stream(spark, landing), each_record(lambda row: seen.add(1)), f"{work}/ck",
                    every="1 second", timeout_s=12)
    assert not query.isActive and seen.value == 15


def test_only_listed_partitions_are_replayed(spark, work):
    landing = f"{work}/landing"
    six_six_three(landing)
    starts = spark.createDataFrame([("orders", 1, 3)], "topic string, partition int, start_offset long")
    got = jobs.consume_from_positions(stream(spark, landing), starts, f"{work}/out", f"{work}/ck", unlisted=False)
    assert sorted((r.partition, r.offset) for r in got.collect()) == [(1, 3), (1, 4)]


def test_kafka_option_maps():
    opts = kafka_read_options("b1:9092,b2:9092", ["t1", "t2"], read_committed=True,
                              allow_gaps=True, max_offsets_per_trigger=1000)
    assert opts == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "t1,t2",
                    "startingOffsets": "earliest", "kafka.isolation.level": "read_committed",
                    "failOnDataLoss": "false", "maxOffsetsPerTrigger": "1000"}
    assert "group.id" not in opts and "enable.auto.commit" not in opts
    w = kafka_write_options("b1:9092")
    assert w["kafka.enable.idempotence"] == "true" and "kafka.group.id" not in w
