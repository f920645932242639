"""Jobs on what messages and files say, against plain-Python versions."""

import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from logweave.operators.transactions import committed_records
from logweave.plans import business_jobs, log_reads
from tests import brute


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def committed(entries):
    entries = {(e["topic"], e["partition"], e["offset"]): e for e in entries}
    by_partition = defaultdict(list)
    for (topic, partition, _), e in sorted(entries.items()):
        by_partition[topic, partition].append(e)
    for log in by_partition.values():
        ending, readable = {}, []
        for e in reversed(log):
            if e["entry_type"] in ("commit", "abort"):
                ending[e["producer_id"]] = e["entry_type"]
            elif e["transactional"] and e["producer_id"] not in ending:
                readable = []
            elif not e["transactional"] or ending[e["producer_id"]] == "commit":
                readable.append(e)
        yield from readable


def test_committed_records(spark, folder):
    want = Counter((e["topic"], e["partition"], e["offset"], brute.dec(e["key"]), brute.dec(e["value"]))
                   for e in committed(brute.table(folder, "txn_log")))
    assert want and bag(log_reads.scan_committed(spark, folder)) == want


def test_markers_are_found_across_slices(spark):
    # (offset, producer, transactional, type): 1 commits far away, 2 aborts, 3 stays open at 40.
    log = [(0, 1, True, "record"), (1, 2, True, "record"), (2, 3, False, "record"),
           (30, 2, True, "abort"), (31, 1, True, "commit"), (40, 3, True, "record"),
           (41, 1, False, "record")]
    entries = spark.createDataFrame([("t", 0, *e) for e in log],
                                    "topic string, partition int, offset bigint, producer_id bigint, "
                                    "transactional boolean, entry_type string")
    got = committed_records(entries, slice_offsets=4)
    assert sorted(r.offset for r in got.collect()) == [0, 2]


def test_member_balances(spark, folder):
    space = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
    pair = re.compile(rf"{space}*({space.replace('[', '[^', 1)}+){space}+(-?[0-9]{{1,18}}){space}*")
    want = defaultdict(lambda: [0, 0])
    bad = 0
    for text in {f["content"] for f in brute.table(folder, "text_files")} - {None}:
        for line in brute.split_lines(text):
            if m := pair.fullmatch(line):
                want[m[1]][0] += 1
                want[m[1]][1] += int(m[2])
            elif not re.fullmatch(f"{space}*", line):
                bad += 1
    from logweave.session import scratch_folder

    out = scratch_folder(spark, "balances-test")
    got = bag(business_jobs.member_balances(spark, folder, out))
    assert got == Counter((k, n, Decimal(total)) for k, (n, total) in want.items())
    assert spark.read.parquet(f"{out}/quarantine").count() == bad


def test_error_groups(spark, folder):
    want = defaultdict(list)
    for r in brute.distinct_records(brute.table(folder, "topic_records")):
        if r["topic"] == "dev_log" and r["value"] is not None:
            text = brute.dec(r["value"])
            m = re.fullmatch(r"([^ ]+) ([^ ]+) (.+?) req=.*", text.split("\n")[0], re.S)
            if m and m[1] == "ERROR":
                want[m[2], m[3]].append((r["timestamp"], "\n" in text))
    got = bag(business_jobs.error_groups(spark, folder))
    assert got == Counter((*k, len(v), sum(t for _, t in v), min(v)[0], max(v)[0]) for k, v in want.items())


def test_order_accounts(spark, folder):
    records = brute.distinct_records(brute.table(folder, "topic_records"))
    lines = defaultdict(list)
    for r in records:
        if r["topic"] == "member_account" and r["key"] is not None:
            lines[r["key"]].append((r["timestamp"], r["partition"], r["offset"], r["value"]))
    want = Counter()
    for r in records:
        if r["topic"] == "order_record":
            past = [a for a in lines.get(r["key"], ()) if a[0] <= r["timestamp"]]
            at, _, _, value = max(past, key=lambda a: a[:3], default=(None,) * 4)
            want[r["partition"], r["offset"], r["timestamp"], brute.dec(r["key"]), brute.dec(r["value"]),
                 brute.dec(value), None if value is None else at] += 1
    assert want and bag(business_jobs.order_accounts(spark, folder)) == want


def test_rows_that_go_on(spark, folder):
    rows = brute.table(folder, "topic_records")
    valid, _ = log_reads.split_malformed(spark, folder)
    assert valid.count() == sum(r["value"] is None or brute.is_valid_utf8(r["value"])
                                for r in brute.distinct_records(rows))
    known, unknown = log_reads.split_unknown_topics(spark, folder)
    names = {c["topic"] for c in brute.table(folder, "topic_config")}
    assert known.count() == sum(r["topic"] in names for r in rows)
    assert known.where(~F.col("topic").isin(*names)).isEmpty() and known.count() + unknown.count() == len(rows)
