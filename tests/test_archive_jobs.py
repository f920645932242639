"""Retention, migration, open transactions and response times, against plain-Python versions."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from logweave.operators.transactions import open_transactions
from logweave.plans import archive_jobs, business_jobs, log_reads
from logweave.session import scratch_folder
from logweave.sources.tables import read_table
from tests import brute

PAYLOAD = ("key", "value", "timestamp", "timestamp_type", "msg_id")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def bag(df):
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect())


def partitions(rows):
    found = defaultdict(list)
    for r in brute.distinct_records(rows):
        found[r["topic"], r["partition"]].append(r)
    return {k: sorted(v, key=lambda r: r["offset"]) for k, v in found.items()}


@pytest.mark.parametrize("now", ["2026-11-18 00:00:00", "2026-11-12 06:00:00"])
def test_retention(spark, folder, now):
    rows = brute.table(folder, "topic_records")
    hours = {c["topic"]: c["retention_hours"] for c in brute.table(folder, "topic_config")
             if c["cleanup_policy"] == "delete" and c["retention_hours"] is not None}
    want, starts = Counter(), {}
    for (topic, partition), log in partitions(rows).items():
        zone = log[0]["timestamp"].tzinfo
        limit = dt.datetime.fromisoformat(now).replace(tzinfo=zone) - dt.timedelta(hours=hours.get(topic, 10**6))
        start = next((r["offset"] for r in log if r["timestamp"] >= limit), log[-1]["offset"] + 1)
        below = sum(r["offset"] < start for r in log)
        starts[topic, partition] = start
        want[topic, partition, start, below, len(log) - below] += 1
    out = scratch_folder(spark, "retention-test")
    assert bag(archive_jobs.expire_archive(spark, folder, out, now)) == want
    left = read_table(spark, out, "topic_records")
    columns = list(rows[0])
    assert bag(left.select(*columns).drop("timestamp")) == Counter(
        tuple(r[c] for c in columns if c != "timestamp") for r in rows if r["offset"] >= starts[r["topic"], r["partition"]])
    again = archive_jobs.retained_from(left, read_table(spark, folder, "topic_config"), now)
    assert all(starts[r.topic, r.partition] == r.position for r in again.collect())


def test_migration(spark, folder):
    logs = partitions(brute.table(folder, "topic_records"))
    out = scratch_folder(spark, "migration-test")
    got = archive_jobs.migrate_log(spark, folder, out)
    assert bag(got.drop("timestamp")) == Counter(
        (*place, n, r["offset"], *(r[c] for c in PAYLOAD if c != "timestamp"))
        for place, log in logs.items() for n, r in enumerate(log))
    latest = {}
    for c in brute.table(folder, "consumer_commits"):
        place = c["group_id"], c["topic"], c["partition"]
        latest[place] = max(latest.get(place, (c["committed_at"], -1)), (c["committed_at"], c["next_offset"]))
    assert bag(spark.read.parquet(f"{out}/positions")) == Counter(
        (*place, sum(r["offset"] < at for r in logs.get(place[1:], ()))) for place, (_, at) in latest.items())


def test_open_transactions(spark, folder):
    entries = {(e["topic"], e["partition"], e["offset"]): e for e in brute.table(folder, "txn_log")}.values()
    ends, records, pending = defaultdict(lambda: -1), defaultdict(list), defaultdict(list)
    for e in entries:
        if e["entry_type"] in ("commit", "abort"):
            producer = e["topic"], e["partition"], e["producer_id"]
            ends[producer] = max(ends[producer], e["offset"])
        else:
            records[e["topic"], e["partition"]].append(e["offset"])
    for e in entries:
        producer = e["topic"], e["partition"], e["producer_id"]
        if e["entry_type"] not in ("commit", "abort") and e["transactional"] and e["offset"] > ends[producer]:
            pending[producer].append((e["offset"], e["timestamp"]))
    want = Counter((*p, *min(found), len(found), sum(o >= min(found)[0] for o in records[p[:2]]))
                   for p, found in pending.items())
    assert want
    untimed = Counter(r[:4] + r[5:] for r in want)
    assert bag(log_reads.unfinished_transactions(spark, folder).drop("open_since")) == untimed
    small_slices = open_transactions(read_table(spark, folder, "txn_log"), slice_offsets=7)
    assert bag(small_slices.drop("open_since")) == untimed
    assert {r.open_since.replace(tzinfo=None) for r in small_slices.collect()} == {r[4].replace(tzinfo=None) for r in want}


def test_service_response_times(spark, folder):
    groups = defaultdict(list)
    for r in brute.distinct_records(brute.table(folder, "topic_records")):
        line = (brute.dec(r["value"]) or "").split("\n")[0]
        m = re.fullmatch(r"([^ ]+) ([^ ]+) (.+?) req=[^ ]+ ms=([0-9]{1,9})( .*)?", line, re.S)
        if r["topic"] == "dev_log" and m:
            hour = r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
            groups[hour, m[2]].append((int(m[4]), m[1] == "ERROR"))
    want = Counter()
    for group, found in groups.items():
        times = sorted(ms for ms, _ in found)
        want[*group, len(found), sum(e for _, e in found), times[-(-95 * len(times) // 100) - 1]] += 1
    assert want and bag(business_jobs.service_response_times(spark, folder)) == want
