"""Streaming jobs that take each record once, against plain-Python versions of the whole log."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from logweave.session import scratch_folder
from logweave.sinks.tables import read_batches
from logweave.sources.tables import read_table
from logweave.streaming import records
from logweave.streaming.consume import drain
from tests import brute
from tests.test_streaming import land, rec, stream

SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
FORMATS = {"order_text": rf"order [0-9]+ for product [^{SPACE}]+ qty [0-9]+( .*)?",
           "name_number": rf"[^{SPACE}]+[{SPACE}]+-?[0-9]+",
           "log_line": rf"[^{SPACE}]+ [^{SPACE}]+ [^\n]+ req=.*"}
MADE_UP = [b"order 1 for product p qty 2", b"order 1 for product p qty 2x", b"bob  -3", b"bob 3 ", None, b"", b"\xff",
           b"ERROR web a b req=", b"ERROR web  req=1", b"ERROR web down\n req=1", b"ERROR web down req=2\nat line 1"]


@pytest.fixture(scope="module", params=["sf0.001", "odd", "made up"])
def log(request, data_root):
    """Rows of a log, also grouped into four files in order of arrival."""
    if request.param == "made up":
        # Made-up values, late and repeated records, and two rows of one record that differ.
        start = dt.datetime(2026, 11, 1, 12)
        rows = [rec(b, topic, 0, 100 * b + i - 3 * (i == 0) * (b > 0), (b"a", b"A", None)[i % 3], v,
                    start + dt.timedelta(minutes=(7 * i * b) % 61 - 30 * (b == 3)))
                for b in range(4) for topic in ("order_record", "member_account", "dev_log", "other")
                for i, v in enumerate(MADE_UP)]
        rows += [{**r, "batch_id": r["batch_id"] + 1, "value": b"changed"} for r in rows[::5] if r["batch_id"] < 3]
    else:
        rows = brute.table(f"{data_root}/{request.param}", "topic_records")
    rows = [{**r, "timestamp": r["timestamp"].replace(tzinfo=None)} for r in rows]
    newest = max(r["batch_id"] for r in rows)
    by_file = defaultdict(list)
    for r in rows:
        by_file[4 * r["batch_id"] // (newest + 1)].append(r)
    return rows, by_file


def in_two_runs(spark, log, run):
    """Run the job on half of the files, then on all with the same checkpoint."""
    rows, by_file = log
    work = scratch_folder(spark, "records-test")
    for files in ((0, 1), (2, 3)):
        for n in files:
            land(f"{work}/landing", n, by_file[n])
        got = run(stream(spark, f"{work}/landing"), f"{work}/out", f"{work}/ck")
    return brute.distinct_records(rows), got, work


def bag(df):
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect())


def test_records_are_checked_once(spark, log, data_root):
    catalog = brute.table(f"{data_root}/sf0.001", "topic_config")
    rows, got, work = in_two_runs(spark, log, lambda s, out, ck: records.set_aside_invalid(
        s, read_table(spark, f"{data_root}/sf0.001", "topic_config"), out, ck))
    known = {c["topic"]: c for c in catalog}
    rejected, accepted = Counter(), Counter()
    for r in rows:
        topic, value = known.get(r["topic"]), r["value"]
        if topic is None:
            reason = "unknown topic"
        elif value is None:
            reason = None if topic["cleanup_policy"] == "compact" else "no value"
        elif not brute.is_valid_utf8(value):
            reason = "not UTF-8"
        else:
            form = FORMATS.get(topic["value_format"], ".*")
            reason = None if re.fullmatch(form, value.decode(), re.S) else "wrong format"
        place = r["topic"], r["partition"], r["offset"], r["key"], r["value"]
        if reason:
            rejected[*place, reason] += 1
        else:
            accepted[*place, r["timestamp"], r["timestamp_type"], r["msg_id"], r["batch_id"]] += 1
    assert rejected and bag(got) == rejected
    passed = read_batches(spark, f"{work}/out/accepted", stream(spark, f"{work}/landing").schema)
    assert bag(passed) == accepted


def test_error_incidents(spark, log):
    rows, got, _ = in_two_runs(spark, log, lambda s, out, ck: records.error_incidents(
        s.where("topic = 'dev_log'"), out, ck))
    errors = defaultdict(list)
    for r in rows:
        m = re.fullmatch(r"ERROR ([^ ]+) (.+?) req=.*", (brute.dec(r["value"]) or "").split("\n")[0], re.S)
        if m and r["topic"] == "dev_log":
            errors[m[1]].append(r["timestamp"])
    want = Counter()
    for service, times in errors.items():
        incidents = []
        for at in sorted(times):
            if incidents and at - incidents[-1][-1] <= dt.timedelta(minutes=10):
                incidents[-1].append(at)
            else:
                incidents.append([at])
        want.update((service, i[0], i[-1], len(i)) for i in incidents)
    assert want and bag(got) == want


def test_account_history(spark, log):
    rows, got, _ = in_two_runs(spark, log, lambda s, out, ck: records.account_history(
        s.where("topic = 'member_account'"), out, ck))
    accounts = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        if r["topic"] == "member_account" and r["key"] is not None:
            accounts[r["key"]][r["timestamp"]] = r
    want = Counter()
    for versions in accounts.values():
        times = sorted(versions)
        for at, until in zip(times, [*times[1:], None], strict=True):
            r = versions[at]
            if r["value"] is not None:
                want[r["partition"], r["offset"], brute.dec(r["key"]), brute.dec(r["value"]), at, until] += 1
    assert want and bag(got) == want


def test_nothing_received(spark, data_root):
    work = scratch_folder(spark, "records-test")
    land(f"{work}/landing", 0, [])
    empty = stream(spark, f"{work}/landing")
    catalog = read_table(spark, f"{data_root}/sf0.001", "topic_config")
    assert records.set_aside_invalid(empty, catalog, f"{work}/1", f"{work}/ck1").isEmpty()
    assert records.error_incidents(empty, f"{work}/2", f"{work}/ck2").isEmpty()
    assert records.account_history(empty, f"{work}/3", f"{work}/ck3").isEmpty()


def test_large_numbers_stay_exact(spark):
    work = scratch_folder(spark, "records-test")
    rows = [{**rec(0, "t", 0, n), "msg_id": m} for n, m in enumerate([None, 2**60 + 1])]
    land(f"{work}/landing", 0, rows)
    got = []
    drain(records.first_receptions(stream(spark, f"{work}/landing")),
          lambda batch, _: got.extend(batch.orderBy("offset").collect()), f"{work}/ck", "update")
    assert [r.msg_id for r in got] == [None, 2**60 + 1]
