"""Queries whose output holds decoded values, checked against plain Python."""

from collections import Counter

import pytest

from logweave.plans import (
    commit_reports, delivery_reports, key_reports, log_reads, offset_reports,
)
from tests import brute


@pytest.fixture(scope="module")
def rows(odd):
    return brute.table(odd, "topic_records")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_topic_scan(spark, odd, rows):
    want = Counter((r["topic"], r["partition"], r["offset"], brute.dec(r["key"]),
                    brute.dec(r["value"])) for r in rows if r["topic"] == "dev_log")
    assert bag(log_reads.scan_topics(spark, odd)) == want


def test_decode_records(spark, odd, rows):
    want = Counter((r["topic"], r["partition"], r["offset"], brute.dec(r["key"]),
                    brute.dec(r["value"]), r["timestamp"], r["batch_id"], r["msg_id"])
                   for r in rows)
    assert bag(log_reads.decoded_log(spark, odd)) == want


def test_value_scan_and_upper(spark, odd, rows):
    want = Counter((brute.dec(r["value"]),) for r in rows if r["topic"] == "order_record")
    assert bag(log_reads.scan_values(spark, odd)) == want
    up = Counter((None if r["value"] is None else brute.dec(r["value"]).upper(),) for r in rows)
    assert bag(log_reads.upper_values(spark, odd)) == up


def test_pairs_fields_debug(spark, odd, rows):
    kv = Counter((brute.dec(r["key"]), brute.dec(r["value"])) for r in rows)
    assert bag(log_reads.log_key_values(spark, odd)) == kv
    fields = Counter((brute.dec(r["key"]), brute.dec(r["value"]), r["partition"], r["offset"])
                     for r in rows)
    assert bag(log_reads.log_record_fields(spark, odd)) == fields
    dbg = Counter(("======Record========" + ("null" if r["key"] is None else brute.dec(r["key"]))
                   + ",====" + ("null" if r["value"] is None else brute.dec(r["value"])),)
                  for r in rows)
    assert bag(log_reads.debug_report(spark, odd)) == dbg


def test_record_report(spark, odd, rows):
    want = Counter((r["topic"], r["partition"], r["offset"],
                    brute.record_text(brute.dec(r["key"]), brute.dec(r["value"]),
                                      r["partition"], r["offset"]))
                   for r in brute.distinct_records(rows))
    assert bag(log_reads.record_report(spark, odd)) == want


def test_malformed_values(spark, odd, rows):
    want = Counter((r["topic"], r["partition"], r["offset"], bytes(r["value"]),
                    brute.dec(r["value"]))
                   for r in brute.distinct_records(rows)
                   if r["value"] is not None and not brute.is_valid_utf8(r["value"]))
    got = Counter((r[0], r[1], r[2], bytes(r[3]), r[4])
                  for r in log_reads.quarantine_malformed(spark, odd).collect())
    assert got == want and sum(want.values()) > 0


def test_records_with_range(spark, odd, rows):
    ranges = {}
    for r in rows:
        k = (r["batch_id"], r["topic"], r["partition"])
        lo, hi = ranges.get(k, (r["offset"], r["offset"]))
        ranges[k] = (min(lo, r["offset"]), max(hi, r["offset"]))
    seen = {}
    for r in rows:
        seen[(r["batch_id"], r["topic"], r["partition"], r["offset"])] = r
    want = Counter((b, t, p, o, brute.dec(r["key"]), brute.dec(r["value"]),
                    ranges[(b, t, p)][0], ranges[(b, t, p)][1] + 1)
                   for (b, t, p, o), r in seen.items())
    assert bag(offset_reports.records_with_batch_range(spark, odd)) == want


def test_topic_word_count(spark, odd, rows):
    recs = [r for r in brute.distinct_records(rows) if r["topic"] == "member_account"]
    want = brute.word_counts(brute.dec(r["value"]) for r in recs)
    got = {r.word: r.cnt for r in key_reports.member_value_words(spark, odd).collect()}
    assert got == dict(want)


def test_heavy_hitters(spark, odd, rows):
    counts = brute.word_counts(brute.dec(r["value"]) for r in rows
                               if r["topic"] == "member_account")
    n = sum(counts.values())
    got = {r.word: r.est_cnt for r in key_reports.frequent_member_words(spark, odd).collect()}
    for w, c in counts.items():
        if c >= 0.01 * n:
            assert w in got
        if c < 0.009 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.001 * n


def test_approx_distinct_keys(spark, odd, rows):
    keys, n_rows = {}, Counter()
    for r in rows:
        n_rows[r["topic"]] += 1
        if r["key"] is not None:
            keys.setdefault(r["topic"], set()).add(bytes(r["key"]))
    for r in key_reports.estimated_distinct_keys(spark, odd).collect():
        exact = len(keys.get(r.topic, ()))
        assert abs(r.approx_keys - exact) <= 0.05 * exact
        assert r.exact_rows == n_rows[r.topic]


def test_value_size_quantiles(spark, odd, rows):
    sizes = {}
    for r in brute.distinct_records(rows):
        if r["value"] is not None:
            sizes.setdefault(r["topic"], []).append(len(r["value"]))
    for r in key_reports.value_sizes(spark, odd).collect():
        s = sorted(sizes[r.topic])
        n = len(s)
        assert r.n_values == n and r.max_bytes == s[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_compacted_snapshot(spark, odd, rows):
    catalog = brute.table(odd, "topic_config")
    compact = {c["topic"] for c in catalog if c["cleanup_policy"] == "compact"}
    assert bag(key_reports.compacted_topics_snapshot(spark, odd)) == brute.compacted(rows, compact)


def test_to_messages(spark, odd, rows):
    recs = [r for r in brute.distinct_records(rows) if r["topic"] == "dev_log"]
    want = Counter(("audit_trail", None,
                    None if r["value"] is None else brute.dec(r["value"]).encode("utf-8"))
                   for r in recs)
    got = Counter((r.topic, r.key, None if r.value is None else bytes(r.value))
                  for r in delivery_reports.dev_log_to_audit(spark, odd).collect())
    assert got == want


def test_resume_from_commits(spark, odd, rows):
    commits = brute.table(odd, "consumer_commits")
    topics = {c["topic"] for c in commits if c["group_id"] == "grp-shared"}
    recs = [r for r in brute.distinct_records(rows) if r["topic"] in topics]
    starts = brute.start_offsets(recs, commits, "grp-shared")
    want = Counter((r["topic"], r["partition"], r["offset"], brute.dec(r["key"]),
                    brute.dec(r["value"])) for r in recs
                   if r["offset"] >= starts[(r["topic"], r["partition"])])
    assert bag(commit_reports.shared_group_resume(spark, odd)) == want
