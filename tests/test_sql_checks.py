"""Every batch job compared with the SQL that states its result, at sf0.01 and on odd rows."""

import pytest

from logweave.plans import (
    commit_reports as cr, counter_reports as kr, delivery_reports as dr, key_reports as keys,
    log_reads as lr, offset_reports as orp, text_reports as tr,
)
from tests.oracle import assert_same

CASES = [
    (tr.scan_text_lines, tr.TEXT_LINES_SQL),
    (tr.line_token_lists, tr.LINE_TOKENS_SQL),
    (tr.file_tokens, tr.TOKENS_SQL),
    (tr.weighted_tokens, tr.UNIT_WEIGHT_SQL),
    (tr.file_word_counts, tr.WORD_COUNT_SQL),
    (tr.word_count_report, tr.WORD_COUNT_REPORT_SQL),
    (tr.word_count_job, tr.WORD_COUNT_SQL),
    (tr.file_line_stats, tr.LINE_STATS_SQL),
    (tr.publish_lines, tr.PUBLISHED_LINES_SQL),
    (lr.exactly_once_log, lr.EXACTLY_ONCE_LOG_SQL),
    (lr.redelivered, lr.REDELIVERED_SQL),
    (lr.quarantine_unknown_topics, lr.UNKNOWN_TOPICS_SQL),
    (lr.late_arrivals, lr.LATE_ARRIVALS_SQL),
    (lr.archive_by_topic, lr.ARCHIVE_SQL),
    (orp.batch_offset_ranges, orp.RANGES_SQL),
    (orp.gapped_ranges, orp.GAPPED_RANGES_SQL),
    (orp.batch_range_report, orp.RANGE_REPORT_SQL),
    (orp.partition_max_offsets, orp.MAX_OFFSETS_SQL),
    (orp.partition_end_offsets, orp.END_OFFSETS_SQL),
    (orp.batch_partition_ordinals, orp.ORDINALS_SQL),
    (orp.partition_offset_gaps, orp.OFFSET_GAPS_SQL),
    (orp.batch_topic_throughput, orp.THROUGHPUT_SQL),
    (orp.topic_partition_skew, orp.PARTITION_SKEW_SQL),
    (orp.arrival_delays, orp.ARRIVAL_DELAYS_SQL),
    (keys.records_per_key, keys.RECORDS_PER_KEY_SQL),
    (keys.hot_keys, keys.HOT_KEYS_SQL),
    (keys.partition_hot_key_share, keys.HOT_KEY_SHARE_SQL),
    (dr.order_payloads, dr.ORDER_PAYLOADS_SQL),
    (dr.unique_outbox, dr.UNIQUE_OUTBOX_SQL),
    (dr.message_receipts, dr.MESSAGE_RECEIPTS_SQL),
    (dr.receipt_lines, dr.RECEIPT_LINES_SQL),
    (dr.produced_vs_consumed, dr.RECONCILE_SQL),
    (dr.twice_delivered, dr.TWICE_DELIVERED_SQL),
    (dr.never_delivered, dr.NEVER_DELIVERED_SQL),
    (dr.delivery_rate_by_producer, dr.DELIVERY_RATE_SQL),
    (dr.publish_outbox, dr.PUBLISH_OUTBOX_SQL),
    (dr.roundtrip_check, dr.ROUNDTRIP_SQL),
    (cr.group_positions, cr.GROUP_POSITIONS_SQL),
    (cr.backwards_commits, cr.BACKWARDS_COMMITS_SQL),
    (cr.group_lag, cr.GROUP_LAG_SQL),
    (kr.keyed_counters, kr.KEYED_COUNTERS_SQL),
    (kr.single_counter, kr.SINGLE_COUNTER_SQL),
    (kr.counter_history, kr.COUNTER_HISTORY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale, fn, sql):
    folder = f"{data_root}/{scale}"
    assert_same(fn(spark, folder), folder, sql)
