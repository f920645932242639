"""Physical plans: one exchange for word counts, pushdown, no Python in hot paths."""

from logweave.plans import commit_reports, counter_reports, key_reports, log_reads, offset_reports, text_reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_one_exchange_no_python(spark, sf001):
    p = plan(text_reports.file_word_counts(spark, sf001))
    assert p.count("Exchange") == 1
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "partial_count" in p


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    p = plan(key_reports.member_value_words(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,member_account)]" in p
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary," \
           "batch_id:bigint>" in p


def test_offset_ranges_partial_aggregation(spark, sf001):
    p = plan(offset_reports.batch_offset_ranges(spark, sf001))
    assert "partial_min" in p and "EvalPython" not in p


def test_counters_read_their_table_once(spark, sf001):
    for report in (counter_reports.keyed_counters, counter_reports.single_counter):
        p = plan(report(spark, sf001))
        assert p.count("FileScan") == 1 and p.count("Exchange hashpartitioning") <= 2


def test_start_positions_reach_the_scan(spark, sf001):
    p = plan(commit_reports.shared_group_resume(spark, sf001))
    assert p.count("FileScan") == 1 and "GreaterThanOrEqual(offset," in p.partition("PushedFilters")[2]


def test_committed_records_read_their_log_twice(spark, odd):
    assert plan(log_reads.scan_committed(spark, odd)).count("FileScan") == 2
