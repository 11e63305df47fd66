"""Each job with a plain-SQL restatement gives exactly the rows DuckDB gives."""

import os

import pytest

from driftwood.plans import lake_jobs, message_reports, object_jobs, payload_jobs, stream_jobs, table_jobs
from tests.oracle import assert_same

CASES = [
    (message_reports.read_messages, message_reports.READ_MESSAGES_SQL),
    (message_reports.partition_stats, message_reports.PARTITION_STATS_SQL),
    (message_reports.duplicate_message_report, message_reports.DUPLICATE_MESSAGE_REPORT_SQL),
    (message_reports.offset_gap_report, message_reports.OFFSET_GAP_REPORT_SQL),
    (message_reports.produce_progress, message_reports.PRODUCE_PROGRESS_SQL),
    (message_reports.expire_messages, message_reports.EXPIRE_MESSAGES_SQL),
    (message_reports.triage_messages, message_reports.TRIAGE_MESSAGES_SQL),
    (message_reports.poll_error_summary, message_reports.POLL_ERROR_SUMMARY_SQL),
    (message_reports.redelivery_report, message_reports.REDELIVERY_REPORT_SQL),
    (message_reports.consume_progress, message_reports.CONSUME_PROGRESS_SQL),
    (message_reports.consumer_group_lag, message_reports.CONSUMER_GROUP_LAG_SQL),
    (message_reports.delivery_latency, message_reports.DELIVERY_LATENCY_SQL),
    (message_reports.missed_messages, message_reports.MISSED_MESSAGES_SQL),
    (lake_jobs.record_history, lake_jobs.RECORD_HISTORY_SQL),
    (lake_jobs.extracted_rows_per_day, lake_jobs.EXTRACTED_ROWS_PER_DAY_SQL),
    (lake_jobs.lake_duplicate_rows, lake_jobs.LAKE_DUPLICATE_ROWS_SQL),
    (lake_jobs.partition_coverage, lake_jobs.PARTITION_COVERAGE_SQL),
    (object_jobs.list_objects, object_jobs.LIST_OBJECTS_SQL),
    (object_jobs.match_objects, object_jobs.MATCH_OBJECTS_SQL),
    (object_jobs.delete_objects_dry_run, object_jobs.DELETE_OBJECTS_SQL),
    (object_jobs.prefix_storage_usage, object_jobs.PREFIX_STORAGE_USAGE_SQL),
    (table_jobs.insert_columns_job, table_jobs.INSERT_COLUMNS_SQL),
    (table_jobs.reconcile_counts_job, table_jobs.RECONCILE_COUNTS_SQL),
    (payload_jobs.format_text_messages_job, payload_jobs.FORMAT_TEXT_MESSAGES_SQL),
    (payload_jobs.route_partitions_job, payload_jobs.ROUTE_PARTITIONS_SQL),
    (stream_jobs.live_consumer_rates, stream_jobs.LIVE_CONSUMER_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, data_dir, job, sql):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same(job(spark, odd), odd, sql)
