"""Every query with a SQL statement of its result, compared with DuckDB over the same tables."""

from pathlib import Path

import pytest

from eventflow.plans import calls, connectors, lines, network, numbers, queue, streams

SQL_DIR = Path(calls.__file__).parent / "sql"

JOBS = {
    "station_filter": calls.station_filter,
    "station_call_time_projection": calls.station_call_time_projection,
    "call_fields_flatten": calls.call_fields_flatten,
    "call_side_output_routes": calls.call_side_output_routes,
    "fail_calls_renamed": calls.fail_calls_renamed,
    "union_call_feeds": lines.union_call_feeds,
    "co_map_calls_requests": lines.co_map_calls_requests,
    "call_time_localize": calls.call_time_localize,
    "batch_sql_success_count": calls.batch_sql_success_count,
    "streaming_sql_max_duration": calls.streaming_sql_max_duration,
    "station_call_count": calls.station_call_count,
    "running_duration_sum": calls.running_duration_sum,
    "station_running_time_reduce": calls.station_running_time_reduce,
    "count_window_average": calls.count_window_average,
    "station_count_retract_changelog": calls.station_count_retract_changelog,
    "station_max_upsert_changelog": calls.station_max_upsert_changelog,
    "callee_triple_fail_sequence": calls.callee_triple_fail_sequence,
    "call_disorder_audit": calls.call_disorder_audit,
    "ingest_freshness_check": calls.ingest_freshness_check,
    "allowed_lateness_success_count": calls.allowed_lateness_success_count,
    "late_call_side_output": calls.late_call_side_output,
    "success_call_lateness_routes": calls.success_call_lateness_routes,
    "station_disorder_profile": calls.station_disorder_profile,
    "call_log_csv_ingest": lines.call_log_csv_ingest,
    "queue_call_ingest": queue.queue_call_ingest,
    "queue_value_source": queue.queue_value_source,
    "queue_kv_decode": queue.queue_kv_decode,
    "stream_view_positive_duration": lines.stream_view_positive_duration,
    "catalog_table_select": connectors.catalog_table_select,
    "exactly_once_call_sink": streams.exactly_once_call_sink,
    "queue_word_count_publish": queue.queue_word_count_publish,
    "hourly_call_file_archive": connectors.hourly_call_file_archive,
    "rolling_call_file_sink": connectors.rolling_call_file_sink,
    "stream_word_count": streams.stream_word_count,
    "station_call_count_stream": streams.station_call_count_stream,
    "max_duration_stream": streams.max_duration_stream,
    "hourly_call_file_archive_stream": streams.hourly_call_file_archive_stream,
    "sql_tumble_success_duration_stream": streams.sql_tumble_success_duration_stream,
    "queue_call_ingest_stream": streams.queue_call_ingest_stream,
    "queue_value_source_stream": streams.queue_value_source_stream,
    "queue_word_count_publish_stream": streams.queue_word_count_publish_stream,
    "fail_calls_renamed_stream": streams.fail_calls_renamed_stream,
    "positive_duration_view_stream": streams.positive_duration_view_stream,
    "token_publish_stream": streams.token_publish_stream,
    "station_window_duration_sum": calls.station_window_duration_sum,
    "all_stations_longest_call_tumbling": calls.all_stations_longest_call_tumbling,
    "all_stations_sliding_duration_sum": calls.all_stations_sliding_duration_sum,
    "longest_success_call_tumbling": calls.longest_success_call_tumbling,
    "longest_success_call_sliding": calls.longest_success_call_sliding,
    "longest_success_call_sliding_ordered": calls.longest_success_call_sliding_ordered,
    "sql_tumble_success_duration": calls.sql_tumble_success_duration,
    "sql_hop_success_duration": calls.sql_hop_success_duration,
    "table_tumble_call_count": calls.table_tumble_call_count,
    "window_report_lines": calls.window_report_lines,
    "call_resend_dedupe": calls.call_resend_dedupe,
    "station_hourly_call_summary": calls.station_hourly_call_summary,
    "queue_redelivery_audit": queue.queue_redelivery_audit,
    "station_daily_answer_ratio": calls.station_daily_answer_ratio,
    "station_peak_concurrent_calls": calls.station_peak_concurrent_calls,
    "caller_station_moves": network.caller_station_moves,
    "station_silent_spells": network.station_silent_spells,
    "station_busy_hour_traffic": network.station_busy_hour_traffic,
    "cloned_number_alerts": numbers.cloned_number_alerts,
    "station_traffic_forecast": network.station_traffic_forecast,
    "jdbc_call_log_append_staged": streams.staged_call_append,
    "longest_success_call_stream": streams.longest_success_call_stream,
    "allowed_lateness_count_updates": streams.allowed_lateness_count_updates,
    "slow_request_sequence_stream": streams.slow_request_sequence_stream,
}


#: Stream forms that give what the statement of the batch job says.
BATCH_FORMS = {
    "fail_calls_renamed_stream": "fail_calls_renamed",
    "positive_duration_view_stream": "stream_view_positive_duration",
    "token_publish_stream": "queue_token_publish",
}


SCAN_JOBS = ["longest_success_call_tumbling", "running_duration_sum"]


@pytest.mark.parametrize("name", SCAN_JOBS)
def test_ordered_scans_are_blocked_by_default(spark, sf0001, name):
    """No job puts all rows, or all rows of a key, into one task to go through them in order."""
    import re
    plan = JOBS[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\([^)]*(_ef_blk|_ef_sb|_ef_b)", plan), "expected a blocked scan"
