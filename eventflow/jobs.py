"""The catalogue of named jobs: name -> function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from eventflow.plans import calls, capacity, connectors, generation, lines, network, numbers, queue, requests, streams, text

JOBS = {
    # call log: projections, routing, merging
    "station_filter": calls.station_filter,
    "station_call_time_projection": calls.station_call_time_projection,
    "call_fields_flatten": calls.call_fields_flatten,
    "call_side_output_routes": calls.call_side_output_routes,
    "fail_calls_renamed": calls.fail_calls_renamed,
    "call_time_localize": calls.call_time_localize,
    "ingest_freshness_check": calls.ingest_freshness_check,
    "union_call_feeds": lines.union_call_feeds,
    "co_map_calls_requests": lines.co_map_calls_requests,
    # running aggregates and changelogs
    "station_call_count": calls.station_call_count,
    "running_duration_sum": calls.running_duration_sum,
    "station_running_time_reduce": calls.station_running_time_reduce,
    "count_window_average": calls.count_window_average,
    "station_count_retract_changelog": calls.station_count_retract_changelog,
    "station_max_upsert_changelog": calls.station_max_upsert_changelog,
    "request_cost_running_sum": requests.request_cost_running_sum,
    # SQL
    "batch_sql_success_count": calls.batch_sql_success_count,
    "streaming_sql_max_duration": calls.streaming_sql_max_duration,
    "sql_tumble_success_duration": calls.sql_tumble_success_duration,
    "sql_hop_success_duration": calls.sql_hop_success_duration,
    # windows, watermarks and lateness
    "table_tumble_call_count": calls.table_tumble_call_count,
    "station_window_duration_sum": calls.station_window_duration_sum,
    "all_stations_longest_call_tumbling": calls.all_stations_longest_call_tumbling,
    "all_stations_sliding_duration_sum": calls.all_stations_sliding_duration_sum,
    "longest_success_call_tumbling": calls.longest_success_call_tumbling,
    "longest_success_call_sliding": calls.longest_success_call_sliding,
    "longest_success_call_sliding_ordered": calls.longest_success_call_sliding_ordered,
    "window_report_lines": calls.window_report_lines,
    "call_disorder_audit": calls.call_disorder_audit,
    "allowed_lateness_success_count": calls.allowed_lateness_success_count,
    "late_call_side_output": calls.late_call_side_output,
    "success_call_lateness_routes": calls.success_call_lateness_routes,
    # timers and patterns
    "callee_failure_timer_alert": calls.callee_failure_timer_alert,
    "callee_triple_fail_sequence": calls.callee_triple_fail_sequence,
    "slow_request_sequence_match": requests.slow_request_sequence_match,
    "slow_request_match_alert": requests.slow_request_match_alert,
    # reports
    "call_resend_dedupe": calls.call_resend_dedupe,
    "station_hourly_call_summary": calls.station_hourly_call_summary,
    "station_disorder_profile": calls.station_disorder_profile,
    "approx_distinct_callers_per_station": calls.approx_distinct_callers_per_station,
    "api_latency_minute_windows": requests.api_latency_minute_windows,
    "visitor_api_request_counts": requests.visitor_api_request_counts,
    "visitor_session_activity": requests.visitor_session_activity,
    "approx_api_latency_quantiles": requests.approx_api_latency_quantiles,
    # raw lines and queue records
    "call_log_csv_ingest": lines.call_log_csv_ingest,
    "stream_view_positive_duration": lines.stream_view_positive_duration,
    "queue_call_ingest": queue.queue_call_ingest,
    "queue_value_source": queue.queue_value_source,
    "queue_kv_decode": queue.queue_kv_decode,
    "queue_redelivery_audit": queue.queue_redelivery_audit,
    "queue_word_count_publish": queue.queue_word_count_publish,
    # text
    "lower_tokens": text.lower_tokens,
    "raw_token_split": text.raw_token_split,
    "batch_word_count": text.batch_word_count,
    "running_word_count_rows": text.running_word_count_rows,
    "udtf_word_count": text.udtf_word_count,
    "tumbling_word_count": text.tumbling_word_count,
    "sliding_word_count": text.sliding_word_count,
    "session_word_count": text.session_word_count,
    "count_trigger_word_sum": text.count_trigger_word_sum,
    "top_words_per_hour": text.top_words_per_hour,
    "line_jvm_hash": text.line_jvm_hash,
    "kv_word_count_upsert": text.kv_word_count_upsert,
    "queue_token_publish": text.queue_token_publish,
    # sinks, catalogs and streams
    "catalog_table_select": connectors.catalog_table_select,
    "catalog_listing": connectors.catalog_listing,
    "rolling_call_file_sink": connectors.rolling_call_file_sink,
    "hourly_call_file_archive": connectors.hourly_call_file_archive,
    "stream_word_count": streams.stream_word_count,
    "station_call_count_stream": streams.station_call_count_stream,
    "max_duration_stream": streams.max_duration_stream,
    "fail_calls_renamed_stream": streams.fail_calls_renamed_stream,
    "positive_duration_view_stream": streams.positive_duration_view_stream,
    "token_publish_stream": streams.token_publish_stream,
    "hourly_call_file_archive_stream": streams.hourly_call_file_archive_stream,
    "sql_tumble_success_duration_stream": streams.sql_tumble_success_duration_stream,
    "queue_call_ingest_stream": streams.queue_call_ingest_stream,
    "queue_value_source_stream": streams.queue_value_source_stream,
    "queue_word_count_publish_stream": streams.queue_word_count_publish_stream,
    "exactly_once_call_sink": streams.exactly_once_call_sink,
    "jdbc_call_log_append_staged": streams.staged_call_append,
    # generators
    "synthetic_call_generation": generation.synthetic_call_generation,
    "synthetic_request_generation": generation.synthetic_request_generation,
    # own reports
    "station_daily_answer_ratio": calls.station_daily_answer_ratio,
    "endpoint_slow_spells": requests.endpoint_slow_spells,
    "station_peak_concurrent_calls": calls.station_peak_concurrent_calls,
    "caller_station_moves": network.caller_station_moves,
    "station_silent_spells": network.station_silent_spells,
    "station_busy_hour_traffic": network.station_busy_hour_traffic,
    "station_channels_needed": capacity.station_channels_needed,
    "cloned_number_alerts": numbers.cloned_number_alerts,
    "station_traffic_forecast": network.station_traffic_forecast,
    "api_latency_shifts": requests.api_latency_shifts,
    "longest_success_call_stream": streams.longest_success_call_stream,
    "allowed_lateness_count_updates": streams.allowed_lateness_count_updates,
    "slow_request_sequence_stream": streams.slow_request_sequence_stream,
}
