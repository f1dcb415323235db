SELECT seq FROM call_logs
