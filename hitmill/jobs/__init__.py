"""Batch jobs that write to tables or topics. Each is safe to retry after a failure."""
