"""Batch jobs that combine operators with reads, writes and reporting. All are safe to rerun."""
