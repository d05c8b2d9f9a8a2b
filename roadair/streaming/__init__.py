"""Structured Streaming jobs.

Each air quality run refetches a week of data and uploads can arrive arbitrarily late, so no
watermark is safe, and state without a watermark would grow unbounded. These jobs therefore keep
their state in date-partitioned Parquet tables. A micro-batch reads and rewrites only the affected
partitions, and every write is idempotent, so a job resumes from its checkpoint without losing or
duplicating rows.
"""
