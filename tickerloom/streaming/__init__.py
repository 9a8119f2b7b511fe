"""Structured Streaming jobs that incrementally update stored tables.

Corrections can arrive arbitrarily late, which rules out watermarks. History is therefore stored in
Parquet rather than in Spark's state store, and each micro-batch recomputes only the affected rows.
Every step is idempotent, so replaying a batch after a restart is safe.
"""
