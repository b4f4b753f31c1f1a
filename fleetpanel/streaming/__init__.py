"""Streaming queries that incrementally update tables as files arrive.

Rows can arrive months late and must not be dropped, so a watermark could never evict any state.
State is therefore stored in tables, and each micro-batch rewrites only the affected partitions.
Each table records the last applied batch ID, so replaying a batch after a restart is idempotent.
"""
