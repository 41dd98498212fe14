"""Structured Streaming versions of the load jobs.

Late rows must never be dropped, so a watermark cannot be used to evict state. Jobs therefore keep
their state in Parquet tables instead of a state store, and merge each micro-batch into them.
After a restart, Spark's checkpoint replays the same micro-batch with the same ID. Each table
commits that ID with its data, so every micro-batch is applied exactly once.
"""
