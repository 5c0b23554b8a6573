"""Structured Streaming jobs that incrementally update stored tables.

Late data is never dropped, so no job uses a watermark. Each job produces the same table regardless of arrival
order and batch boundaries, and batch writes are idempotent. Together with Spark's checkpointing, this makes it
safe to restart at any point.
"""
