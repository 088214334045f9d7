"""Streaming jobs that incrementally update stored reports.

Visits can arrive months late and must still be counted, so no stream sets a watermark. Every batch
handler is idempotent, which together with Spark's checkpointing gives exactly-once results across restarts.
"""
