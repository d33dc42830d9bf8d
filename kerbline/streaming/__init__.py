"""Structured Streaming jobs that incrementally update the lake as documents arrive.

No job uses a watermark, so late files and reports are always processed. Instead of keeping the full
history in Spark's state store, each micro-batch rewrites only the affected partitions. These writes
are idempotent and can be retried after a failure.
"""
