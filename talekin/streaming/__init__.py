"""Structured Streaming jobs.

Each job takes a streaming DataFrame, processes all available data and stops. On restart it resumes from
its checkpoint. No job sets a watermark, because late data must never be dropped. Spark may replay a
micro-batch after a restart, so every batch is applied idempotently.
"""
