"""Structured Streaming jobs of the monitor.

One ingest definition (parse, reject skewed clocks, 15-minute watermark,
dedupe) feeds every output; each output is its own query with its own
checkpoint, so it can be restarted alone.
"""
