"""Structured Streaming applications that can resume after a shutdown or crash.

Aggregates, deduplication IDs and values carried between micro-batches are kept in Spark's state
store, where each batch accesses only its own keys. See `state` for how hot keys are handled.

No application uses a watermark, so late records are never dropped.
"""
