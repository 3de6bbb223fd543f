"""Live results with Structured Streaming.

Events in a contest's window count no matter how late they arrive, so no job here uses a watermark.
Per-player and per-hour aggregates are kept in Spark's state store. State that grows with the
number of events is kept in stored tables, which each micro-batch updates incrementally.
"""
