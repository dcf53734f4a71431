"""Structured Streaming versions of the loads. Each micro-batch is written exactly once, even when replayed."""
