"""Structured Streaming queries: ingest, load and report refresh.

Each query commits its source offsets only after its sink writes, and each
micro-batch writes only partitions named by its batch id, so a batch replayed
after a failure replaces its own output instead of adding to it.
"""
