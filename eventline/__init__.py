"""Spark jobs for a mobile-app event pipeline.

Queue messages are classified and decoded, landed as raw JSON files by
arrival date, validated and loaded into a typed Parquet events table, and
reported as daily counts per event name and platform. Every step is a
DataFrame-to-DataFrame function built from Spark's own operators, so the same
code serves batch jobs and Structured Streaming queries.
"""

__all__ = ["schema", "session"]
