"""Structured Streaming jobs that incrementally update tables from the live feed.

Reports can arrive hours late and must never be dropped, so watermarks cannot be used to evict
state. State bounded by the fleet size is kept in Spark's state store. State that grows over time is
kept in Parquet tables, sorted so that a micro-batch reads only the pages around affected blocks.
"""
