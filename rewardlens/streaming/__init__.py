"""Structured Streaming jobs that incrementally update stored tables.

Referral data can arrive months late and must still be counted, so no job uses a watermark. State
is kept in RocksDB or in the stored tables, both of which grow on disk rather than in memory. Each
job stores its checkpoint and tables under one path, and resumes exactly where it stopped.
"""
