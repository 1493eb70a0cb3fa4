"""Structured Streaming jobs: running totals, burst alerts, fence scoring and file loading.

Each job reads arriving Parquet files, keeps its progress and state in a
checkpoint folder, and writes its result so that a stop and restart at any
point neither loses nor double-counts a row.
"""
