"""Structured Streaming jobs that incrementally update stored tables.

Rows may arrive weeks late and out of order, and none may be dropped, so no job sets a watermark.
Each job keeps one small row per key in Spark's state store, so the cost of a micro-batch scales
with its size. Stored rows are read only for updates, with scans pruned by the affected keys.
"""
