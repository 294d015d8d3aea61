"""Structured Streaming jobs that incrementally update stored tables.

Tracker events can arrive weeks late and must still be processed, so these jobs avoid watermarks, which would drop them.
Instead, they merge each micro-batch into a `Store`, reading and writing only the affected partitions.
"""
