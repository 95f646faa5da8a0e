"""Streaming versions of the batch jobs, built on the Structured Streaming file source.

These jobs use no watermarks, because late-arriving rows must never be dropped. Each produces the same tables
regardless of how its input is split into files, the arrival order, or restarts from its checkpoint.
"""
