"""Structured Streaming jobs.

Each function takes a streaming DataFrame and an output path and returns a `StreamJob`. The jobs do
not use watermarks, so late and duplicate rows are handled correctly no matter when they arrive.
"""
