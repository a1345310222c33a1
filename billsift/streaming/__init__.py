"""Structured Streaming jobs.

Each job is a ``StreamJob`` that can run on any streaming DataFrame. The functions defined after the
job classes replay an archived feed through them.
"""
