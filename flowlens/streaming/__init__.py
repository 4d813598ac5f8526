"""Streaming jobs that update tables incrementally as files arrive.

Each job owns a directory containing its ``checkpoint`` and ``table``. When restarted on the same directory, it
resumes without losing or duplicating rows. Without an ``interval``, it processes the available data and stops.
"""
