"""Structured Streaming jobs that ingest files as they arrive.

Each ``start_`` function returns its active queries. By default they process all available data and
stop, to be restarted by a scheduler; with ``every`` they keep running. In both modes they resume
from their checkpoints, and replaying a batch after an interruption is idempotent.
"""
