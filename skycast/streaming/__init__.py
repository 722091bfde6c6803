"""Structured Streaming jobs over arriving observations and forecasts.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into a ``VersionedTable`` with a latest-wins merge. A merge
is idempotent, so a micro-batch that is replayed after a restart (its output
committed but its offsets not yet) leaves the same table: restarts neither
lose nor double-count rows.
"""
