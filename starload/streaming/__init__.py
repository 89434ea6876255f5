"""Structured Streaming jobs: the fact load over arriving order files, stream
aggregates over order lines, and readiness of drops from the landing listing.

Sinks are either Spark's file sink (append, with its own commit log) or a
*changelog* folder written by ``foreachBatch``: every micro-batch writes its updated
rows to ``<sink>/epoch=<id>/``, replacing that folder if the batch is replayed, and
readers take each key's row from its latest epoch. Both survive a restart from the
checkpoint without losing or doubling a file.
"""
