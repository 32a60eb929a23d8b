"""Structured Streaming versions of the ingest, the daily market index, the guard monitor and scoring.

Progress lives in each query's checkpoint. Sinks are idempotent: a replayed
micro-batch overwrites the folder of its own batch id, and running aggregates
write a new version per batch, so a restart neither loses nor repeats rows.
"""
