"""Structured Streaming versions of the trip ingest and the running reports.

Each stream keeps its progress in a checkpoint folder, so a restarted query resumes after
the last committed micro-batch, and each sink is idempotent for a replayed batch.
"""
