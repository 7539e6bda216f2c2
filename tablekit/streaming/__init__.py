"""Structured Streaming jobs: file ingest, running word counts and window totals.

Every job keeps its progress and state in a checkpoint folder and writes each
micro-batch through an idempotent commit keyed by the batch id, so a job stopped at
any point and restarted from its checkpoint neither loses nor repeats rows.
"""
