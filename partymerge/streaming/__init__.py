"""Structured Streaming versions of the consolidation jobs.

Each stream keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off.  The newest-record outputs are updated per
micro-batch with an idempotent merge (a replayed batch changes nothing);
the link table is appended through Spark's file sink, which commits each
batch exactly once.
"""
