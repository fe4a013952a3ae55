"""Structured Streaming versions of collection and scoring.

Exact first-write-wins streams run each micro-batch through the batch
operators in ``foreachBatch`` and write numbered parts: a batch that is
replayed after a restart rewrites its own part, so rows are neither lost nor
repeated. Running counts use Spark's own state store.
"""
