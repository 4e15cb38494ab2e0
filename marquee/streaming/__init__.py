"""Structured Streaming queries: ingestion, scoring, per-batch top-k and running aggregates.

Every query takes its source (a watched folder or ``sources.topic.Topics``), a sink folder
and its own checkpoint folder, and returns the started ``StreamingQuery``. Queries that
write through ``foreachBatch`` use write-once batch folders (``sources.batches``), so a batch
replayed after a failure never adds rows twice; reader functions next to each query return
the sink's current result.
"""
