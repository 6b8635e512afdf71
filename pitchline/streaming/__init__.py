"""Structured Streaming variants of the ingest and pricing jobs.

Landed feed files are read with ``readStream`` and processed with ``foreachBatch`` sinks that make each
micro-batch idempotent (anti-joins on reply or event keys), so a batch replayed after a failure or a
restart changes nothing. Progress lives in a checkpoint below the shared checkpoint folder.
"""
