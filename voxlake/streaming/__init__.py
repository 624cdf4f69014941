"""Incremental ingestion with Structured Streaming.

Landed fetches arrive as files; each micro-batch (``foreachBatch``) upserts
the current pages and rebuilds only what the batch touched. Every state
table is a ``VersionedTable`` whose version number is the micro-batch id
plus one, so a micro-batch replayed after a stop rewrites the same versions
from the same inputs: no loss and no duplicates. The checkpoint folder keeps
the stream's progress.
"""
