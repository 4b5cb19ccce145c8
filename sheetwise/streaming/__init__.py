"""Structured Streaming jobs: sales-line upserts, upload ingest, question answering.

Each job takes a streaming DataFrame (any source) and writes through
``foreachBatch``.  Batch writers are idempotent: replaying a batch after a
failure rewrites the same rows, and the checkpoint makes a restart resume
where it stopped.
"""
