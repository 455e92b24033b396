"""Structured Streaming jobs: request ingest, request processing and change-log state.

Every stream reads its source with a declared schema, keeps its progress and
state in a checkpoint folder (so a restart resumes from the last committed
micro-batch), and writes through ``foreachBatch`` into per-batch folders that
a retried batch overwrites, which makes each write idempotent.
"""
