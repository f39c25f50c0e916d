"""Structured Streaming jobs: extract files and change records processed as they land.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off: file sinks commit each micro-batch exactly once, and
``foreachBatch`` sinks apply idempotent merges that are safe to replay.
"""
