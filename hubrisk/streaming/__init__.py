"""Structured Streaming jobs: each micro-batch is written to its own ``batch_id``
partition with dynamic overwrite, so a batch replayed after a restart replaces
its own output and nothing is written twice."""
