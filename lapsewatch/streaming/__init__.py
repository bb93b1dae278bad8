"""Structured Streaming jobs: continuous line loading, an incrementally
maintained customer feature table, and scoring of requests as they arrive.

All three use file checkpoints in the shared folder and idempotent
per-batch writes, so a stop and restart resumes without loss or repeats.
"""
