"""Structured Streaming jobs: incremental loads and running counts with checkpoints."""
