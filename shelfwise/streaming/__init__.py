"""Structured Streaming jobs: file-stream raw load, streaming upsert, live totals, landing monitor."""
