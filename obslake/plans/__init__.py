"""Batch jobs: each reads from the lake, applies operators and writes to the lake."""
