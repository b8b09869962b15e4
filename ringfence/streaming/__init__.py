"""Structured Streaming jobs: ingestion, running monitoring totals and scoring.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
restarted any number of times without losing or double-counting rows.
"""
