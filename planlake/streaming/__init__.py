"""Structured Streaming jobs: landing-folder ingest, per-batch enrichment, running checks.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
restarted; runs use ``availableNow`` triggers, processing what has arrived and
then stopping.
"""
