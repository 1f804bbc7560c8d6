"""Structured Streaming jobs: ingest rating drops, keep current ratings, degrees and
error per day up to date, and keep a model current, all restartable from a checkpoint."""
