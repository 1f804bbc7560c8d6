"""Operators that prepare text for training language models, written as Spark jobs."""
