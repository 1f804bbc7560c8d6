"""Distributed low-rank factorization of sparse rating matrices on Spark.

Ratings, factor vectors and model files stay in DataFrames; the only Python
that touches rows is the per-block SGD kernel, run through Arrow-batched
cogroups.
"""

__version__ = "0.1.0"
