"""Headerless 1-based ``row,col,value`` text, the input format of the fit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from factorframe.operators.ratings import rating_text_lines


def write_rating_text(ratings: DataFrame, path: str) -> None:
    """One line per non-null rating row, repeats kept, in any order and split; ``path`` must be new."""
    rating_text_lines(ratings).write.text(path)
