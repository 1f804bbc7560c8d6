"""Rating events: current value per cell and export to the text input format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEYS = ("viewer_id", "title_id")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """The latest rating of every viewer and title.

    The winner has the latest ``rated_at``, then the latest ``ingested_at``,
    then the larger rating, so arrival order never matters. ``n_rows`` counts
    the pair's non-null rows, re-sent copies included. ``max_by`` is combined
    map-side, so a popular cell is reduced before the shuffle.
    """
    rows = ratings.where(F.col("rating").isNotNull())
    rank = F.struct("rated_at", "ingested_at", "rating")
    return (rows.groupBy(*CELL_KEYS)
            .agg(F.max_by(F.struct("rating", "rated_at", "ingested_at"), rank).alias("w"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select(*CELL_KEYS, "w.rating", "w.rated_at", "w.ingested_at", "n_rows"))


def rating_text_lines(ratings: DataFrame) -> DataFrame:
    """Headerless 1-based ``viewer,title,rating`` lines, one per non-null rating row."""
    return ratings.where(F.col("rating").isNotNull()).select(
        F.concat_ws(",", F.col("viewer_id").cast("string"), F.col("title_id").cast("string"),
                    F.col("rating").cast("string")).alias("line"))
