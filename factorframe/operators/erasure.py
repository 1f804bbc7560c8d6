"""Traces of closed accounts in ratings, raw lines and saved models, and copies without them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.sources.factor_text import parse_fields, with_file_keys

#: What may stand before the viewer id of a raw line.
BEFORE_ID = r"[\s\x0B\x{85}\p{Z}\x{FEFF}+]*"
COUNTS = ("n_ratings", "n_heldout", "n_probes", "n_lines", "n_vectors")


def line_owner(line: Column) -> Column:
    """The viewer id that a raw line begins with, good or bad; null if there is none or it is too large."""
    return F.nullif(F.regexp_extract(line, f"^{BEFORE_ID}([0-9]+)", 1), F.lit("")).try_cast("long")


def _holds_vector(values: Column) -> Column:
    """Whether a field doesn't read as 0; one that is no number may hide anything."""
    return F.exists(values, lambda x: x.isNull() | (x != 0.0))


def closed_accounts(viewers: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """What each closed account has left behind: ``viewer_id`` and COUNTS, at least one above 0.

    An account is closed if its id, from 1 on, has no row in ``viewers``. ``tables`` holds ``ratings``,
    ``heldout_ratings``, ``probe_cells``, ``rating_lines`` and ``factor_lines``. Rows are counted before they are
    shuffled, so a busy account costs no more than others.
    """
    vectors = parse_fields(with_file_keys(tables["factor_lines"].where(F.contains("file_name", F.lit("W_"))))
                           .where("side = 'W'")).where(_holds_vector(F.col("values")))
    owners = {"n_ratings": tables["ratings"].select("viewer_id"),
              "n_heldout": tables["heldout_ratings"].select("viewer_id"),
              "n_probes": tables["probe_cells"].select("viewer_id"),
              "n_lines": tables["rating_lines"].select(line_owner(F.col("line")).alias("viewer_id")),
              "n_vectors": vectors.select(F.col("line_no").alias("viewer_id"))}
    traces = reduce(DataFrame.union, [
        owners[name].select("viewer_id", *[F.lit(int(name == other)).alias(other) for other in COUNTS]) for name in COUNTS])
    return (traces.where("viewer_id >= 1").groupBy("viewer_id")
            .agg(*[F.sum(name).cast("long").alias(name) for name in COUNTS])
            .join(viewers.select("viewer_id"), "viewer_id", "left_anti"))


def without_accounts(tables: dict[str, DataFrame], closed: DataFrame) -> dict[str, DataFrame]:
    """The tables without the rows of some accounts (``viewer_id``); all other rows stay as they are.

    Line numbers of ``W`` files are ids, so a line of such an account stays and becomes zeros.
    """
    gone = closed.select(F.col("viewer_id").alias("_gone"))
    cleaned = {name: tables[name].join(gone, F.col("viewer_id") == F.col("_gone"), "left_anti")
               for name in ("ratings", "heldout_ratings", "probe_cells")}
    lines = tables["rating_lines"]
    cleaned["rating_lines"] = lines.join(gone, line_owner(F.col("line")) == F.col("_gone"), "left_anti")

    lines = tables["factor_lines"]
    keyed = with_file_keys(lines.select("file_name").distinct()).where("side = 'W'").select(F.col("file_name").alias("_w_file"))
    marked = (lines.join(keyed, F.col("file_name") == F.col("_w_file"), "left")
              .join(gone, F.col("_w_file").isNotNull() & (F.col("line_no") == F.col("_gone")), "left"))
    zeros = F.array_join(F.transform(F.split("line", ",", -1), lambda _: F.lit("0.0000")), ",")
    cleaned["factor_lines"] = marked.withColumn(
        "line", F.when(F.col("_gone").isNotNull(), zeros).otherwise(F.col("line"))).select(*lines.columns)
    return cleaned
