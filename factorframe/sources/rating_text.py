"""Headerless ``row,col,value`` rating text: reading, validating and quarantining.

A line is good when, after dropping one trailing carriage return and splitting
on commas, it has at least three fields whose first three, trimmed, are plain
decimal integers (optional sign), with both ids at least 1. Later fields are
ignored. Every other line is set aside with the first reason that applies:

- ``blank``: empty or only white space
- ``fields``: fewer than three comma-separated fields
- ``number``: one of the first three fields is not a plain integer
- ``id``: the row or column id is below 1
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip(c):
    """Trim white space (spaces, tabs, line breaks) from both ends of a string."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def read_lines(spark: SparkSession, path: str | list[str], as_one_file: bool = False) -> DataFrame:
    """Text files as ``(file_name, line_no, line)`` with 1-based line numbers.

    Lines are numbered where they are read: a first pass finds each split's first position and
    line count, and so what to add to the positions in it. Only that small table is sent
    around, two numbers for each split. With ``as_one_file`` the files (say, the ordered part files of
    one exported matrix) are numbered as one sequence in file-name order,
    and ``file_name`` is the given path.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = (spark.read.option("recursiveFileLookup", "true").text(paths)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("split_start"),
                   F.monotonically_increasing_id().alias("pos")))
    splits = raw.groupBy("file_name", "split_start").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    # One row per file split: small, so a window over all of them is cheap.
    if as_one_file:
        before = Window.orderBy("file_name", "split_start")
    else:
        before = Window.partitionBy("file_name").orderBy("split_start")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    split = F.xxhash64("file_name", "split_start")
    shifts = splits.select(split.alias("split"), (
        F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    name = F.lit(paths[0]) if as_one_file else F.col("file_name")
    return (raw.withColumn("split", split).join(F.broadcast(shifts), "split")
            .select(name.alias("file_name"), (F.col("pos") + F.col("shift")).alias("line_no"), "line"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with its parsed fields and the reason it is bad (null when good)."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.split(text, ",", -1)
    f0, f1, f2 = (strip(F.get(F.col("_fields"), i)) for i in range(3))
    is_int = lambda c: c.rlike(INTEGER_PATTERN)
    # Ids too large for a bigint cannot index a matrix; they count as bad numbers.
    id0, id1 = f0.try_cast("long"), f1.try_cast("long")
    reason = (F.when(F.col("_text").rlike(r"^\s*$"), F.lit("blank"))
              .when(F.size("_fields") < 3, F.lit("fields"))
              .when(~(is_int(f0) & is_int(f1) & is_int(f2))
                    | id0.isNull() | id1.isNull(), F.lit("number"))
              .when((id0 < 1) | (id1 < 1), F.lit("id")))
    good = F.col("reason").isNull()
    return (lines.withColumn("_text", text).withColumn("_fields", fields)
            .withColumn("reason", reason)
            .withColumn("row_id", F.when(good, id0 - 1))
            .withColumn("col_id", F.when(good, id1 - 1))
            .withColumn("value", F.when(good, f2.try_cast("double")))
            .drop("_text", "_fields"))


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into good observations and quarantined lines.

    Returns ``(good, bad)``: ``good`` has ``file_name, line_no, row_id, col_id,
    value``; ``bad`` has ``file_name, line_no, line, reason``. Nothing is
    de-duplicated or reordered, and a bad line never fails the job.
    """
    classified = classify_lines(lines)
    good = classified.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "row_id", "col_id", "value")
    bad = classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")
    return good, bad


def quality_report(lines: DataFrame) -> DataFrame:
    """Per file: how many lines are good and how many fail for each reason."""
    classified = classify_lines(lines)
    count_if = lambda cond: F.count(F.when(cond, F.lit(1)))
    r = F.col("reason")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if(r.isNull()).alias("n_good"),
        count_if(r == "blank").alias("n_blank"),
        count_if(r == "fields").alias("n_fields"),
        count_if(r == "number").alias("n_number"),
        count_if(r == "id").alias("n_id"),
    )
