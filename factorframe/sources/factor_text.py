"""Saved factor files: dense ``W`` and ``H`` text, one file per side and epoch.

A file is named ``PREFIX + 'W_' | 'H_' + epoch + '.csv'``. ``W`` files hold one
line per row id (line ``i`` is row ``i - 1``); ``H`` files hold one line per
component, with field ``j`` of line ``k`` being component ``k - 1`` of column
``j - 1``. A file is *readable* when every line has the same number of
comma-separated fields and every trimmed field reads as a double (``nan`` and
``inf`` included).

The readers take a lines DataFrame ``(file_name, line_no, line)``, either a
table of saved lines or :func:`factorframe.sources.rating_text.read_lines`
over text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from factorframe.functions.vectors import has_nonfinite, is_all_zero, with_rank
from factorframe.sources.rating_text import strip

FILE_PATTERN = r"^(.*)([WH])_([0-9]+)\.csv$"
#: What a field must look like to read as a double: decimal or exponent
#: notation, or a spelled-out NaN or infinity.
DOUBLE_PATTERN = (r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
                  r"|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$")

FILE_KEYS = ("prefix", "side", "epoch")
#: Column ids of an ``H`` file that are turned into vectors together.
IDS_AT_ONCE = 1024


def model_file(prefix: str, side: str, epoch: int) -> str:
    """The file name of one side of a saved epoch."""
    return f"{prefix}{side}_{epoch}.csv"


def with_file_keys(lines: DataFrame) -> DataFrame:
    """Adds ``prefix, side, epoch`` parsed from ``file_name``; other files are dropped."""
    name = F.col("file_name")
    return (lines.where(name.rlike(FILE_PATTERN))
            .withColumn("prefix", F.regexp_extract(name, FILE_PATTERN, 1))
            .withColumn("side", F.regexp_extract(name, FILE_PATTERN, 2))
            .withColumn("epoch", F.regexp_extract(name, FILE_PATTERN, 3).cast("int")))


def parse_fields(lines: DataFrame) -> DataFrame:
    """Adds ``values array<double>`` (null where a field does not read as a double)."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.split(text, ",", -1)
    value = lambda f: F.when(strip(f).rlike(DOUBLE_PATTERN), strip(f).try_cast("double"))
    return lines.withColumn("values", F.transform(fields, value))


def file_stats(lines: DataFrame) -> DataFrame:
    """One row per factor file with its shape and what is wrong with it."""
    parsed = parse_fields(with_file_keys(lines))
    n_fields = F.size("values")
    bad = F.size(F.filter("values", lambda x: x.isNull()))
    nonfinite = F.size(F.filter("values", lambda x: F.isnan(x) | (F.abs(x) == float("inf"))))
    zero_line = F.forall("values", lambda x: x.isNotNull() & (x == 0.0))
    stats = parsed.groupBy("file_name", *FILE_KEYS).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(n_fields).alias("min_fields"),
        F.max(n_fields).alias("max_fields"),
        F.sum(bad).cast("long").alias("n_bad_fields"),
        F.sum(nonfinite).cast("long").alias("n_nonfinite"),
        F.count(F.when(zero_line, F.lit(1))).alias("n_zero_lines"),
    )
    return stats.withColumn(
        "readable", (F.col("min_fields") == F.col("max_fields")) & (F.col("n_bad_fields") == 0))


def _row_vectors(parsed: DataFrame) -> DataFrame:
    return parsed.select(*FILE_KEYS, (F.col("line_no") - 1).alias("id"),
                         F.col("values").alias("factors"))


def _col_vectors(parsed: DataFrame) -> DataFrame:
    """Lines are cut into ranges of IDS_AT_ONCE ids, and a range of all lines is turned around at once."""
    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size("values") - 1) / IDS_AT_ONCE).cast("int")),
                      lambda r: F.slice("values", r * IDS_AT_ONCE + 1, F.lit(IDS_AT_ONCE)))
    tiles = (parsed.select(*FILE_KEYS, "line_no", F.posexplode(cut).alias("range", "part"))
             .groupBy(*FILE_KEYS, "range").agg(F.array_sort(F.collect_list(F.struct("line_no", "part"))).alias("parts")))
    places = F.sequence(F.lit(0), F.size(F.col("parts")[0]["part"]) - 1)
    vectors = F.transform(places, lambda i: F.transform("parts", lambda p: F.get(p["part"], i)))
    return (tiles.select(*FILE_KEYS, "range", F.posexplode(vectors).alias("place", "factors"))
            .select(*FILE_KEYS, (F.col("range").cast("long") * IDS_AT_ONCE + F.col("place")).alias("id"), "factors"))


def file_vectors(lines: DataFrame, readable_only: bool = True) -> DataFrame:
    """Factor vectors of every (readable) file: ``prefix, side, epoch, id, factors``.

    ``W`` lines become vectors directly. ``H`` files are transposed in Spark, a range of column
    ids at a time, so no task holds a whole file and rows move per range, not per value.
    """
    parsed = parse_fields(with_file_keys(lines))
    if readable_only:
        ok = file_stats(lines).where("readable").select("file_name")
        parsed = parsed.join(ok, "file_name", "left_semi")
    return (_row_vectors(parsed.where(F.col("side") == "W"))
            .unionByName(_col_vectors(parsed.where(F.col("side") == "H"))))


def require_readable(lines: DataFrame, names: list[str]) -> dict[str, Row]:
    """The statistics of these files by name; stops at the first that is absent, ragged or has bad fields."""
    found = {r["file_name"]: r for r in file_stats(lines.where(F.col("file_name").isin(names))).collect()}
    for name in names:
        if name not in found:
            raise ValueError(f"{name} is absent or has no lines")
        if found[name]["min_fields"] != found[name]["max_fields"]:
            raise ValueError(f"{name} has lines of different field counts")
        if not found[name]["readable"]:
            raise ValueError(f"{name} has {found[name]['n_bad_fields']} fields that are no numbers")
    return found


def read_factor_file(spark, path: str, side: str) -> DataFrame:
    """Vectors ``id, factors`` of one dense text matrix (a file or an ordered folder of parts).

    ``side`` is ``'W'`` (one line per id) or ``'H'`` (one line per component).
    """
    from factorframe.sources.rating_text import read_lines
    lines = read_lines(spark, path, as_one_file=True).select(
        F.lit(model_file("", side, 0)).alias("file_name"), "line_no", "line")
    try:
        require_readable(lines, [model_file("", side, 0)])
    except ValueError as error:
        raise ValueError(f"{path}: {error}") from None
    return file_vectors(lines, readable_only=False).select("id", "factors")


def load_model(lines: DataFrame, prefix: str, epoch: int) -> tuple[DataFrame, DataFrame]:
    """``(W, H)`` of one saved epoch, each ``id long, factors array<double>``.

    Each side scans only its own file: the ``file_name`` filter reaches the
    Parquet reader, and only the ``H`` side is transposed. An absent or
    unreadable file is an error.
    """
    w_file, h_file = (model_file(prefix, side, epoch) for side in "WH")
    found = require_readable(lines, [w_file, h_file])

    def vectors(file: str, build, rank: int) -> DataFrame:
        parsed = parse_fields(with_file_keys(lines.where(F.col("file_name") == file)))
        return with_rank(build(parsed).select("id", "factors"), rank)
    return (vectors(w_file, _row_vectors, found[w_file]["min_fields"]),
            vectors(h_file, _col_vectors, found[h_file]["n_lines"]))


def nonzero(vectors: DataFrame) -> DataFrame:
    """Vectors that are not all zeros."""
    return vectors.where(~is_all_zero(F.col("factors")))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors that are neither all zeros nor carry a NaN or infinite component."""
    f = F.col("factors")
    return vectors.where(~is_all_zero(f) & ~has_nonfinite(f))
