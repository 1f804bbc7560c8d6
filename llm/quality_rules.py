"""Quality rules for documents, in DataFrame functions only.

Two rules look at one document: too few words, or too many of them in repeated passages.
The third looks across documents: lines that many documents of one host share are
page furniture; they are removed, and a document of which little remains is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.sources.tables import read_table
from llm.components import stored

LEAST_WORDS = 50
#: Percentage of a document's words that may lie in repeated three-word windows.
MOST_REPEATED = 50
#: Independent documents of one host that may share a line.
MOST_SHARED = 20
#: Percentage of a host's independent documents that may share a short line, such as "Thank you.", which large hosts repeat by chance.
MOST_SHARED_PERCENT = 10
#: Characters, without white space, from which a line is too long to recur by chance.
LONG_LINE = 60
#: Percentage of a document's words that must remain once shared lines are gone.
LEAST_REMAINING = 50
#: Near copies are found by BANDS keys of BAND_SIZE word windows each, out of the SKETCH with the least hashes.
BANDS, BAND_SIZE, SKETCH = 6, 4, 64
BILLION = 10 ** 9

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{_SPACE}+"), "")


def lines_of(text: Column) -> Column:
    """The lines of a text that have a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(_NOT_SPACE))


def windows_of(words: Column) -> Column:
    """Hashes of all three-word windows."""
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))))


def copy_keys(windows: Column) -> Column:
    """Keys of which near copies of a text have at least one in common.

    Texts that only share some lines rarely do, as each key stands for several windows. A text of
    few windows has no keys.
    """
    return let(F.slice(F.sort_array(F.array_distinct(windows)), 1, SKETCH), lambda least: F.transform(
        F.filter(F.array(*(F.slice(F.filter(least, lambda h: F.pmod(h, F.lit(BANDS)) == band), 1, BAND_SIZE)
                           for band in range(BANDS))), lambda band: F.size(band) == BAND_SIZE),
        lambda band: F.xxhash64(band)))


def repeated_words(windows: Column) -> Column:
    """How many words lie in three-word windows, given by their hashes, that occur at least twice.

    Windows are sorted with their places, so equal ones meet; the places of those that
    have an equal neighbour then each cover up to three new words.
    """
    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda p, i: F.least(
                F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        same = lambda a, b: F.coalesce(a["window"] == b["window"], F.lit(False))
        return F.array_sort(F.transform(
            F.filter(windows, lambda w, i: same(w, F.get(windows, i - 1)) | same(w, F.get(windows, i + 1))),
            lambda w: w["place"]))

    def placed(windows: Column) -> Column:
        return F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("place"))))

    def counted(windows: Column) -> Column:
        # Most texts repeat nothing, which a sort of the bare hashes shows at once.
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            let(placed(windows), lambda p: let(repeated(p), covered)))

    return counted(windows)


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case, digits and white space; odd if the line is a long one."""
    bare = F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), f"{_SPACE}+", "")
    return let(bare, lambda b: F.shiftleft(F.xxhash64(b), 1) + (F.length(b) >= LONG_LINE).cast("long"))


def measure(documents: DataFrame) -> DataFrame:
    """Counts and verdicts of the quality rules for each document.

    Takes ``doc_id``, ``text`` and ``source``, the host; returns one row per input row with
    these and ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``n_shared_words`` (words on shared lines), ``shared_lines`` (the keys of these lines),
    ``base_failed``, ``kept`` and ``text_hash`` instead of the text. A null text has no words;
    documents without a source count as one host. Other columns are ignored.

    Copies of a text, exact or edited, must not count as independent documents, or a
    widely copied article would be taken for furniture. So each of n copies on a host counts as
    1/n of a document, where n is the largest number of documents that have one of its copy_keys or
    its whole text. Lines that occur together don't hide each other: a document counts in full
    unless most of its text is that of others. A line is shared if it is in more than MOST_SHARED
    of these documents and, unless it is a long one, in more than MOST_SHARED_PERCENT of all that the host has.
    """
    words = words_of(F.col("text"))
    lines = F.transform(lines_of(F.col("text")), lambda line: F.struct(
        line_key(line).alias("key"), F.size(words_of(line)).alias("n_words")))
    symbols = F.size(F.split(F.coalesce("text", F.lit("")), "[#*$%&|<>]", -1)) - 1
    rows = (documents.select("doc_id", "source", "text")
            .withColumn("words", words).withColumn("windows", windows_of(F.col("words")))
            .select(
                "doc_id", "source", F.xxhash64("text").alias("text_hash"),
                F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                symbols.cast("long").alias("n_symbols"),
                let(lines_of(F.col("text")), lambda all_lines:
                    F.size(all_lines) - F.size(F.array_distinct(all_lines))).cast("long").alias("n_dup_lines"),
                repeated_words(F.col("windows")).alias("n_repeat_words"),
                copy_keys(F.col("windows")).alias("copy_keys"),
                lines.alias("lines"))
            .withColumn("row_id", F.monotonically_increasing_id()))
    rows = stored(rows, "measured")

    host = F.coalesce("source", F.lit("")).alias("host")
    keys = rows.select("row_id", host, F.explode(F.array_append("copy_keys", F.col("text_hash"))).alias("copy_key"))
    copies = keys.groupBy("host", "copy_key").count().where("count > 1")
    copies = keys.join(copies, ["host", "copy_key"]).groupBy("row_id").agg(F.max("count").alias("n_copies"))
    # Whole billionths add up to the same sum in any order.
    part = F.floor(F.lit(BILLION) / F.coalesce("n_copies", F.lit(1))).alias("part")
    parts = rows.join(copies, "row_id", "left").select(host, part, F.array_distinct("lines.key").alias("keys"))
    shared = (parts.select("host", "part", F.explode("keys").alias("key"))
              .groupBy("host", "key").agg(F.sum("part").alias("n_documents"))
              .where(F.col("n_documents") > MOST_SHARED * BILLION)
              .join(parts.groupBy("host").agg(F.sum("part").alias("n_all")), "host")
              .where((F.col("key") % 2 != 0) | (F.col("n_documents") > F.col("n_all") / 100 * MOST_SHARED_PERCENT))
              .select("host", "key"))
    lines = rows.select("row_id", host, F.inline("lines"))
    removed = (lines.join(shared, ["host", "key"]).groupBy("row_id")
               .agg(F.sum("n_words").alias("n_shared_words"), F.collect_set("key").alias("shared_lines")))

    n_words, n_shared = F.col("n_words"), F.coalesce("n_shared_words", F.lit(0).cast("long"))
    base_failed = (n_words < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * n_words)
    return rows.drop("lines", "copy_keys").join(removed, "row_id", "left").drop("row_id").withColumns({
        "n_shared_words": n_shared,
        "shared_lines": F.coalesce("shared_lines", F.array().cast("array<bigint>")),
        "base_failed": base_failed,
        "kept": ~base_failed & (100 * (n_words - n_shared) >= LEAST_REMAINING * n_words)})


def apply_rules(documents: DataFrame) -> DataFrame:
    """The documents that pass, without the lines they share with many others of their host.

    Keeps the columns and repeated rows; ``n_chars``, if there, follows the new text.
    """
    # Equal texts of one host have equal verdicts, so a row is found by source and text.
    verdicts = (measure(documents).where("kept").select("source", "text_hash", "shared_lines")
                .dropDuplicates(["source", "text_hash"])
                .select(F.col("source").alias("_source"), "text_hash", "shared_lines"))
    passed = documents.join(verdicts, F.xxhash64("text").eqNullSafe(F.col("text_hash"))
                            & F.col("source").eqNullSafe(F.col("_source")))
    rest = F.filter(F.split("text", "\n"),
                    lambda line: ~F.array_contains("shared_lines", line_key(line)) | ~line.rlike(_NOT_SPACE))
    text = F.when(F.size("shared_lines") == 0, F.col("text")).otherwise(F.array_join(rest, "\n"))
    changed = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in documents.columns else {})
    return passed.withColumns(changed).select(*documents.columns)


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return measure(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "n_shared_words", "base_failed", "kept")
