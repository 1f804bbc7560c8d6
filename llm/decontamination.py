"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Words are runs of digits, ASCII letters (A-Z as a-z) and non-ASCII characters. Each
benchmark item gives its windows of WINDOW consecutive words; the automaton's
alphabet is the words of these windows, so a document is read once, whatever the number
of items, and a match's end is a word's number that leads back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.sources.tables import read_table
from llm.words import utf8_texts

WINDOW = 10
#: Benchmark text in one automaton. A larger benchmark is scanned for in several passes.
AUTOMATON_BYTES = 4 << 20

_FOLD = bytes(c if c >= 0x80 or chr(c).isdigit() or chr(c).islower()
              else c + 32 if chr(c).isupper() else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def folded_words(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(_FOLD).split()


class WindowIndex:
    """All windows of some benchmark items, ready to be looked for in documents."""

    def __init__(self, items: list[tuple[int | None, bytes]]):
        self.word_ids: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set] = {}
        for item_id, text in items:
            ids = tuple(self.word_ids.setdefault(w, len(self.word_ids) + 1)
                        for w in folded_words(text))
            for i in range(max(1, len(ids) - WINDOW + 1) if ids else 0):
                windows.setdefault(ids[i:i + WINDOW], set()).add(item_id)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, owners in windows.items():
            self.automaton.add_word(window, (len(window), owners))
        self.automaton.make_automaton()
        self.empty = not windows

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Hit word ranges [start, end), merged where they meet, and the items found."""
        if self.empty or not words:
            return [], set()
        known = self.word_ids
        ranges, items = [], set()
        for end, (length, owners) in self.automaton.iter(tuple([known.get(w, 0) for w in words])):
            ranges.append((end + 1 - length, end + 1))
            items |= owners
        return merged(ranges), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges without overlaps; touching ones are joined."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add to each document the benchmark windows that occur in it.

    ``documents`` needs a ``text`` column, ``benchmark`` has ``item_id`` and ``text``.
    New columns (replacing any of these names): ``n_words``; ``hits``, the hit word ranges,
    merged; ``items``, the ids of the items found, sorted as strings. An item or document
    without words gives no hit. Words of an item without an id count as hit, but no id is listed.

    The items reach the executors as broadcasts of about AUTOMATON_BYTES. A benchmark beyond
    that is split by item and each part scans the documents in turn, within the same task.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-total // AUTOMATON_BYTES) or 1
    kept = documents.drop("n_words", "hits", "items")
    found = kept.selectExpr("*", "0L n_words", "cast(array() as array<struct<start:bigint,end:bigint>>) hits",
                            "cast(array() as array<string>) items")
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        sent = spark.sparkContext.broadcast([(i, bytes(t)) for i, t in own.collect()])
        found = found.mapInArrow(_scan(sent, kept.columns.index("text")), found.schema)
    return found


def _scan(sent, at: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = WindowIndex(sent.value)
        for batch in batches:
            *columns, _, hits, items = batch.columns
            counts, ranges, names = [], hits.to_pylist(), items.to_pylist()
            for row, text in enumerate(utf8_texts(batch.column(at))):
                words = folded_words(text)
                counts.append(len(words))
                found, owners = index.find(words)
                if found:
                    before = [(r["start"], r["end"]) for r in ranges[row]]
                    ranges[row] = [{"start": s, "end": e} for s, e in merged(before + found)]
                    names[row] = sorted({*names[row], *(str(i) for i in owners if i is not None)})
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64()), pa.array(ranges, _RANGES),
                 pa.array(names, pa.list_(pa.string()))], batch.schema.names)

    return scan


def original_spans(text: str, hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where the hit word ranges lie in the text itself, in code points."""
    words = [found.span() for found in _WORD.finditer(text)]
    return [(words[start][0], words[end - 1][1]) for start, end in hits]


def benchmark_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words benchmark windows cover, and which items they are from."""
    found = find_benchmark_passages(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
