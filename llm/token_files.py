"""Token ids of documents in compact files with direct access to single documents.

Each document's ids are compressed on their own, with a zstandard dictionary that all share,
so that a short document costs little and is read without its neighbours. A file set is
a folder with ``dictionary`` (the dictionary, its SHA-256 hash and the ids' width) and
``shards``: rows that each hold the compressed bytes of consecutive documents and an index.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from factorframe.session import scratch_path
from factorframe.sources.tables import read_table
from llm.pieces import PieceEncoder
from llm.words import text_chunks, utf8_texts

END_ID = 0
#: The dictionary is fitted on so many documents, those with the least hashes.
DICTIONARY_SAMPLE = 1000
DICTIONARY_BYTES = 64 << 10

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
_MARK = np.array([32 < c < 127 and not chr(c).isalnum() for c in range(256)])


def token_begins(data: np.ndarray) -> np.ndarray:
    """Bytes at which a token always begins.

    The vocabulary splits texts before it merges bytes. It never joins a space or line feed
    with a character before it that isn't white space, nor a punctuation mark with a letter.
    """
    begins = (data == 32) | (data == 10)
    begins[1:] &= ~_WHITE[data[:-1]]
    begins[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    # White space beyond ASCII: U+0085 and U+00A0, and some that begin with these three bytes.
    begins[2:] &= ~((data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0)))
    begins[3:] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3) & (data[1:-2] >= 0x80) & (data[1:-2] <= 0x9A))
    return begins


_SHARDS = """part int, first_id long, start_in_part long, n_ids long, doc_ids array<long>,
    n_tokens array<long>, offsets array<long>, data binary, dictionary_sha256 string"""


@cache
def _encoder(name: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.encode_special_tokens = True

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        starts = np.cumsum([0, *map(len, found)])
        return np.fromiter(chain.from_iterable(found), np.int32, starts[-1]), starts

    return PieceEncoder(token_begins, encode)


def encode_documents(name: str, texts: list[bytes]) -> list[np.ndarray]:
    """Each text's ids and the end id, by the shipped tokenizer file ``name``."""
    ids, starts = _encoder(name).encode(texts)
    starts = starts + np.arange(len(starts))
    return np.split(np.insert(ids, starts[1:] - np.arange(1, len(starts)), END_ID), starts[1:-1])


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for serialized ids; a plain one if the samples are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return (b"\0" * 8 + b"".join(samples))[-DICTIONARY_BYTES:]


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str) -> None:
    """Write the ids of all texts, in ascending doc_id order, to a new folder ``path``.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null text is empty, and every
    document ends with END_ID. Null ids come first; rows under one id are ordered by text.
    """
    spark, name = documents.sparkSession, os.path.basename(tokenizer_file)
    spark.sparkContext.addFile(tokenizer_file)
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    key = F.xxhash64("text")
    least = documents.select(key.alias("key")).distinct().orderBy("key").limit(DICTIONARY_SAMPLE)
    sample = documents.join(F.broadcast(least), key == least["key"]).dropDuplicates(["key"]).orderBy("key")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    width = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encode_documents(name, utf8_texts(batch.column(1)))
            yield pa.record_batch({"ids": pa.array([x.astype(width).tobytes() for x in ids], pa.binary())})

    samples = sample.select("key", "text").mapInArrow(serialize, "ids binary").collect()
    dictionary = train_dictionary([bytes(row.ids) for row in samples])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, width, bytearray(dictionary))],
                          "sha256 string, width string, data binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for chunk, texts in text_chunks(batch, 1):
                ids = encode_documents(name, texts)
                frames = [compressor.compress(x.astype(width).tobytes()) for x in ids]
                n_ids = sum(map(len, ids))
                offsets = np.cumsum([0, *map(len, frames)])
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), chunk.column(0)[:1],
                    pa.array([start], pa.int64()), pa.array([n_ids], pa.int64()),
                    pa.array([chunk.column(0).to_pylist()], pa.list_(pa.int64())),
                    pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                    pa.array([offsets.tolist()], pa.list_(pa.int64())),
                    pa.array([b"".join(frames)], pa.binary()), pa.array([digest])], [
                    "part", "first_id", "start_in_part", "n_ids", "doc_ids", "n_tokens", "offsets",
                    "data", "dictionary_sha256"])
                start += n_ids

    (documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(pack, _SHARDS).write.parquet(f"{path}/shards"))


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """The documents of a file set, or only those with one id.

    Columns: ``doc_id``; ``start``, the number of ids in all documents before it; and
    ``ids``, its ids as little-endian unsigned 32-bit integers. A single id is found by the
    shards' index, and nothing but its own bytes is decompressed.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, width = bytes(stored.data), stored.width
    if hashlib.sha256(dictionary).hexdigest() != stored.sha256:
        raise ValueError(f"the dictionary of {path} is damaged")
    shards = spark.read.parquet(f"{path}/shards")
    # One row per written part, of which there are no more than tasks in a stage.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    starts, total = [], 0
    for row in parts:
        starts.append((row.part, total))
        total += row.n
    starts = spark.createDataFrame(starts, "part int, part_start long")
    if doc_id is not None:
        shards = shards.where((F.col("first_id").isNull() | (F.col("first_id") <= doc_id)) & F.array_contains("doc_ids", F.lit(doc_id)))
    shards = shards.join(F.broadcast(starts), "part").select(
        (F.col("part_start") + F.col("start_in_part")).alias("start"), "doc_ids", "n_tokens", "offsets",
        "data", "dictionary_sha256")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for shard in range(len(batch)):
                start, ids, counts, offsets, data, digest = (c[shard].as_py() for c in batch.columns)
                if digest != stored_digest:
                    raise ValueError("a shard was written with another dictionary")
                before = np.cumsum([start, *counts])
                wanted = [i for i, x in enumerate(ids) if doc_id is None or x == doc_id]
                frames = (decompressor.decompress(data[offsets[i]:offsets[i + 1]]) for i in wanted)
                yield pa.record_batch({
                    "doc_id": pa.array([ids[i] for i in wanted], pa.int64()), "start": pa.array(before[wanted]),
                    "ids": pa.array([np.frombuffer(f, width).astype("<u4").tobytes() for f in frames], pa.binary())})

    stored_digest = stored.sha256
    return shards.mapInArrow(unpack, "doc_id long, start long, ids binary")


def token_files_of_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's ids to files, and report from the files where each one lies.

    The tokenizer defaults to the 50k byte-level one in TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
