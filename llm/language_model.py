"""Scores of texts by a word bigram model with deleted interpolation.

A token's probability mixes three estimates: its share after the word before it, its share of
all tokens, and an equal share for every known word and the unknown. The weights depend on how
often the word before was seen, in buckets of powers of two. They are learned by
expectation-maximisation on training documents whose counts are taken out for this
purpose (Jelinek and Mercer, 1980).

Documents are handled in blocks of bounded size. A block asks for the counts of its distinct
words and pairs once; requests meet by ranges of their hashes, and the answers go back to
the block. So frequent words weigh no more than others, and no table of counts is ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.sources.tables import read_table
from llm.components import stored
from llm.words import chunks, mix, word_hashes

#: Of FOLDS parts of the documents, HELD_OUT is never learned from and TUNING sets the weights.
FOLDS, HELD_OUT, TUNING = 7, 2, 3
#: Characters of text in a block, about.
BLOCK_CHARS = 3_000_000
ROUNDS = 50

_START, _END = np.uint64(2), np.uint64(4)
_ODD = np.uint64(1)
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)


def planes(values: np.ndarray) -> bytes:
    """Integers with their bytes in order of weight, so that unused high bytes compress to nothing."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    """The inverse of ``planes``."""
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


class BlockTokens:
    """The tokens of a block's documents with keys for each token and each pair of neighbours."""

    def __init__(self, packs: pa.Table):
        unpack = zstandard.ZstdDecompressor().decompress
        tables = [pa.ipc.open_stream(unpack(x.as_py())).read_all() for x in packs["data"]]
        documents = pa.concat_tables(tables)
        texts, self.documents = documents["text"].to_pylist(), documents.drop_columns("text")
        found = [word_hashes(texts[part]) for part in chunks([len(t) for t in texts])]
        counts = np.concatenate([n for _, n in found])
        self.n_tokens = counts + 1
        ends = np.cumsum(counts)
        # Word hashes are even and pair hashes odd, so one table of counts serves both.
        words = np.concatenate([h for h, _ in found]) & ~_ODD
        tokens = np.insert(words, ends, _END)
        before = np.roll(tokens, 1)
        self.starts = np.concatenate(([0], np.cumsum(self.n_tokens)[:-1]))
        before[self.starts] = _START
        pairs = mix(before * _PAIR + tokens) | _ODD
        del documents, tables, texts, found, words, before
        pa.default_memory_pool().release_unused()
        self.keys, self.where = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)

    def counts(self, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From counts by key: those of each token, of the one before it, and of both together."""
        single, pair = np.split(of[self.where].astype(np.float64), 2)
        before = np.roll(single, 1)
        before[self.starts] = of[np.searchsorted(self.keys, _END)]  # as many starts as ends
        return single, before, pair


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of one block, compressed together for the shuffle."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        order = np.argsort(blocks, kind="stable")
        distinct, first = np.unique(blocks[order], return_index=True)
        data = []
        for rows in np.split(order, first[1:]) if len(order) else []:
            own = batch.take(pa.array(rows)).drop_columns("block")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, own.schema) as writer:
                writer.write_batch(own)
            data.append(compress(sink.getvalue()))
        yield pa.record_batch({"block": pa.array(distinct), "data": pa.array(data, pa.binary())})


def _requests(n_ranges: int):
    def ask(packs: pa.Table) -> pa.Table:
        block = BlockTokens(packs)
        fold = block.documents["fold"].to_numpy()
        learned = np.tile(np.repeat(fold != HELD_OUT, block.n_tokens), 2)
        counts = np.bincount(block.where, learned, len(block.keys)).astype(np.uint32)
        ranges = ((block.keys >> _HALF) * np.uint64(n_ranges)) >> _HALF  # grows with the key
        distinct, first = np.unique(ranges, return_index=True)
        ends = [*first[1:].tolist(), len(ranges)]
        rows = [(int(r), planes(np.diff(block.keys[a:b], prepend=np.uint64(0))), planes(counts[a:b]))
                for r, a, b in zip(distinct, first.tolist(), ends)]
        return pa.table({
            "range": pa.array([r for r, _, _ in rows], pa.int64()),
            "block": pa.array([packs["block"][0].as_py()] * len(rows), pa.int64()),
            "tuning": pa.array([bool((fold == TUNING).any())] * len(rows)),
            "keys": pa.array([k for _, k, _ in rows], pa.binary()),
            "counts": pa.array([c for _, _, c in rows], pa.binary())})

    return ask


def _answer(requests: pa.Table) -> pa.Table:
    keys = [np.cumsum(from_planes(x.as_py(), np.uint64), dtype=np.uint64) for x in requests["keys"]]
    counts = np.concatenate([from_planes(x.as_py(), np.uint32) for x in requests["counts"]])
    tuning = np.repeat(requests["tuning"].to_numpy(), [len(k) for k in keys])
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(where, counts, len(distinct)).astype(np.uint64)
    tuned = np.bincount(where, counts * tuning, len(distinct)).astype(np.uint64)
    word = (distinct & _ODD) == 0
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    once = [1] + [0] * (len(keys) - 1)  # sums over a range stand in its first row
    return pa.table({
        "block": requests["block"], "range": requests["range"],
        "total": pa.array([planes(x) for x in np.split(total[where], cuts)], pa.binary()),
        "tuned": pa.array([planes(x) for x in np.split(tuned[where], cuts)], pa.binary()),
        "n_tokens": pa.array([int(total[word].sum()) * x for x in once], pa.int64()),
        "n_tuned": pa.array([int(tuned[word].sum()) * x for x in once], pa.int64()),
        "n_words": pa.array([int((total[word] > 0).sum()) * x for x in once], pa.int64())})


def _answered(answers: pa.Table, name: str) -> np.ndarray:
    answers = answers.sort_by("range")
    return np.concatenate([from_planes(x.as_py(), np.uint64) for x in answers[name]])


def frequency_bucket(count: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else one more than the power of two below its count."""
    return np.frexp(count)[1]


def estimates(single, before, pair, n_tokens: float, n_words: float) -> np.ndarray:
    """The three estimates of each token's probability, one row each."""
    return np.stack([pair / np.maximum(before, 1), single / max(n_tokens, 1),
                     np.full(len(single), 1 / (n_words + 1))])


def learn_weights(bucket: np.ndarray, shares: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Weights of the estimates for each frequency bucket, by expectation-maximisation.

    ``shares`` has a row for each estimate and a column for each kind of event, which
    occurred ``count`` times. One event more, split evenly, keeps every weight above zero.
    Buckets without events have equal weights for the last two estimates.
    """
    weights = np.zeros((64, 3))
    weights[:] = (0, 0.5, 0.5)
    for b in np.unique(bucket):
        own, n = shares[:, bucket == b], count[bucket == b]
        w = np.full(3, 1 / 3)
        for _ in range(ROUNDS):
            part = w[:, None] * own
            w = ((part / part.sum(axis=0) * n).sum(axis=1) + 1 / 3) / (n.sum() + 1)
        weights[b] = w
    return weights


def _events(n_tokens: int, n_words: int):
    """Kinds of events in a tuning block, with estimates rounded to half powers of two."""
    def collect(packs: pa.Table, answers: pa.Table) -> pa.Table:
        block = BlockTokens(packs)
        # These documents' own counts are deleted before anything is estimated from the rest.
        single, before, pair = block.counts(_answered(answers, "total") - _answered(answers, "tuned"))
        shares = estimates(single, before, pair, n_tokens, n_words)[:2]
        steps = np.where(shares > 0, np.round(2 * np.log2(np.maximum(shares, 1e-30))), -999).astype(np.int64)
        kinds, count = np.unique(np.stack([frequency_bucket(before), *steps]), axis=1, return_counts=True)
        return pa.table({"bucket": kinds[0], "pair": kinds[1], "single": kinds[2], "n": count})

    return collect


def _scores(n_tokens: int, n_words: int, weights: np.ndarray):
    def score(packs: pa.Table, answers: pa.Table) -> pa.Table:
        block = BlockTokens(packs)
        single, before, pair = block.counts(_answered(answers, "total"))
        shares = estimates(single, before, pair, n_tokens, n_words)
        mixed = np.log10((weights[frequency_bucket(before)].T * shares).sum(axis=0))
        base = np.log10((single + 1) / (n_tokens + n_words + 1))
        by_document = lambda x: pa.array(np.add.reduceat(x, block.starts))
        return pa.table({
            "doc_id": block.documents["doc_id"],
            "held_out": pa.array(block.documents["fold"].to_numpy() == HELD_OUT),
            "n_tokens": pa.array(block.n_tokens), "n_known": by_document((single > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(block.n_tokens), n_tokens)),
            "base_score": by_document(base), "score": by_document(mixed)})

    return score


def score_texts(documents: DataFrame) -> DataFrame:
    """Learn the model from the documents outside the held-out fold, and score all documents.

    Takes ``doc_id`` and ``text`` and returns a row per input row: ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``
    (all training tokens), ``base_score`` (add-one unigram model) and ``score``, both log10
    probabilities of the whole text. Null texts are empty and consist of their end; a null id
    counts as an empty one for the folds. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    total = documents.agg(F.sum(F.length(text))).first()[0] or 0
    n_blocks = total // BLOCK_CHARS + 1
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS
    spread = F.xxhash64("doc_id", "text")
    # Tuning documents have blocks of their own, of the same size.
    block = F.when(F.col("fold") != TUNING, F.pmod(spread, F.lit(n_blocks))).otherwise(
        n_blocks + F.pmod(spread, F.lit(n_blocks // FOLDS + 1)))
    packs = (documents.select("doc_id", text.cast("binary").alias("text"), fold.alias("fold"))
             .select(block.alias("block"), "doc_id", "text", "fold")
             .mapInArrow(_packs, "block long, data binary"))

    answers = stored(
        packs.groupBy("block").applyInArrow(
            _requests(n_blocks), "range long, block long, tuning boolean, keys binary, counts binary")
        .groupBy("range").applyInArrow(
            _answer, "block long, range long, total binary, tuned binary, n_tokens long, n_tuned long, n_words long"),
        "counts")
    n_tokens, n_tuned, n_words = (x or 0 for x in answers.agg(
        F.sum("n_tokens"), F.sum("n_tuned"), F.sum("n_words")).first())

    def with_answers(where: str, function, schema: str) -> DataFrame:
        return packs.where(where).groupBy("block").cogroup(
            answers.where(where).select("block", "range", "total", "tuned").groupBy("block")
        ).applyInArrow(function, schema)

    events = (with_answers(f"block >= {n_blocks}", _events(n_tokens - n_tuned, n_words),
                           "bucket long, pair long, single long, n long")
              .groupBy("bucket", "pair", "single").agg(F.sum("n").alias("n")).toPandas())
    shares = np.stack([np.where(events[c] == -999, 0, 2.0 ** (events[c] / 2)) for c in ("pair", "single")]
                      + [np.full(len(events), 1 / (n_words + 1))])
    weights = learn_weights(events["bucket"].to_numpy(int), shares, events["n"].to_numpy(float))
    return with_answers("true", _scores(n_tokens, n_words, weights),
                        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                        "base_score double, score double")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document under the base model and the interpolated one."""
    return score_texts(read_table(spark, tables_dir, "documents"))
