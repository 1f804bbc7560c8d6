"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

Words of equal length advance together, one character at a time. At each place, hashes
of the substrings that end there probe the sorted keys of the vocabulary, the best
admissible piece is kept for every word, and its length is the way back.

In a unigram model the best path has the highest sum of scores. In a byte-pair model, a path is
what the merges give if and only if each two neighbouring pieces come out of the merges of
just their own characters, so exactly one piece is admissible at each place; the results
equal those of the model's own library.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2 as model_format

from factorframe.sources.tables import read_table
from llm.pieces import PieceEncoder, flatten, gather
from llm.words import mix, text_chunks

SPACE = "▁"
NORMAL, UNIGRAM = 1, 1
_PRIME = np.uint64(0x100000001B3)
#: Pairs of symbols are looked up as one number; symbols lie well within this range.
_PAIR = 1 << 24


class SubwordModel:
    """The pieces of a SentencePiece model, laid out for probing by arrays of hashes."""

    def __init__(self, serialized: bytes):
        model = model_format.ModelProto.FromString(serialized)
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave texts as they are can be used")
        self.unigram = model.trainer_spec.model_type == UNIGRAM
        self.prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""
        self.texts = [p.piece for p in model.pieces]
        self.scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == model.SentencePiece.BYTE}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == model.SentencePiece.UNKNOWN)
        # Which bytes stand next to each other in some piece. Texts are cut wherever none could
        # reach across; next to the model's own space sign, any piece might.
        self.adjacent = np.zeros((256, 256), bool)
        for text in self.scores:
            data = np.frombuffer(text.replace(SPACE, " ").encode(), np.uint8)
            self.adjacent[data[:-1], data[1:]] = True
        self.adjacent[:, 0x80:0xC0] = True  # within a character
        self.adjacent[SPACE.encode()[-1], :] = self.adjacent[:, SPACE.encode()[0]] = True
        ids = [i for i, p in enumerate(model.pieces) if p.type == NORMAL]
        keys = np.array([self._key(self.texts[i]) for i in ids], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(ids)[order]
        self.id_scores = np.array([p.score for p in model.pieces])
        self.longest = max(map(len, self.scores))
        # Pairs looked up so far, sorted, with an end mark; and whether merges keep them apart.
        self._admitted = np.array([np.iinfo(np.int64).max]), np.array([False])
        self.encoder = PieceEncoder(self._begins, self.encode_words)
        plain = [self._decoded(i, p) for i, p in enumerate(model.pieces)]
        self.decoded = flatten([np.frombuffer(b, np.uint8) for b in plain], np.uint8)

    def _begins(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate(([True], ~self.adjacent[data[:-1], data[1:]]))

    def _decoded(self, i: int, piece) -> bytes:
        if piece.type == piece.BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        if piece.type == NORMAL:
            return piece.piece.replace(SPACE, " ").encode()
        return " ⁇ ".encode() if i == self.unknown else b""

    @staticmethod
    def _key(text: str) -> np.uint64:
        key = np.zeros(1, np.uint64)
        for c in mix(np.array([ord(c) for c in text], np.uint64) + np.uint64(1)):
            key = key * _PRIME + c
        return key[0]

    def _merged(self, text: str) -> list[str]:
        """The pieces that byte-pair merges make of a short text: best score first, then leftmost."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if not scores or (best := max(scores)) == -np.inf:
                return parts
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _text(self, symbol: int) -> str:
        """A symbol is a piece's id or, for a character without one, a number below zero."""
        return self.texts[symbol] if symbol >= 0 else chr(-2 - symbol)

    def _admissible(self, before: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Whether merges keep each symbol apart from the one before it (-1: the word's start)."""
        pairs = (before + _PAIR // 2) * _PAIR + symbols + _PAIR // 2
        known, verdicts = self._admitted
        at = np.searchsorted(known, pairs)
        if len(new := np.unique(pairs[known[at] != pairs])):
            added = []
            for pair in new.tolist():
                first, second = pair // _PAIR - _PAIR // 2, pair % _PAIR - _PAIR // 2
                parts = ([] if first == -1 else [self._text(first)]) + [self._text(second)]
                added.append(self._merged("".join(parts)) == parts)
            where = np.searchsorted(known, new)
            known, verdicts = np.insert(known, where, new), np.insert(verdicts, where, added)
            self._admitted = known, verdicts
            at = np.searchsorted(known, pairs)
        return verdicts[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and where each word's begin."""
        words = [word.replace(" ", SPACE) for word in words]
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        found, sizes = [], []
        for length, group in by_length.items():
            text = "".join(words[i] for i in group).encode("utf-32-le", "surrogatepass")
            ids, counts = self._search(np.frombuffer(text, np.uint32).reshape(len(group), length))
            if ids.min() < 0:
                paths = [self._with_bytes(path) for path in np.split(ids, np.cumsum(counts)[:-1])]
                ids, counts = np.concatenate(paths), np.array([len(path) for path in paths])
            found.append(ids.astype(np.int32))
            sizes.append(counts)
        starts = np.concatenate([[0], *sizes]).cumsum()
        position = np.argsort(np.concatenate([np.zeros(0, np.int64), *by_length.values()]))
        ids, lengths = gather(np.concatenate([np.zeros(0, np.int32), *found]), starts, position)
        return ids, np.concatenate(([0], np.cumsum(lengths)))

    def _with_bytes(self, path: np.ndarray) -> np.ndarray:
        ids = []
        for symbol in path.tolist():
            data = chr(-2 - symbol).encode("utf-8", "replace") if symbol < 0 else b""
            ids += [self.bytes.get(b, self.unknown) for b in data] if data and self.bytes else [max(symbol, self.unknown)]
        return np.array(ids, np.int32)

    def _search(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best path's symbols of all words, one row of characters each, and their numbers."""
        n, length = chars.shape
        mixed = mix(chars.astype(np.uint64) + np.uint64(1))
        hashes = np.zeros((n, length), np.uint64)  # of the substring that begins at each place
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        last = np.full((n, length + 1), -1, np.int64)
        back = np.zeros((n, length + 1), np.int64)
        for end in range(1, length + 1):
            begin = max(0, end - self.longest)
            hashes[:, begin:end] = hashes[:, begin:end] * _PRIME + mixed[:, end - 1:end]
            at = np.minimum(np.searchsorted(self.keys, hashes[:, begin:end]), len(self.keys) - 1)
            found = np.where(self.keys[at] == hashes[:, begin:end], self.key_ids[at], -1)
            single = found[:, -1]
            found[:, -1] = np.where(single < 0, -2 - chars[:, end - 1].astype(np.int64), single)
            row, column = np.nonzero(found != -1)
            symbol, start = found[row, column], column + begin
            if self.unigram:
                lowest = self.id_scores.min() - 10
                gain = np.where(symbol >= 0, self.id_scores[np.maximum(symbol, 0)], lowest)
            else:
                gain = np.where(self._admissible(last[row, start], symbol), 0, -np.inf)
            totals = np.full(found.shape, -np.inf)
            totals[row, column] = best[row, start] + gain
            choice = totals.argmax(axis=1)
            every = np.arange(n)
            best[:, end] = totals[every, choice]
            last[:, end] = found[every, choice]
            back[:, end] = choice + begin
        paths = np.full((n, length), -1, np.int64)  # -1: no symbol ends here
        place, every = np.full(n, length), np.arange(n)
        while len(every):
            paths[every, place - 1] = last[every, place]
            place = back[every, place]
            every, place = every[place > 0], place[place > 0]
        return paths[paths != -1], (paths != -1).sum(axis=1)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all UTF-8 texts in one array, and where each text's begin, with the end.

        An empty text has no ids.
        """
        return self.encoder.encode([self.prefix + text if text else text for text in texts])

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """The texts of ids that are laid out as ``encode`` returns them."""
        data, lengths = gather(*self.decoded, ids)
        ends = np.concatenate(([0], np.cumsum(lengths)))[starts].tolist()
        data = data.tobytes()
        return [data[a:b].removeprefix(self.prefix) for a, b in zip(ends, ends[1:])]


@cache
def _shipped_model(name: str) -> SubwordModel:
    with open(SparkFiles.get(name), "rb") as file:
        return SubwordModel(file.read())


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trip`` to a table with a ``text`` column.

    ``model_file`` is a SentencePiece model on the calling machine; it is sent to the
    executors. ``round_trip`` says whether the decoded ids are the text again, which only
    texts with the model's own space sign (U+2581) fail. Null counts as empty and has no
    ids. Columns of these names are replaced; rows are independent.
    """
    name = os.path.basename(model_file)
    documents.sparkSession.sparkContext.addFile(model_file)
    kept = documents.drop("ids", "n_tokens", "round_trip")
    at = kept.columns.index("text")
    added = StructType.fromDDL("ids array<int>, n_tokens bigint, round_trip boolean")
    schema = StructType(kept.schema.fields + added.fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _shipped_model(name)
        for batch in batches:
            for part, texts in text_chunks(batch, at):
                flat, starts = model.encode(texts)
                same = [a == b for a, b in zip(model.decode(flat, starts), texts)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns,
                     pa.ListArray.from_arrays(starts.astype(np.int32), flat),
                     pa.array(np.diff(starts)), pa.array(same, pa.bool_())], schema.names)

    return kept.mapInArrow(encode, schema)


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Subword ids of every document; the model defaults to the 32k one in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                        model_file).drop("text")
