"""Token ids of whole texts from the ids of their distinct pieces.

Most words occur again and again. So each text is cut where no token can reach across,
every distinct piece is encoded once, and the texts' ids are gathered from these.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from llm.words import BYTE_VALUES, run_hashes

#: Distinct pieces that a task remembers before it starts anew; this bounds its memory.
REMEMBERED = 1_500_000


def flatten(parts: list[np.ndarray], dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All parts in one array, and where each begins (with the end as the last entry)."""
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) for p in parts], out=starts[1:])
    return np.concatenate([np.zeros(0, dtype), *parts]).astype(dtype, copy=False), starts


def gather(flat: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts named by ``codes`` one after the other, and each part's length."""
    lengths = starts[codes + 1] - starts[codes]
    offset = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts[codes] - offset, lengths) + np.arange(lengths.sum())], lengths


class PieceEncoder:
    """Encodes UTF-8 texts with ``encode_pieces``, which is called for new pieces only.

    ``begins`` marks the bytes of a buffer at which a piece begins; the first byte of a text
    always does. ``encode_pieces`` returns ids as ``flatten`` does. Pieces are told apart by
    64-bit hashes, which among the millions a task may see are distinct for all practical purposes.
    """

    def __init__(self, begins: Callable[[np.ndarray], np.ndarray],
                 encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._begins = begins
        self._encode_pieces = encode_pieces
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._codes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._flat, self._starts = flatten([], np.int32)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin, with the end."""
        joined = b"".join(texts)
        ends = np.cumsum([len(text) for text in texts])
        if not joined:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        if len(self._hashes) > REMEMBERED:
            self._forget()
        data = np.frombuffer(joined, np.uint8)
        mark = self._begins(data)
        mark[0] = True
        mark[ends[ends < len(data)]] = True
        starts = np.flatnonzero(mark)
        distinct, example, where = np.unique(run_hashes(data, starts, BYTE_VALUES),
                                             return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, distinct)
        known = np.append(self._hashes, np.uint64(0))[at] == distinct
        if not known.all():
            self._learn(distinct[~known], at[~known], [
                joined[a:b].decode("utf-8", "replace") for a, b in zip(
                    starts[example[~known]].tolist(), np.append(starts, len(data))[example[~known] + 1].tolist())])
            at = np.searchsorted(self._hashes, distinct)
        ids, lengths = gather(self._flat, self._starts, self._codes[at][where])
        before = np.concatenate(([0], np.cumsum(lengths)))
        return ids, before[np.concatenate(([0], np.searchsorted(starts, ends)))]

    def _learn(self, hashes: np.ndarray, at: np.ndarray, pieces: list[str]) -> None:
        codes = np.arange(len(self._codes), len(self._codes) + len(pieces))
        flat, starts = self._encode_pieces(pieces)
        self._hashes, self._codes = np.insert(self._hashes, at, hashes), np.insert(self._codes, at, codes)
        self._flat = np.concatenate([self._flat, flat])
        self._starts = np.concatenate([self._starts[:-1], starts + self._starts[-1]])
