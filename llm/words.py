"""Words of many texts as 64-bit hashes, computed on whole byte buffers at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Equal words get equal hashes in
every task, whatever the platform or Python's hash seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: UTF-8 bytes worked on at once; arrays of eight times this size are needed.
CHUNK_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random value for each byte at each place in a run.
BYTE_VALUES = mix(np.arange(1, _SLOTS * 256 + 1, dtype=np.uint64) * _GOLDEN)


def _word_values() -> np.ndarray:
    """The same with A-Z as a-z, and zero for white space."""
    table = BYTE_VALUES.reshape(_SLOTS, 256).copy()
    table[:, ord("A"):ord("Z") + 1] = table[:, ord("a"):ord("z") + 1]
    table[:, [9, 10, 11, 12, 13, 32]] = 0
    return table.ravel()


_WORD_VALUES = _word_values()
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def text_chunks(batch: pa.RecordBatch, at: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """A batch in slices of about CHUNK_BYTES of text each, with the texts of column ``at``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
    for part in chunks(sizes.tolist()):
        own = batch.slice(part.start, part.stop - part.start)
        yield own, utf8_texts(own.column(at))
    # Workers stay for later tasks, so what Arrow holds in reserve is given back.
    pa.default_memory_pool().release_unused()


def chunks(sizes: list[int]) -> Iterator[slice]:
    """Slices of texts of these sizes, of about CHUNK_BYTES each; a longer text stands alone."""
    begin = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > CHUNK_BYTES:
            yield slice(begin, i)
            begin, total = i, 0
        total += size + 1
    if begin < len(sizes):
        yield slice(begin, len(sizes))


def run_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes from one start to the next, by a table of byte values.

    The table has _SLOTS rows of 256 values; bytes further on in a run use its rows again,
    multiplied by an odd number of their own. Bytes of value zero count for nothing.
    """
    first = int(starts[0])
    place = np.arange(first, len(data), dtype=np.int64)
    place -= np.repeat(starts, np.diff(starts, append=len(data)))
    found = values[((place & (_SLOTS - 1)) << 8) | data[first:]]
    if (far := place >= _SLOTS).any():
        found[far] *= (place[far] // _SLOTS * 2 + 1).astype(np.uint64)
    return mix(np.add.reduceat(found, starts - first))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many words each text has."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    return run_hashes(data, starts, _WORD_VALUES), counts
