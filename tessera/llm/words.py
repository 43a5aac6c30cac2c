"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Words are runs of anything but ASCII white space. Hashes are polynomial
(Rabin-Karp) hashes modulo 2**64 that come from one running sum, so hashing all
words or all runs of words of a batch takes a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of values[start:end] for each pair of starts and ends."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), len(values) + 1)[starts])


def batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """An Arrow array of texts as UTF-8 (NULL as empty), in runs of about BATCH_BYTES.

    Work on one run at a time bounds the memory that arrays over its words take.
    An empty array gives one empty run.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES)) + 1
    for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)], strict=True):
        yield [t or b"" for t in texts.slice(first, last - first).cast(pa.binary()).to_pylist()]


class Words:
    """The words of a list of texts given as UTF-8."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"\n".join([*texts, b""])
        self.bytes = np.frombuffer(self.data, np.uint8)
        white = np.concatenate([[True], WHITE[self.bytes]])
        edges = np.flatnonzero(white[1:] != white[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        #: Index of the first word of each text, and the number of words at the end.
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.firsts = np.concatenate([[0], np.searchsorted(self.starts, text_ends)]).astype(np.int64)
        #: The text that each word is in.
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.firsts))
        self.hashes = rolling(self.bytes.astype(np.uint64) + np.uint64(1), self.starts, self.ends)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` consecutive words of one text."""
        first = np.arange(max(0, len(self.hashes) - n + 1))
        first = first[self.text[first] == self.text[first + n - 1]]
        return first, rolling(self.hashes, first, first + n)
