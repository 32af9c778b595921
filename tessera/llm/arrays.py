"""Texts of Arrow batches as flat NumPy arrays: bytes, words and their hashes.

UTF-8 keeps ASCII bytes out of multi-byte characters, so words that are delimited by
ASCII characters can be found on the bytes, for a whole block of documents at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 4 << 20

_BYTE = np.arange(256)
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
# Everything but the space and the ASCII control spaces.
NON_SPACE = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
# ASCII letters and digits and every character beyond ASCII.
ALPHANUMERIC = ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 65) & (_BYTE <= 90)) \
    | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done:done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out[:n]


class PolynomialHashes:
    """Hashes of any range of a sequence from one array of prefix sums."""

    _cache: dict = {}

    def __init__(self, values: np.ndarray):
        n = len(values)
        if len(self._cache.get("up", ())) < n + 1:
            size = max(n + 1, 1 << 16)
            self._cache["up"] = powers(MULTIPLIER, size)
            self._cache["down"] = powers(INVERSE, size)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self._cache["up"][:n],
                  out=self.prefix[1:])
        self.down = self._cache["down"]

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.prefix[ends] - self.prefix[starts]) * self.down[starts]

    def windows(self, width: int) -> np.ndarray:
        n = len(self.prefix) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return (self.prefix[width:] - self.prefix[:n]) * self.down[:n]


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the low bits of a polynomial hash are weak)."""
    h = h + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and where each text starts and ends; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (bytes marked in ``table``), and the first word of each text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = table[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges on end: start, start + 1, ... for each range."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def lists(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """A list column with the given lengths over values on end."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def blocks(batches: Iterator[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``size`` bytes; no text is cut."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(lengths) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)] if len(group) else []
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def whole_groups(batches: Iterator[pa.RecordBatch], group: str = "group") -> Iterator[pa.Table]:
    """Join and cut batches, which are sorted by a long column, so that no group is cut."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([*(rest.to_batches() if rest else []), batch])
        values = table[group].to_numpy()
        cut = int(np.searchsorted(values, values[-1])) if len(values) else 0
        if cut:
            yield table.slice(0, cut).combine_chunks()
        rest = table.slice(cut)
    if rest:
        yield rest.combine_chunks()


def add_columns(rows: DataFrame, text: str, fields: list[T.StructField],
                make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
                size: int = BLOCK_BYTES) -> DataFrame:
    """Append columns computed from a text column, block by block in Arrow batches.

    ``make`` is called once per task and returns the function from texts to new columns.
    An input column that has the name of a new one is replaced.
    """
    kept = rows.drop(*[f.name for f in fields])
    names = kept.columns + [f.name for f in fields]

    def run(batches):
        function = make()
        for block in blocks(batches, text, size):
            new = function(block.column(text))
            yield pa.RecordBatch.from_arrays([*block.columns, *new], names=names)

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *fields]))
