"""Remove long byte strings that occur more than once, by a hash-compared suffix sort.

Within the slices of one anchor phrase, the texts that follow the anchor are sorted as
suffixes, and so are the reversed texts before it. Two suffixes are compared by a binary
search for their common extension over prefix polynomial hashes. The extensions between
neighbours in both orders tell which windows are equal at every distance from the anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrays import PolynomialHashes, text_bytes
from tessera.llm.repeats import GROUP_SLICES, Repeats, Slices, covered, strip

WIDTH = 200
PHRASE = 32


class Suffixes:
    """Suffixes (start, length) of a sequence, compared by their hashes."""

    def __init__(self, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.values, self.hashes = np.append(values, 0), PolynomialHashes(values)
        self.starts, self.sizes = starts, sizes

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of suffixes a and b, verified on the sequence itself."""
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self.sizes[a], self.sizes[b])
        start_a, start_b = self.starts[a], self.starts[b]
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes.ranges(start_a, start_a + middle) == self.hashes.ranges(start_b, start_b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        for i in np.flatnonzero(low):
            x = self.values[start_a[i]:start_a[i] + low[i]]
            y = self.values[start_b[i]:start_b[i] + low[i]]
            if x.tobytes() != y.tobytes():  # a hash collision: the true extension is shorter
                low[i] = np.flatnonzero(x != y)[0]
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before b; equal ones keep their order."""
        same = self.extension(a, b)
        end_a, end_b = same == self.sizes[a], same == self.sizes[b]
        smaller = self.values[self.starts[a] + np.where(end_a, 0, same)] < self.values[self.starts[b] + np.where(end_b, 0, same)]
        return np.where(end_a & end_b, a < b, np.where(end_a, True, np.where(end_b, False, smaller)))

    def sort(self, group: np.ndarray) -> np.ndarray:
        """Order of the suffixes within each group (groups are ordered already), by merging.

        In a merge, each member finds by binary search how many of the other run's members
        go before it. Only the group that lies on the seam of two runs has to be merged.
        """
        order = np.arange(len(group))
        run = 1
        while run < len(group):
            place = np.arange(len(group))
            seam = place // (2 * run) * (2 * run) + run
            inside = seam < len(group)
            edge = np.where(inside, seam, 0)
            active = np.flatnonzero(inside & (group == group[edge]) & (group == group[edge - 1]))
            if len(active):
                own, middle = group[active], seam[active]
                left = active < middle
                begin, end = np.searchsorted(group, own), np.searchsorted(group, own, side="right")
                low = np.where(left, middle, np.maximum(begin, middle - run))
                high = np.where(left, np.minimum(end, middle + run), middle)
                first = low.copy()
                while (open_ := low < high).any():
                    at = np.flatnonzero(open_)
                    half = (low[at] + high[at]) // 2
                    goes = self.before(order[half], order[active[at]])
                    low[at], high[at] = np.where(goes, half + 1, low[at]), np.where(goes, high[at], half)
                moved = active + np.where(left, low - first, low - middle)
                merged = order.copy()
                merged[moved] = order[active]
                order = merged
            run *= 2
        return order


def _depths(suffixes: Suffixes, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order, and the common extension of each suffix with the one before it (-1: none)."""
    order = suffixes.sort(group)
    shared = np.full(len(order), -1, np.int64)
    near = np.flatnonzero(group[1:] == group[:-1]) + 1
    shared[near] = suffixes.extension(order[near], order[near - 1])
    return order, shared


def compare(slices: Slices, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each slice, how often it occurs and its lowest document."""
    n, sizes = len(slices.starts), slices.windows + width - 1
    anchor = slices.starts + slices.lead
    after = Suffixes(slices.values, anchor, np.minimum(sizes - slices.lead, width))
    ahead = Suffixes(slices.values[::-1], len(slices.values) - anchor, np.maximum(slices.lead, 0))
    sides = [_depths(after, slices.group), _depths(ahead, slices.group)]
    first = np.cumsum(slices.windows) - slices.windows
    times = np.zeros(int(slices.windows.sum()), np.int64)
    lowest = np.zeros(len(times), np.int64)
    for distance in range(int(slices.lead.max()) + 1 if n else 0):
        window = slices.lead - distance
        has = np.flatnonzero((window >= 0) & (window < slices.windows))
        if len(has) < 2:
            times[first[has] + window[has]] = slices.copies[has]
            continue
        kind = np.zeros(n, np.int64)
        for (order, shared), depth in zip(sides, (width - distance, distance)):
            number = np.zeros(n, np.int64)
            number[order] = np.cumsum(shared < depth)
            kind = kind * (n + 1) + number
        _, same = np.unique(kind[has], return_inverse=True)
        total = np.bincount(same, slices.copies[has]).astype(np.int64)
        least = np.full(len(total), np.iinfo(np.int64).max)
        np.minimum.at(least, same, slices.lowest[has])
        times[first[has] + window[has]], lowest[first[has] + window[has]] = total[same], least[same]
    return times, lowest


def _remove(texts: pa.Array, owner: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
    data, offsets = text_bytes(texts)
    gone = covered(len(data), offsets[owner] + low, offsets[owner] + high)
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = gone[edges]
    counts = [np.append(0, np.cumsum(x)) for x in (gone, begins)]
    kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
    return [pa.array(np.diff(offsets)), *(pa.array(c[offsets[1:]] - c[offsets[:-1]]) for c in counts), pa.array(kept, pa.binary())]


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          group_slices: int = GROUP_SLICES) -> DataFrame:
    """Take out each byte covered by a 200-byte string that also starts anywhere else.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_bytes``
    (what is left) to the rows of ``docs``; input columns with these names are replaced.
    Texts are taken as UTF-8 bytes, a null text is empty, matches never cross texts and
    are judged on the input. A repeated row is another occurrence of its text.
    """
    long = T.LongType()
    fields = [T.StructField("n_bytes", long), T.StructField("n_removed", long), T.StructField("n_spans", long),
              T.StructField("kept_bytes", T.BinaryType())]
    way = Repeats(text_bytes, compare, WIDTH, PHRASE)
    return strip(docs, key, text, way, "u1", "true", _remove, fields, group_slices)


def byte_repeat_digests(docs: DataFrame) -> DataFrame:
    """Removed bytes and a digest of the remaining ones for each document."""
    return remove_repeated_bytes(docs.select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
