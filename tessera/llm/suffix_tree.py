"""Remove passages of 50 words that an earlier document already has, by suffix trees.

Suffixes (word sequences) are split into groups by a phrase that they share; phrases with
too many continuations are split by the full 50 words instead, so each group fits one
task. A group's tree is grown from the root: each step reads twice as many words, sends
suffixes that still agree to one child and drops children with a single suffix. What
reaches 50 words is a deep internal node, and its suffixes are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrays import NON_SPACE, PolynomialHashes, expand, mix, text_bytes, word_spans
from tessera.llm.repeats import GROUP_SLICES, Repeats, Slices, covered, strip

WIDTH = 50
PHRASE = 8


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts on end, and where each text starts."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, NON_SPACE)
    return mix(PolynomialHashes(data).ranges(starts, ends) + (ends - starts).astype(np.uint64)), first


def deep_nodes(slices: Slices, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix (window), the occurrences below its node of depth ``width`` and the lowest document."""
    hashes = PolynomialHashes(slices.values)
    suffix = expand(slices.starts, slices.windows)
    owner = np.repeat(np.arange(len(slices.starts)), slices.windows)
    times, lowest = slices.copies[owner], slices.lowest[owner]
    alive, node, depth = np.arange(len(suffix)), slices.group[owner], 0
    while depth < width and len(alive):
        deeper = min(width, max(1, 2 * depth))
        at = suffix[alive]
        label = mix(hashes.ranges(at + depth, at + deeper)) + mix(node.astype(np.uint64))
        _, node, size = np.unique(label, return_inverse=True, return_counts=True)
        inner = size[node] > 1
        alive, node, depth = alive[inner], node[inner], deeper
    if len(alive):
        _, node = np.unique(node, return_inverse=True)
        total = np.bincount(node, times[alive]).astype(np.int64)
        least = np.full(len(total), np.iinfo(np.int64).max)
        np.minimum.at(least, node, lowest[alive])
        times[alive], lowest[alive] = total[node], least[node]
    return times, lowest


def _remove(texts: pa.Array, owner: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, NON_SPACE)
    gone = covered(len(starts), first[owner] + low, first[owner] + high)
    count = np.append(0, np.cumsum(gone))
    starts, sizes = starts[~gone], (ends - starts)[~gone]
    place = np.append(0, np.cumsum(sizes + 1))  # each kept word and a space
    joined = np.full(place[-1], 0x20, np.uint8)
    joined[expand(place[:-1], sizes)] = data[expand(starts, sizes)]
    kept = first - count[first]
    texts = [joined[place[a]:max(place[a], place[b] - 1)].tobytes() for a, b in zip(kept, kept[1:])]
    return [pa.array(np.diff(first)), pa.array(count[first[1:]] - count[first[:-1]]),
            pa.array(texts, pa.binary()).cast(pa.string())]


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             group_slices: int = GROUP_SLICES) -> DataFrame:
    """Take out each word in a run of 50 words that also starts in a document with a smaller key.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words, joined by one
    space) to the rows of ``docs``; input columns with these names are replaced. Words are
    what stands between ASCII white space, unchanged; a null text has none. Runs are judged
    on the input. A null key counts as larger than any other.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
              T.StructField("kept_text", T.StringType())]
    way = Repeats(words, deep_nodes, WIDTH, PHRASE)
    return strip(docs, key, text, way, "u8", "lowest < id", _remove, fields, group_slices)


def passage_digests(docs: DataFrame) -> DataFrame:
    """Removed words and a digest of the kept ones for each document."""
    return remove_repeated_passages(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
