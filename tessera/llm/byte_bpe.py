"""Byte-level BPE encoding and decoding by replaying merges over a block's vocabulary.

A block of documents is split into pieces, and each distinct piece is encoded once. All
distinct pieces are merged together: an inverted index leads from a pair's rank to the
places where the pair stands, ranks are taken in order, each merge is applied to all its
places at once, and only the pairs beside a merged place are looked up again.
"""

from __future__ import annotations

import base64
import heapq
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrays import add_columns, expand, lists, text_bytes

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int64).max
# Distinct pieces that a task remembers before it starts afresh, to bound its memory.
MEMORY_PIECES = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks (which are the ids) from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes many pieces at once with one vocabulary of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], NONE)
        self.ranks = np.append(np.fromiter(pairs.values(), np.int64, len(pairs))[order], NONE)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or NONE where the pair doesn't merge or a side is missing (-1)."""
        key = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces on end, and the number of ids of each piece."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes + 1) - sizes - 1
        # One gap after each piece, and one place at the end that stands for "no neighbour".
        ids = np.full(int((sizes + 1).sum()) + 1, -1, np.int64)
        ids[expand(starts, sizes)] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        after[-1] = before[0] = len(ids) - 1
        best = self.rank_of(ids, ids[after])
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def note(at: np.ndarray) -> None:
            at = at[best[at] != NONE]
            if not len(at):
                return
            at = at[np.argsort(best[at], kind="stable")]
            ranks = best[at]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if rank in places:
                    places[rank].append(at[a:b])
                else:
                    places[rank] = [at[a:b]]
                    heapq.heappush(waiting, rank)

        note(np.arange(len(ids) - 1))
        while waiting:
            rank = heapq.heappop(waiting)
            found = places.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[best[at] == rank]
            if len(at) > 1:
                chained = np.append(False, after[at[:-1]] == at[1:])
                if chained.any():  # as in "aaa": take every other place of a chain
                    index = np.arange(len(at))
                    head = np.maximum.accumulate(np.where(chained, 0, index))
                    at = at[(index - head) % 2 == 0]
            gone = after[at]
            ids[at], ids[gone], best[gone] = rank, -1, NONE
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]  # in order like ``at``; a merged place may be the next one's left neighbour
            touched = np.concatenate([at, left[np.append(True, left[1:] != at[:-1])] if len(at) else left])
            best[touched] = self.rank_of(ids[touched], ids[after[touched]])
            note(touched)
        left = ids >= 0
        counts = np.concatenate([[0], np.cumsum(left)])
        return ids[left], counts[starts + sizes] - counts[starts]


class Codes(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = code = len(self)
        return code


def _encoder(path: str):
    """The function that a task applies to its blocks of texts."""
    replay, split = MergeReplay(read_ranks(path)), regex.compile(PATTERN).findall
    codes = Codes()
    code = codes.__getitem__
    tokens, starts, sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(texts: pa.Array) -> list[pa.Array]:
        nonlocal tokens, starts, sizes
        if len(codes) > MEMORY_PIECES:
            codes.clear()
            tokens, starts, sizes = tokens[:0], starts[:0], sizes[:0]
        known, used, per_text = len(codes), [], []
        for text in texts.to_pylist():
            pieces = split(text or "")
            used.append(np.fromiter(map(code, pieces), np.int64, len(pieces)))
        if len(codes) > known:
            new = list(codes)[known:]
            ids, counts = replay.encode([p.encode() for p in new])
            starts = np.append(starts, len(tokens) + np.cumsum(counts) - counts)
            sizes, tokens = np.append(sizes, counts), np.append(tokens, ids.astype(np.int32))
        per_text = np.array([int(sizes[u].sum()) for u in used], np.int64)
        flat = np.concatenate(used) if used else np.zeros(0, np.int64)
        return [lists(pa.array(tokens[expand(starts[flat], sizes[flat])]), per_text)]

    return encode


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the ids of each whole text, without special tokens.

    A null or empty text has no ids. Rows are independent of each other, so repeated
    rows, null keys and further columns pass through. The file at ``ranks_path`` must be
    readable on every executor.
    """
    field = T.StructField("token_ids", T.ArrayType(T.IntegerType(), False))
    return add_columns(docs, text, [field], partial(_encoder, ranks_path), 16 << 20)


def decode(tokens: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that each row's ids stand for; null ids give no bytes."""
    kept = tokens.drop("decoded")
    names = [*kept.columns, "decoded"]

    def run(batches):
        vocabulary = {rank: token for token, rank in read_ranks(ranks_path).items()}
        table = pa.array([vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)])
        data, offsets = text_bytes(table)
        sizes = np.diff(offsets)
        for whole in batches:
            step = max(1, len(whole) // max(1, whole.nbytes >> 23))
            for batch in (whole.slice(a, step) for a in range(0, len(whole), step)):
                column = batch.column(ids)
                flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                counts = np.array(column.value_lengths().fill_null(0))
                ends = np.concatenate([[0], np.cumsum(sizes[flat])])[np.concatenate([[0], np.cumsum(counts)])]
                joined = data[expand(offsets[flat], sizes[flat])]
                out = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(batch), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(joined)])
                yield pa.RecordBatch.from_arrays([*batch.columns, out.cast(pa.binary())], names=names)

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())]))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of each document."""
    coded = decode(encode(docs.select("doc_id", "text"), ranks_path).drop("text"), ranks_path)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
