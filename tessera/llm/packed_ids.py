"""Token ids in files of fixed-width packed integers.

A file is a Parquet table, so it is written and found like any Spark output. Each row
holds a run of documents in key order: their keys, the end of each document in the run,
and all ids packed with as many bits as the vocabulary needs. Every 64 ids fill ``bits``
words of 64 bits, so any range of ids can be unpacked without reading what comes before.
"""

from __future__ import annotations

import hashlib
import os
import sys
import zlib
from functools import partial
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.arrays import (ALPHANUMERIC, LOWER, NON_SPACE, PolynomialHashes, blocks, expand, lists, mix,
                                text_bytes, word_spans)

GROUP = 64
# Distinct words that a worker remembers before it starts afresh, to bound its memory.
MEMORY_WORDS = 1_500_000
# Ends the last token of each word in the vocabulary.
END_OF_WORD = "</w>"
# Longer words get a cryptographic hash: repetitive ones can share a polynomial hash.
LONG_WORD = 256
FILE = "task int, run int, bits int, keys array<long>, ends array<long>, ids binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids below 2**bits; the last group of 64 is filled up with zeros."""
    lanes = np.append(ids, np.zeros(-len(ids) % GROUP, ids.dtype)).astype(np.uint64).reshape(-1, GROUP).T
    words = np.zeros((bits, lanes.shape[1]), np.uint64)
    for i in range(GROUP):
        word, shift = divmod(i * bits, 64)
        words[word] |= lanes[i] << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= lanes[i] >> np.uint64(64 - shift)
    return words.T.astype("<u8").tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids start .. end - 1, reading only the groups that hold them."""
    first, last = start // GROUP, -(-end // GROUP)
    words = np.frombuffer(packed, "<u8", (last - first) * bits, first * bits * 8).reshape(-1, bits).T
    out = np.empty((last - first, GROUP), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for i in range(GROUP):
        word, shift = divmod(i * bits, 64)
        lane = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            lane = lane | words[word + 1] << np.uint64(64 - shift)
        out[:, i] = lane & mask
    return out.reshape(-1)[start - first * GROUP:end - first * GROUP]


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Words are found and told apart on the bytes of a whole block of texts. This fits tokenizers
    that drop white space, ignore case, and never join characters across white space or letters
    with other characters. Unicode normalization (NFC) doesn't join characters across white
    space either, so the ids equal those of the whole text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.closing = np.zeros(1 << self.bits, bool)
        self.closing[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(END_OF_WORD)]] = True
        self.forget()

    def forget(self) -> None:
        self.codes: dict[int, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode new words, whose codes follow those known."""
        plain = self.closing.any() & np.fromiter((w.isalpha() and max(w) < "\u0100" for w in words), bool, len(words))
        starts, sizes, ids, used = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [self.ids], len(self.ids)
        for which, encode in ((np.flatnonzero(plain), self._letters), (np.flatnonzero(~plain), self._words)):
            for a in range(0, len(which), 5_000):
                part = which[a:a + 5_000]
                found, lengths = encode([words[k] for k in part])
                starts[part], sizes[part] = used + np.cumsum(lengths) - lengths, lengths
                ids.append(found)
                used += len(found)
        self.starts, self.sizes = np.append(self.starts, starts), np.append(self.sizes, sizes)
        self.ids = np.concatenate(ids)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(coded.ids, np.uint32), np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words))

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of Latin letters are never divided, so a word ends with each id that marks an end. This is faster."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.diff(np.flatnonzero(self.closing[ids]), prepend=-1)

    def encode(self, texts: pa.Array | list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, each closed by ``end``, and where each text ends."""
        if len(self.codes) > MEMORY_WORDS:
            self.forget()
        data, offsets = text_bytes(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        starts, ends, hashes, lowered, first = distinct_words(data, offsets)
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        new = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])[:len(order)]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(new) - 1
        codes, known, unknown = self.codes, [], []
        for h, k in zip(sorted_hashes[new].tolist(), order[new].tolist()):
            code = codes.get(h)
            if code is None:
                code = codes[h] = len(codes)
                unknown.append(k)
            known.append(code)
        source = {True: LOWER[data].tobytes() if unknown else b"", False: data.tobytes() if unknown else b""}
        self.learn([source[low][a:b].decode(errors="replace") for a, b, low in
                    zip(starts[unknown].tolist(), ends[unknown].tolist(), lowered[unknown].tolist())])
        flat = np.array(known, np.int64)[group]
        total = np.append(0, np.cumsum(self.sizes[flat]))
        closes = total[first[1:]] + np.arange(1, len(first))
        out = np.full(closes[-1] if len(closes) else 0, end, np.uint32)
        body = np.ones(len(out), bool)
        body[closes - 1] = False
        out[body] = self.ids[expand(self.starts[flat], self.sizes[flat])]
        return out, closes


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and hash of each word, whether it is hashed in lower case, and each text's first word.

    Words stand between ASCII white space. Those of ASCII only are hashed in lower case; in
    others, case can decide how letters and marks are composed. A full stop or comma that closes a
    word is a word of its own, which leaves fewer distinct ones, but only after an ASCII letter or
    digit: normalizing can turn other letters into a letter and a mark that joins the stop.
    """
    starts, ends, first = word_spans(data, offsets, NON_SPACE)
    if len(starts):
        last = data[ends - 1]
        before = data[np.maximum(ends - 2, 0)]
        closed = np.flatnonzero((ends - starts > 1) & ((last == ord(".")) | (last == ord(","))) & ALPHANUMERIC[before] & (before < 128))
        first = first + np.searchsorted(closed, first)
        stops = ends[closed] - 1
        ends[closed] -= 1
        starts, ends = np.insert(starts, closed + 1, stops), np.insert(ends, closed + 1, stops + 1)
    high = np.append(0, np.cumsum(data > 127))
    lowered = high[ends] == high[starts]
    hashes = np.where(lowered, PolynomialHashes(LOWER[data]).ranges(starts, ends), PolynomialHashes(data).ranges(starts, ends))
    hashes = mix(hashes + (ends - starts).astype(np.uint64))
    for k in np.flatnonzero(ends - starts > LONG_WORD):
        word = data[starts[k]:ends[k]]
        word = LOWER[word] if lowered[k] else word
        hashes[k] = int.from_bytes(hashlib.blake2b(word.tobytes(), digest_size=8).digest())
    return starts, ends, hashes, lowered, first


def _encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, with the words of earlier tasks.

    Code is shipped anew with each task; a module of its own outlasts them.
    """
    kept = sys.modules.setdefault("tessera_worker_state", ModuleType("tessera_worker_state"))
    if getattr(kept, "path", None) != path:
        kept.path, kept.encoder = path, WordEncoder(path)
    return kept.encoder


def _runs(path: str, end: int, batches):
    encoder, task, run = _encoder(path), TaskContext.get().partitionId(), 0
    for block in blocks(batches, "text"):
        ids, ends = encoder.encode(block["text"], end)
        one = np.array([len(block)])
        yield pa.RecordBatch.from_arrays(
            [pa.array([task], pa.int32()), pa.array([run], pa.int32()), pa.array([encoder.bits], pa.int32()),
             lists(block["key"], one), lists(pa.array(ends), one), pa.array([pack(ids, encoder.bits)], pa.binary())],
            names=["task", "run", "bits", "keys", "ends", "ids"])
        run += 1


def write_ids(docs: DataFrame, tokenizer_path: str, path: str, end: int = 1, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, close it with the id ``end``, and write all ids in key order.

    A null or empty text has the end id only. Null keys come first; rows that share a key
    are all written, in any order.
    """
    (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(partial(_runs, tokenizer_path, end), FILE)
     .write.option("compression", "zstd").parquet(path))


def _documents(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.array(row["ends"], np.int64)
            ids = unpack(row["ids"], row["bits"], 0, int(ends[-1]))
            starts = np.append(0, ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["task"]] * len(ends), pa.int32()), pa.array([row["run"]] * len(ends), pa.int32()),
                 pa.array(row["keys"], pa.int64()), pa.array(starts), pa.array(ends - starts),
                 pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)], pa.int64())],
                names=["task", "run", "key", "start", "n_tokens", "ids_crc32"])


def read_index(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Read every document back: ids before it in the whole table, its ids, and their checksum."""
    files = spark.read.schema(FILE).parquet(path)
    totals = files.select("task", "run", F.element_at("ends", -1).alias("size"))
    # One small row per run of documents, so one task can number them.
    before = totals.select("task", "run", F.coalesce(F.sum("size").over(
        Window.orderBy("task", "run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    found = files.mapInArrow(_documents, "task int, run int, key long, start long, n_tokens long, ids_crc32 long")
    return found.join(before, ["task", "run"]).select(
        F.col("key").alias(key), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
