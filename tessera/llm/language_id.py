"""Label the languages of a text, word by word.

The script of a word narrows the candidates, letter triples score the word in each of
them, and a Viterbi path with a price for every switch turns the scores into spans, so
that a text in several languages is split where the language changes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrays import LOWER, add_columns, blocks, expand, lists, text_bytes, word_spans

# Labelled documents that are learned from, at most.
EXAMPLES = 10_000
BUCKETS = 1 << 16
# Log-likelihood that a change of language has to gain.
SWITCH = 12.0
# A language is a candidate for scripts that hold at least this share of its words.
LEAST_SHARE = 0.002
UNKNOWN = "und"

_BYTE = np.arange(256)
LETTERS = ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
# First UTF-8 byte of a character at which each range of scripts begins: Latin, Greek,
# Cyrillic, Armenian and Hebrew, Arabic, South Asian, Latin and symbols, kana, Han,
# Hangul, others.
SCRIPTS = np.searchsorted([0xCE, 0xD0, 0xD5, 0xD8, 0xE0, 0xE1, 0xE3, 0xE4, 0xEA, 0xEE], _BYTE, side="right")


def letter_triples(texts: pa.Array):
    """Words of all texts, their script, and the bucket of the letter triple around each byte."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, LETTERS)
    plain = np.where(LETTERS[data], LOWER[data], 32).astype(np.uint32)
    wide = np.concatenate([[32], plain, [32]]).astype(np.uint32)
    mixed = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1)
    return starts, ends, first, SCRIPTS[data[starts]] if len(starts) else starts, mixed >> np.uint32(16)


class Model:
    """Scores of letter triples and the scripts of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        chance = np.log(smooth / smooth.sum(axis=1, keepdims=True))
        self.scores = (chance - chance.mean(axis=0)).astype(np.float32)
        usual = scripts >= LEAST_SHARE * np.maximum(1, scripts.sum(axis=1, keepdims=True))
        usual[:, ~usual.any(axis=0)] = True
        self.barred = np.where(usual, 0.0, -1e6)

    def path(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best language of each word; all texts advance together, longest first."""
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        heads, counts = first[:-1][order], counts[order]
        best = scores.copy()
        came = np.zeros(len(scores), np.int16)  # best language of the word before
        stay = np.ones(scores.shape, bool)
        active = np.searchsorted(-counts, -np.arange(1, counts[0] + 1 if len(counts) else 1), side="right")
        for step in range(1, len(active)):
            at = heads[:active[step]] + step
            before = best[at - 1]
            top = before.argmax(axis=1)
            switched = before[np.arange(len(at)), top] - SWITCH
            stay[at], came[at] = before >= switched[:, None], top
            best[at] += np.maximum(before, switched[:, None])
        chosen = best.argmax(axis=1)
        for step in range(len(active) - 1, 0, -1):
            at = heads[:active[step]] + step
            own = chosen[at]
            chosen[at - 1] = np.where(stay[at, own], own, came[at])
        return chosen

    def labeller(self):
        letter = regex.compile(r"\p{L}")

        def label(texts: pa.Array) -> list[pa.Array]:
            starts, ends, first, script, triples = letter_triples(texts)
            scores = np.empty((len(starts), len(self.languages)))
            for i, table in enumerate(self.scores):
                total = np.append(0.0, np.cumsum(table[triples], dtype=np.float64))
                scores[:, i] = total[ends] - total[starts] + self.barred[i][script]
            chosen = self.path(scores, first)
            owner = np.repeat(np.arange(len(texts)), np.diff(first))
            share = np.bincount(owner * len(self.languages) + chosen, ends - starts,
                                len(texts) * len(self.languages)).reshape(len(texts), -1)
            total, main = share.sum(axis=1), share.argmax(axis=1)
            names = [self.languages[m] for m in main]
            for i, text in enumerate(texts.to_pylist()):
                if not total[i] or not letter.search(text):
                    names[i], total[i] = UNKNOWN, 0
            new = np.ones(len(chosen), bool)
            new[1:] = (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])
            head = np.flatnonzero(new)
            spans = pa.StructArray.from_arrays(
                [pa.array(self.languages, pa.string()).take(pa.array(chosen[head])), pa.array(head - first[owner[head]]),
                 pa.array(np.diff(np.append(head, len(chosen))))], names=["language", "first_word", "words"])
            return [pa.array(names, pa.string()), pa.array(np.where(total > 0, share.max(axis=1) / np.maximum(total, 1), 0.0)),
                    lists(spans, np.bincount(owner[head], minlength=len(texts)))]
        return label


def _counts(batches):
    for block in blocks(batches, "text"):
        starts, ends, first, script, triples = letter_triples(block["text"])
        owner = np.repeat(np.arange(len(block)), np.diff(first))
        names, number = np.unique(np.array(block["language"].to_pylist(), object).astype(str), return_inverse=True)
        inside = np.repeat(number[owner], ends - starts)
        text = expand(starts, ends - starts)
        for offset, cell in ((0, inside * BUCKETS + triples[text]), (BUCKETS, number[owner] * BUCKETS + script)):
            value, count = np.unique(cell, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.tolist(), pa.string()).take(pa.array(value // BUCKETS)), pa.array(value % BUCKETS + offset), pa.array(count)],
                names=["language", "bucket", "n"])


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", examples: int = EXAMPLES) -> Model:
    """Learn from at most ``examples`` texts; rows without key, text or language don't count."""
    known = docs.where(F.col(language).isNotNull() & F.col(key).isNotNull())
    chosen = known.select(F.col(key).alias("key")).distinct().orderBy(F.xxhash64("key"), "key").limit(examples)
    rows = (known.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
            .join(F.broadcast(chosen), "key").where("text is not null").select("text", "language"))
    # One row per language and letter triple at most.
    found = (rows.mapInArrow(_counts, "language string, bucket long, n long")
             .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(found["language"].to_pylist())) or [UNKNOWN]
    counts = np.zeros((len(names), BUCKETS + 256))
    number = {n: i for i, n in enumerate(names)}
    counts[[number[n] for n in found["language"].to_pylist()], found["bucket"].to_numpy().astype(np.int64)] = found["n"].to_numpy()
    return Model(names, counts[:, :BUCKETS], counts[:, BUCKETS:])


def label(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``language`` (of most letters), ``share`` (of letters in it) and ``spans``.

    A null text, or one without any letter, is ``und`` with share 0. Input columns with
    these names are replaced.
    """
    span = T.StructType([T.StructField("language", T.StringType()), T.StructField("first_word", T.LongType()),
                         T.StructField("words", T.LongType())])
    fields = [T.StructField("language", T.StringType()), T.StructField("share", T.DoubleType()),
              T.StructField("spans", T.ArrayType(span))]
    return add_columns(docs, text, fields, model.labeller, 8 << 20)


def predicted_languages(docs: DataFrame) -> DataFrame:
    """The language of each document, learned from the rows that aren't held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs.where(~held_out))
    return label(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("share").alias("score"))
