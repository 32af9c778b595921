"""Toxicity scores from the nearest labelled examples.

Documents and examples are TF-IDF vectors over the terms (words and beginnings of words)
that tell toxic examples from others. The examples with the highest cosine are found
exactly in an inverted index that knows the largest weight of each term in each block of
examples, so blocks that can't hold a nearer example are skipped. Votes are weighted by
nearness and calibrated on the examples themselves.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrays import ALPHANUMERIC, LOWER, PolynomialHashes, add_columns, blocks, lists, mix, text_bytes, word_spans

# Labelled documents that examples are taken from, and terms kept, at most.
EXAMPLES = 8_000
TERMS = 4_096
# Beginnings of words, in bytes, that count as terms beside the word itself.
BEGINNINGS = (4, 5, 6, 7, 8)
# Least association (likelihood ratio) of a term with the label.
ASSOCIATION = 16.0
NEIGHBOURS = 15
BLOCK = 64


def terms(texts: pa.Array):
    """Text number and hash of every term, one array for each kind of term."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
    hashes, owner = PolynomialHashes(data), np.repeat(np.arange(len(texts)), np.diff(first))
    yield owner, mix(hashes.ranges(starts, ends))
    for size in BEGINNINGS:
        long = ends - starts > size
        yield owner[long], mix(hashes.ranges(starts[long], starts[long] + size), size)


class TermTable:
    """Finds known terms among many hashes."""

    def __init__(self, known: np.ndarray):
        self.known = np.sort(known)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.known & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term number and count of each known term in each text, in order."""
        found = []
        for owner, hashes in terms(texts) if len(self.known) else ():
            maybe = self.seen[(hashes & np.uint64(0xFFFFF)).astype(np.int64)]
            owner, hashes = owner[maybe], hashes[maybe]
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            hit = self.known[at] == hashes
            found.append(owner[hit] * len(self.known) + at[hit])
        pair, count = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
        return (*divmod(pair, max(1, len(self.known))), count)


class Neighbours:
    """Block-max inverted index over example vectors."""

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, n_examples: int, n_terms: int):
        self.blocks = -(-max(1, n_examples) // BLOCK)
        cell = term * self.blocks + example // BLOCK
        order = np.lexsort((example, cell))
        self.example, self.weight = example[order], weight[order]
        self.begin = np.searchsorted(cell[order], np.arange(n_terms * self.blocks + 1))
        self.most = np.zeros(n_terms * self.blocks)
        np.maximum.at(self.most, cell, weight)
        self.most = self.most.reshape(n_terms, self.blocks)

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the highest cosine above zero, and their cosines."""
        bound = weight @ self.most[term]
        best, score = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(score) == k and bound[block] <= score[-1]:
                break
            sums = np.zeros(BLOCK)
            for t, w in zip(term, weight):
                a, b = self.begin[t * self.blocks + block:t * self.blocks + block + 2]
                sums[self.example[a:b] % BLOCK] += w * self.weight[a:b]
            hit = np.flatnonzero(sums)
            best, score = np.append(best, block * BLOCK + hit), np.append(score, sums[hit])
            top = np.lexsort((best, -score))[:k]
            best, score = best[top], score[top]
        return best, score


class Model:
    """Scores vectors by their nearest examples."""

    def __init__(self, known: np.ndarray, idf: np.ndarray, vectors, keys: np.ndarray, labels: np.ndarray):
        self.table, self.idf, self.keys, self.labels = TermTable(known), idf, keys, labels
        example, term, count = vectors
        weight = self.weigh(example, term, count, len(keys))
        self.index = Neighbours(example, term, weight, len(keys), max(1, len(known)))
        has = np.bincount(example, minlength=len(keys)) > 0
        self.rate = (labels.sum() + 0.5) / (len(labels) + 1)
        self.rest = (labels[~has].sum() + self.rate) / ((~has).sum() + 1)
        cuts = np.searchsorted(example, np.arange(len(keys) + 1))
        votes = np.array([self.vote(term[a:b], weight[a:b], skip=i)[0]
                          for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a])
        self.steps = np.linspace(0, 1, 11)
        place = np.minimum((votes * 10).astype(int), 9) if len(votes) else np.zeros(0, int)
        toxic, total = np.bincount(place, labels[has], 10), np.bincount(place, minlength=10)
        middle = (self.steps[1:] + self.steps[:-1]) / 2
        self.calibrated = np.maximum.accumulate((toxic + 2 * middle) / (total + 2))
        self.middle = middle

    def weigh(self, owner: np.ndarray, term: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
        weight = (1 + np.log(count)) * self.idf[term] if len(term) else np.zeros(0)
        return weight / np.sqrt(np.bincount(owner, weight ** 2, n))[owner] if len(term) else weight

    def vote(self, term: np.ndarray, weight: np.ndarray, skip: int = -1) -> tuple[float, np.ndarray]:
        found, near = self.index.nearest(term, weight, NEIGHBOURS + (skip >= 0))
        found, near = found[found != skip][:NEIGHBOURS], near[found != skip][:NEIGHBOURS]
        return (near @ self.labels[found] + self.rate / 2) / (near.sum() + 0.5), found

    def scorer(self):
        known: dict[bytes, tuple[float, np.ndarray]] = {}

        def score(texts: pa.Array) -> list[pa.Array]:
            owner, term, count = self.table.counts(texts)
            weight = self.weigh(owner, term, count, len(texts))
            out, near = np.full(len(texts), self.rest), [np.zeros(0, np.int64)] * len(texts)
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
            if len(known) > 100_000:
                known.clear()
            for i in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[i], cuts[i + 1])
                name = term[own].tobytes() + count[own].tobytes()
                if name not in known:
                    vote, found = self.vote(term[own], weight[own])
                    known[name] = float(np.interp(vote, self.middle, self.calibrated)), self.keys[found[:3]]
                out[i], near[i] = known[name]
            return [pa.array(out), lists(pa.array(np.concatenate([*near, np.zeros(0, np.int64)])), np.array([len(x) for x in near], np.int64))]
        return score


def _example_terms(batches):
    for block in blocks(batches, "text"):
        label = block["label"].to_numpy()
        pairs = np.concatenate([np.stack([h, o.astype(np.uint64)]) for o, h in terms(block["text"])], axis=1)
        order = np.lexsort(pairs)
        pairs = pairs[:, order]
        new = np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))[:pairs.shape[1]]
        hashes, owner = pairs[0][new], pairs[1][new].astype(np.int64)
        value, at, total = np.unique(hashes, return_inverse=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(value.view(np.int64)), pa.array(total), pa.array(np.bincount(at, label[owner], len(value)).astype(np.int64))],
            names=["term", "n", "toxic"])


def _frequencies(known: np.ndarray, batches):
    table, total = TermTable(known), np.zeros(len(known), np.int64)
    for block in blocks(batches, "text"):
        total += np.bincount(table.counts(block["text"])[1], minlength=len(known))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], names=["term", "n"])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        examples: int = EXAMPLES) -> Model:
    """Learn from at most ``examples`` labelled documents, and from term counts over all ``docs``.

    Rows without key or label are no examples; texts that occur twice count once. Without
    any example, every score is 0.5.
    """
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
              .where("key is not null and label is not null").groupBy("key").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(examples))
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "key").where("text is not null")  # at most ``examples`` rows
            .dropDuplicates(["text"]).persist())
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    n, t, rate = F.col("n"), F.col("toxic"), (toxic + 0.5) / (total + 1)

    def part(count, share):
        return F.when(count > 0, count * F.log(count / (n * share))).otherwise(0.0)

    found = (rows.select("text", "label").mapInArrow(_example_terms, "term long, n long, toxic long")
             .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
             .withColumn("link", 2 * (part(t, rate) + part(n - t, 1 - rate))).where(F.col("link") >= ASSOCIATION)
             .orderBy(F.desc("link"), "term").limit(TERMS).select("term").collect())
    known = np.sort(np.array([r.term for r in found], np.int64).view(np.uint64))
    table = TermTable(known)

    counts = docs.select(F.col(text).alias("text")).mapInArrow(partial(_frequencies, known), "term long, n long")
    often = np.zeros(len(known))
    for row in counts.groupBy("term").agg(F.sum("n").alias("n")).collect():
        often[row.term] = row.n
    idf = np.log1p(docs.count() / (often + 1))

    def vectors(batches):
        for block in blocks(batches, "text"):
            owner, term, count = table.counts(block["text"])
            sizes = np.bincount(owner, minlength=len(block))
            yield pa.RecordBatch.from_arrays(
                [block["key"], block["label"], lists(pa.array(term), sizes), lists(pa.array(count), sizes)],
                names=["key", "label", "terms", "counts"])

    kept = rows.select(F.col("key").cast("long").alias("key"), "label", "text").mapInArrow(
        vectors, "key long, label int, terms array<long>, counts array<long>").collect()
    rows.unpersist()
    kept.sort(key=lambda r: (r.terms, r.key))  # alike examples share blocks
    owner = np.repeat(np.arange(len(kept)), [len(r.terms) for r in kept]).astype(np.int64)
    flat = [np.array([x for r in kept for x in r[i]], np.int64) for i in (2, 3)]
    return Model(known, idf, (owner, *flat), np.array([r.key for r in kept], np.int64), np.array([r.label for r in kept], float))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``nearest`` (keys of up to three nearest examples).

    Only the text counts. A text without any telling term, also a null or empty one, gets
    the rate among such examples. Input columns with these names are replaced.
    """
    fields = [T.StructField("toxicity", T.DoubleType()), T.StructField("nearest", T.ArrayType(T.LongType()))]
    return add_columns(docs, text, fields, model.scorer)


def held_out(key: str = "doc_id"):
    """Whether a row belongs to the fifth of all rows that nothing is learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and decision for each document, learned from the rows that aren't held out."""
    model = fit(docs, labels.where(~held_out()))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "nearest")
