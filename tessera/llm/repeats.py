"""Find passages of a fixed width that occur more than once in a corpus.

The texts are sequences of symbols (bytes or words). Every window of ``width`` symbols is
assigned to its anchor: the place in it whose short phrase has the smallest hash. Equal
windows have equal anchors, so neighbouring windows with one anchor travel as one slice,
about ``width / 2`` windows long, and slices only have to be compared with slices of the
same anchor phrase. A phrase that occurs once rules out all its windows; one whose slices
are all equal repeats them all; only the rest is compared in detail.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrays import PolynomialHashes, blocks, expand, mix
from tessera.llm.graph import stored

LAST = (1 << 63) - 1
# Differing slices of one anchor phrase that are compared in one task; the windows of
# phrases with more are grouped by Spark one by one.
GROUP_SLICES = 20_000


@dataclass
class Repeats:
    """How to read texts and compare slices.

    ``symbols`` turns a text column into numbers on end and the start of each text;
    ``solve`` gets, for slices ordered by anchor phrase, a ``Slices`` and returns for each
    window (slice after slice) how often it occurs and the lowest document it occurs in.
    """

    symbols: Callable
    solve: Callable
    width: int
    phrase: int


@dataclass
class Slices:
    """Slices on end: symbols, their starts, windows per slice, anchor's distance from the start."""

    values: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    group: np.ndarray
    copies: np.ndarray
    lowest: np.ndarray


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype))
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def cut(values: np.ndarray, offsets: np.ndarray, width: int, phrase: int):
    """Slices of all texts: text, first window, windows, anchor's lead, phrase hash, slice hash."""
    lengths = np.diff(offsets)
    if len(values) < width or lengths.max() < width:
        return [np.zeros(0, np.int64)] * 6
    hashes = PolynomialHashes(values)
    grams = mix(hashes.windows(phrase) if len(values) >= phrase else np.zeros(0, np.uint64))
    grams = np.append(grams, mix(hashes.ranges(np.array([len(values) - phrase]), np.array([len(values)]))))
    place = np.arange(len(grams), dtype=np.uint64)
    least = sliding_minimum((grams >> np.uint64(32) << np.uint64(32)) | place, width - phrase + 1)
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fits = lengths >= width
    first = expand(offsets[:-1][fits], lengths[fits] - width + 1)  # windows that lie in one text
    anchor = anchor[first]
    new = np.ones(len(first), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1] + 1)
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(first)))
    start, lead = first[at], anchor[at] - first[at]
    text = np.searchsorted(offsets, start, side="right") - 1
    whole = mix(hashes.ranges(start, start + count + width - 1) + mix((count << 32 | lead).astype(np.uint64)))
    return [text, start - offsets[text], count, lead, grams[anchor[at]].view(np.int64), whole.view(np.int64)]


def _cutter(way: Repeats):
    names = ["id", "print", "start", "windows", "lead", "phrase", "slice"]

    def run(batches):
        for block in blocks(batches, "text"):
            text, start, count, lead, phrase, whole = cut(*way.symbols(block["text"]), way.width, way.phrase)
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays([
                block["id"].take(rows), block["print"].take(rows), pa.array(start.astype(np.int32)),
                pa.array(count.astype(np.int32)), pa.array(lead.astype(np.int32)), pa.array(phrase), pa.array(whole)], names=names)
    return run


def _reader(way: Repeats):
    """Attach the symbols of the slices that are listed beside each text."""
    def run(batches):
        for block in blocks(batches, "text"):
            values, offsets = way.symbols(block["text"])
            listed = block["slices"]
            inner = listed.flatten()
            text = np.repeat(np.arange(len(block)), np.array(listed.value_lengths()))
            start = offsets[text] + inner.field("start").to_numpy()
            end = start + inner.field("windows").to_numpy() + way.width - 1
            cells = pa.array([values[a:b].tobytes() for a, b in zip(start, end)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [inner.field(n) for n in ("phrase", "slice", "windows", "lead", "copies", "lowest")] + [cells],
                names=["phrase", "slice", "windows", "lead", "copies", "lowest", "values"])
    return run


def _solver(way: Repeats, kind: str):
    """Compare slices phrase by phrase; rows arrive ordered by phrase."""
    def solved(table: pa.Table) -> pa.RecordBatch:
        cells = table["values"].to_pylist()
        values = np.frombuffer(b"".join(cells), kind)
        sizes = np.fromiter(map(len, cells), np.int64, len(cells)) // values.itemsize
        column = {n: table[n].to_numpy().astype(np.int64) for n in ("phrase", "windows", "lead", "copies", "lowest")}
        windows = column["windows"]
        group = np.append(0, np.cumsum(column["phrase"][1:] != column["phrase"][:-1]))
        times, lowest = way.solve(Slices(values, np.cumsum(sizes) - sizes, windows, column["lead"], group,
                                         column["copies"], column["lowest"]))
        row = np.repeat(np.arange(len(cells)), windows)
        place = expand(np.zeros(len(cells), np.int64), windows)
        keep = np.flatnonzero(times > 1)
        new = np.ones(len(keep), bool)
        new[1:] = (np.diff(keep) > 1) | (row[keep[1:]] != row[keep[:-1]]) | (lowest[keep[1:]] != lowest[keep[:-1]])
        head = keep[new]
        length = np.diff(np.append(np.flatnonzero(new), len(keep)))
        rows = pa.array(row[head])
        return pa.RecordBatch.from_arrays(
            [table["phrase"].combine_chunks().take(rows), table["slice"].combine_chunks().take(rows),
             pa.array(place[head].astype(np.int32)), pa.array((place[head] + length).astype(np.int32)),
             pa.array(lowest[head])], names=["phrase", "slice", "low", "high", "lowest"])

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) < 8 << 20:
                continue
            table = pa.Table.from_batches(held)
            phrase = table["phrase"].to_numpy()
            whole = int(np.flatnonzero(phrase == phrase[-1])[0])  # the last phrase may go on
            if whole:
                yield solved(table.slice(0, whole))
            held = table.slice(whole).combine_chunks().to_batches()
        if sum(map(len, held)):
            yield solved(pa.Table.from_batches(held))
    return run


def repeated_windows(texts: DataFrame, text: Column, way: Repeats, kind: str,
                     group_slices: int = GROUP_SLICES) -> tuple[DataFrame, DataFrame]:
    """Windows that occur at least twice.

    ``texts`` has ``id`` (long), ``print`` (a hash of the text, to tell rows with one id
    apart) and any further columns, from which ``text`` is read. Returns the texts, stored once more with a
    mark ``touched`` on those that may hold repeats, and rows (id, print, low, high,
    lowest): windows low .. high - 1 of a text also occur elsewhere, first in ``lowest``.
    """
    cuts = stored(texts.select("id", "print", text.alias("text")).mapInArrow(
        _cutter(way), "id long, print long, start int, windows int, lead int, phrase long, slice long"), "slices")
    often = cuts.groupBy("phrase").agg(F.count("*").alias("n")).where("n > 1").select("phrase")
    shared = stored(cuts.join(often, "phrase"), "shared")
    touched = shared.select("id", "print").distinct().withColumn("touched", F.lit(True))
    marked = stored(texts.join(touched, ["id", "print"], "left").withColumn(
        "touched", F.coalesce("touched", F.lit(False))), "texts")

    kinds = shared.groupBy("phrase", "slice").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "print", "start", "windows", "lead")).alias("one"))
    spread = kinds.groupBy("phrase").agg(F.count("*").alias("kinds"))
    kinds = stored(kinds.join(spread, "phrase").select("phrase", "slice", "copies", "kinds", "one.*")
                   .withColumn("lowest", F.col("id")), "kinds")
    equal = kinds.where("kinds = 1").select(
        "phrase", "slice", F.lit(0).alias("low"), F.col("windows").alias("high"), "lowest")

    fields = ["phrase", "slice", "start", "windows", "lead", "copies", "lowest"]
    listed = kinds.where("kinds > 1").groupBy("id", "print").agg(F.collect_list(F.struct(*fields)).alias("slices"))
    differing = (marked.where("touched").select("id", "print", text.alias("text")).dropDuplicates(["id", "print"])
                 .join(listed, ["id", "print"]).select("text", "slices")
                 .mapInArrow(_reader(way), "phrase long, slice long, windows int, lead int, copies long, lowest long, values binary"))
    differing = stored(differing.join(spread, "phrase"), "differing")
    answer = "phrase long, slice long, low int, high int, lowest long"
    compared = (differing.where(F.col("kinds") <= group_slices).drop("kinds")
                .repartition("phrase").sortWithinPartitions("phrase").mapInArrow(_solver(way, kind), answer))
    size = np.dtype(kind).itemsize
    single = differing.where(F.col("kinds") > group_slices).select(
        "phrase", "slice", "copies", "lowest", "values",
        F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("low"))
    single = single.withColumn("window", F.sha2(
        F.expr(f"substring(values, low * {size} + 1, {way.width * size})"), 256)).drop("values")
    known = single.groupBy("window").agg(F.sum("copies").alias("times"), F.min("lowest").alias("lowest"))
    alone = single.drop("lowest").join(known.where("times > 1"), "window").select(
        "phrase", "slice", "low", (F.col("low") + 1).alias("high"), "lowest")
    answers = equal.union(compared).union(alone)
    found = shared.select("phrase", "slice", "id", "print", "start").join(answers, ["phrase", "slice"]).select(
        "id", "print", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"), "lowest")
    return marked, found


def strip(docs: DataFrame, key: str, text: str, way: Repeats, kind: str, covers: str,
          remove: Callable, fields: list[T.StructField], group_slices: int = GROUP_SLICES) -> DataFrame:
    """Apply ``remove`` to every text with the windows to take out of it.

    ``covers`` is the condition under which a repeated window goes; ``remove`` gets a text
    column and, for each text, the (start, end) symbol ranges to remove as arrays
    (text number, start, end), and returns one array for each of ``fields``.
    """
    others = [f for f in docs.schema.fields if f.name.lower() not in {x.name.lower() for x in fields}]
    marked, found = repeated_windows(
        docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(text).alias("print"),
                    F.struct(*[f.name for f in others]).alias("row")),
        F.col("row")[text], way, kind, group_slices)
    spans = found.where(covers).groupBy("id", "print").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    empty = F.array().cast("array<struct<low:int,high:int>>")
    rows = (marked.where("touched").join(spans, ["id", "print"], "left").select("row", "spans")
            .union(marked.where("not touched").select("row", F.lit(None).cast(spans.schema["spans"].dataType)))
            .select("row", F.col("row")[text].alias("text"), F.coalesce("spans", empty).alias("spans")))

    def run(batches):
        for block in blocks(batches, "text"):
            inner = block["spans"].flatten()
            owner = np.repeat(np.arange(len(block)), np.array(block["spans"].value_lengths()))
            low, high = (inner.field(n).to_numpy().astype(np.int64) for n in ("low", "high"))
            new = remove(block["text"], owner, low, high + way.width - 1)
            yield pa.RecordBatch.from_arrays([block["row"], *new], names=["row", *[f"new{i}" for i in range(len(new))]])

    out = rows.mapInArrow(run, T.StructType(
        [T.StructField("row", T.StructType(others)), *[T.StructField(f"new{i}", f.dataType) for i, f in enumerate(fields)]]))
    return out.select(*[F.col("row")[f.name].alias(f.name) for f in others],
                      *[F.col(f"new{i}").alias(f.name) for i, f in enumerate(fields)])


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark the symbols that lie in any of the ranges."""
    edges = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(edges[:length]) > 0
