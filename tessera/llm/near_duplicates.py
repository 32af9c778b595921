"""Near-duplicate documents by SetSketch registers over word shingles.

A document's set holds its distinct five-word shingles. Register i of its sketch is the
smallest of one exponential variate per shingle, truncated to an exponential scale with
base 1.001; the sketch of a union is the register-wise maximum. Groups of registers
(bands) lead to candidates, a joint likelihood of the register comparisons rules out
pairs that are clearly too different, and the rest is decided on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrays import (LOWER, NON_SPACE, PolynomialHashes, add_columns, lists, mix,
                                text_bytes, whole_groups, word_spans)
from tessera.llm.graph import connected_components, stored

SHINGLE = 5
PERCENT = 75
# In 32 bands of 4 registers; they miss a pair at similarity 0.75 with probability 5e-6.
REGISTERS = 128
BASE = 1.001
RATE = 20.0
# A pair is ruled out when 0.75 is e**-14 times as likely as the best estimate.
LEAST_LOG_LIKELIHOOD = -14.0
# Shingles of one band that are compared in one piece (8 bytes each); larger bands are cut.
PIECE = 1 << 18
# Stands for all groups of a band that don't fill a piece.
POOL = -(1 << 63) + 1
# Candidates get a finer sketch, of which two bits of each register are compared first. At
# similarity 0.75 more than 260 of the 1024 differ with probability 7e-08.
FINE_REGISTERS = 1024
MOST_MARKS = 260


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts on end, and where each text's set starts."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, NON_SPACE)
    words = mix(PolynomialHashes(data).ranges(starts, ends) + (ends - starts).astype(np.uint64))
    counts = np.diff(first)
    sizes = np.where(counts >= SHINGLE, counts - SHINGLE + 1, counts > 0)
    begin = np.concatenate([[0], np.cumsum(sizes)])
    padded = np.append(words, np.zeros(SHINGLE, np.uint64))
    sums = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        sums += mix(padded[k:k + len(words)], k)
    text = np.repeat(np.arange(len(counts)), sizes)
    at = first[text] + np.arange(len(text)) - begin[text]
    hashes = mix(sums[at])
    for t in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        hashes[begin[t]] = mix(sum(mix(words[first[t] + k:first[t] + k + 1], k + 1 + SHINGLE * int(counts[t]))
                                   for k in range(counts[t])))[0]
    for a, b in zip(begin[:-1][sizes > 1], begin[1:][sizes > 1]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[begin]


def sketch(hashes: np.ndarray, begin: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """SetSketch registers of each set (row); zeros for an empty set."""
    out = np.zeros((len(begin) - 1, registers), np.uint16)
    full = np.flatnonzero(np.diff(begin))
    if not len(full):
        return out
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 31, registers, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, registers, np.uint32)
    heads, least = begin[:-1][full], np.empty((registers, len(full)), np.uint32)
    for i in range(registers):
        least[i] = np.minimum.reduceat(values * factors[i] + shifts[i], heads)
    # The variate grows with the hash, so its minimum is that of the smallest hash.
    variate = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    out[full] = np.clip(np.floor(1 - np.log(variate) / np.log(BASE)), 0, 65535).astype(np.uint16).T
    return out


def marks(registers: np.ndarray) -> np.ndarray:
    """Two hashed bits of each register, 32 registers to a word."""
    bits = (mix(registers.astype(np.uint64)) & np.uint64(3)).reshape(len(registers), -1, 32)
    return np.bitwise_or.reduce(bits << np.arange(0, 64, 2, dtype=np.uint64), axis=2).view(np.int64)


def differing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many registers differ in their marks."""
    x = left ^ right
    return np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=-1, dtype=np.int64)


def merge(sketches: np.ndarray) -> np.ndarray:
    """The sketch of the union of all sets whose sketches are given as rows."""
    return sketches.max(axis=0)


def similar_enough(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Whether a similarity of 0.75 is plausible, given both sketches (rows) and set sizes."""
    more, less = (left > right).sum(axis=1)[:, None], (left < right).sum(axis=1)[:, None]
    share = (n_left / (n_left + n_right))[:, None]
    most = np.minimum(share / (1 - share), (1 - share) / share)
    grid = np.concatenate([np.minimum(PERCENT / 100, most), most * np.linspace(0, 1, 65)[None, :]], axis=1)

    def chance(x):
        return np.maximum(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-6)

    greater, smaller = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    score = more * np.log(greater) + less * np.log(smaller) \
        + (left.shape[1] - more - less) * np.log(np.maximum(1 - greater - smaller, 1e-6))
    best = np.take_along_axis(grid, score.argmax(axis=1)[:, None], axis=1)[:, 0]
    return (best >= grid[:, 0]) | (score[:, 0] - score.max(axis=1) >= LEAST_LOG_LIKELIHOOD)


def band_values(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of four registers; it differs between bands."""
    bands = mix(registers.view(np.uint64))  # four registers of 16 bits make one value
    return mix(bands + np.arange(bands.shape[1], dtype=np.uint64))


def _sketches():
    def columns(texts: pa.Array) -> list[pa.Array]:
        hashes, begin = shingle_sets(*text_bytes(texts))
        bands = band_values(sketch(hashes, begin))
        sizes = np.diff(begin)
        return [pa.array(sizes), _sums(hashes, begin, 1), _sums(hashes, begin, 2),
                lists(pa.array(bands.reshape(-1).view(np.int64)), np.full(len(texts), bands.shape[1]))]
    return columns


def _sums(hashes: np.ndarray, begin: np.ndarray, seed: int) -> pa.Array:
    """One hash for each set."""
    total = np.append(np.zeros(1, np.uint64), np.cumsum(mix(hashes, seed)))
    return pa.array((total[begin[1:]] - total[begin[:-1]]).view(np.int64))


def _sets():
    def columns(texts: pa.Array) -> list[pa.Array]:
        hashes, begin = shingle_sets(*text_bytes(texts))
        registers = sketch(hashes, begin, FINE_REGISTERS)
        codes = (band_values(sketch(hashes, begin)) >> np.uint64(32)).astype(np.uint32)
        packed = ([hashes[a:b] for a, b in zip(begin, begin[1:])], registers[:, :REGISTERS], marks(registers), codes)
        return [_sums(hashes, begin, 1), *(pa.array([x.tobytes() for x in column], pa.binary()) for column in packed)]
    return columns


def _numbers(column, kind) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def linked(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two full sets are similar enough."""
    both = len(left) + len(right)
    shared = both - len(np.unique(np.concatenate([left, right])))
    return 100 * shared >= PERCENT * (both - shared)


def _verify(batches):
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        keep = [linked(a, b) for a, b in zip(_numbers(batch["set_a"], np.uint64), _numbers(batch["set_b"], np.uint64))]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def links_within(sets: list[np.ndarray], sketches: np.ndarray, own: np.ndarray, codes: np.ndarray,
                 group: np.ndarray, side: np.ndarray, place: int) -> list[tuple[int, int]]:
    """Links that join all groups of one piece of a band which its pairs can join.

    A pair is compared if it shares no earlier band, if its groups aren't joined yet, and if its
    sketches allow a link. ``side`` is 0 for sets that meet all others, else 1 or 2, which only meet each other.
    """
    sizes, group, found = np.fromiter(map(len, sets), np.int64, len(sets)), group.copy(), []
    pairs = [np.zeros((0, 3), np.int64)]
    for i in range(len(sets) - 1):
        j = np.arange(i + 1, len(sets))
        j = j[(group[j] != group[i]) & ((side[j] != side[i]) | (side[i] == 0))
              & (100 * np.minimum(sizes[j], sizes[i]) >= PERCENT * np.maximum(sizes[j], sizes[i]))]
        apart = differing(own[i], own[j])
        j, apart = j[apart <= MOST_MARKS], apart[apart <= MOST_MARKS]
        first = (codes[j] == codes[i]).argmax(axis=1) == place
        pairs.append(np.stack([np.full(first.sum(), i), j[first], apart[first]], axis=1))
    pairs = np.concatenate(pairs)

    def join(some: np.ndarray) -> None:
        for i, j in some[:, :2].tolist():
            if group[i] != group[j] and linked(sets[i], sets[j]):
                found.append((i, j))
                group[group == group[j]] = group[i]

    # The closest partner of each set joins most of a large group; few pairs are left then.
    pairs = pairs[np.lexsort((pairs[:, 2], pairs[:, 0]))]
    nearest = np.append(True, pairs[1:, 0] != pairs[:-1, 0])[:len(pairs)]
    join(pairs[nearest])
    pairs = pairs[~nearest]
    pairs = pairs[np.argsort(pairs[:, 2], kind="stable")]
    for at in range(0, len(pairs), 4096):
        part = pairs[at:at + 4096]
        part = part[group[part[:, 0]] != group[part[:, 1]]]
        if len(part):
            i, j = part[:, 0], part[:, 1]
            join(part[similar_enough(sketches[i], sketches[j], sizes[i], sizes[j])])
    return found


def _compare(batches):
    """Links within each piece of a band."""
    for table in whole_groups(batches):
        piece = table["group"].to_numpy()
        cuts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
        for a, b in zip(cuts, np.append(cuts[1:], len(piece))):
            part = table.slice(a, b - a)
            unit = part["unit"].to_numpy()
            found = links_within(
                _numbers(part["set"], np.uint64), *(np.stack(_numbers(part[c], kind)) for c, kind in
                                                    (("sketch", np.uint16), ("marks", np.uint64), ("codes", np.uint32))),
                part["joined"].to_numpy(), part["side"].to_numpy(), part["place"][0].as_py())
            if found:
                i, j = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(unit[i]), pa.array(unit[j])], names=["a", "b"])


def _pieces(members: DataFrame) -> DataFrame:
    """Deal the members of each band to pieces of bounded size in which all its groups meet.

    ``members`` has (band, place, unit, set_id, size, joined). A band's sets are cut at random. A
    group that fills a piece has pieces of its own, and these don't meet each other, since
    its members are joined already. So a band with one large group takes work in proportion to it.
    """
    shingles = members.groupBy("band", "joined").agg(F.sum("size").alias("all"))
    large = shingles.where(F.col("all") > PIECE).select("band", "joined", F.col("joined").alias("home"))
    members = members.join(large, ["band", "joined"], "left").withColumn("home", F.coalesce("home", F.lit(POOL)))
    homes = members.groupBy("band", "home").agg(F.expr(f"cast(ceil(sum(size) / {PIECE}) as int)").alias("cuts"))
    placed = members.join(homes, ["band", "home"]).withColumn(
        "own", F.struct("home", F.expr("cast(pmod(xxhash64(set_id), cuts) as int) as cut")))
    # The cuts of a band meet; most bands have one.
    cuts = homes.select("band", F.explode(F.expr("transform(sequence(0, cuts - 1), cut -> struct(home, cut))")).alias("own"))
    meets = cuts.join(cuts.select("band", F.col("own").alias("other")), "band").where(
        f"own.home != other.home or own.home = {POOL}")
    return placed.drop("home", "cuts", "size").join(meets, ["band", "own"]).select(
        "place", "unit", "set_id", "joined", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
        F.expr("case when own = other then 0 when own < other then 1 else 2 end").alias("side"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that are linked by near-equal shingle sets.

    Returns one row per row of ``docs``: the key, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest key it can reach by links) and ``kept`` (whether that
    is its own). Texts without words (also null) have no shingles and no links. Rows with
    a null key have no links to others, a null component and are kept. Rows that repeat a
    key are judged by their own texts.

    Documents with equal sets are one unit from the start. First, each unit is compared with one
    other of its bands, which joins most of a large group of near copies. Then all pairs of a
    band that aren't joined yet are compared within one task, on sketches first and on full sets
    where these allow a link, and only the links that join something leave the task.
    """
    long, binary = T.LongType(), T.BinaryType()
    fields = [T.StructField("n_shingles", long), T.StructField("__x", long), T.StructField("__y", long),
              T.StructField("__bands", T.ArrayType(long, False))]
    base = docs.select(F.col(key).cast("long").alias("__id"), F.col(text).alias("__text"))
    rows = stored(add_columns(base, "__text", fields, _sketches).drop("__text"), "sketches")
    filled = rows.where("n_shingles > 0 and __id is not null")
    units = filled.groupBy("__x", "__y").agg(
        F.min("__id").alias("unit"), F.first("n_shingles").alias("size"), F.first("__bands").alias("bands"))
    # One id can stand on several texts, so a set is named by its hash as well.
    banded = units.select("unit", F.struct("unit", "__x").alias("set_id"), "size", F.posexplode("bands").alias("place", "band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("unit"), "set_id"))["set_id"].alias("head")).where("n > 1")
    members = stored(banded.join(shared.drop("n"), "band"), "bands")
    wanted = members.select("set_id").distinct()
    sets = stored(add_columns(base.join(wanted.select(F.col("set_id.unit").alias("__id")).distinct(), "__id"), "__text",
                              [T.StructField("__x", long), *(T.StructField(c, binary) for c in ("set", "sketch", "marks", "codes"))], _sets)
                  .select(F.struct(F.col("__id").alias("unit"), "__x").alias("set_id"), "set", "sketch", "marks", "codes")
                  .join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")

    pairs = (members.where("set_id != head").groupBy("set_id").agg(F.min(F.struct(F.xxhash64("head"), "head"))["head"].alias("head")))
    for side, column in (("a", "set_id"), ("b", "head")):
        pairs = pairs.join(sets.select(F.col("set_id").alias(column), F.col("set").alias(f"set_{side}")), column)
    first = stored(pairs.select(F.col("set_id.unit").alias("a"), F.col("head.unit").alias("b"), "set_a", "set_b")
                   .mapInArrow(_verify, "a long, b long"), "first-links")
    groups = stored(connected_components(first), "first-groups")
    labelled = members.join(groups, members["unit"] == groups["node"], "left").select(
        "band", "place", "unit", "set_id", "size", F.coalesce("component", "unit").alias("joined"))
    mixed = labelled.groupBy("band").agg(F.min("joined").alias("low"), F.max("joined").alias("high")).where("low < high")
    dealt = _pieces(stored(labelled.join(mixed.select("band"), "band"), "open-bands"))
    links = (dealt.join(sets, "set_id").drop("set_id").repartition("group").sortWithinPartitions("group")
             .mapInArrow(_compare, "a long, b long"))
    groups = connected_components(stored(links, "links").union(groups.select("node", "component")))

    found = units.select("__x", "__y", "unit").join(groups, F.col("unit") == F.col("node"), "left").select(
        "__x", "__y", F.coalesce("component", "unit").alias("unit"))
    out = rows.drop("__bands").join(found, ["__x", "__y"], "left").select(
        F.col("__id").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("__id").isNotNull(), F.col("unit")))
        .otherwise(F.col("__id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
