"""Spelling variants: words one letter apart, each led back to its most frequent form.

Words are compared in blocks by NumPy: products of letter-count matrices give the squared
distances of all pairs of a block, and only pairs at a distance of two or less, which one
edit can't exceed, are checked letter by letter. Blocks hold words of one length and the next.
A word that differs by one edit keeps either its first or its last half, so each block is
divided by such halves, and the work grows little faster than the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import whole_groups
from tessera.llm.graph import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST = 5
FEWEST = 3
# Words of one half that are compared in one piece; larger halves are cut, and all cuts meet.
CHUNK = 4096
# Tiles of the products, and letters that are compared at once.
ROWS, COLUMNS = 512, 4096
CELLS = 1 << 22


def words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each word of each text: (key, word). Words are runs of Latin letters, with A-Z in lower case."""
    runs = docs.select(F.col(key), F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(0))).alias("run"))
    # Lower case of ASCII is fast; in other words, accented capitals have to stay.
    low = F.when(F.octet_length("run") == F.length("run"), F.lower("run")).otherwise(F.translate("run", UPPER, LOWER))
    return runs.select(key, low.alias("word"))


def _halves() -> Column:
    """The blocks of a word: (length of the block, which half, its letters, whether the word has that length).

    A word of length L is in the blocks of L and, as the longer partner, of L - 1.
    """
    kinds = []
    for longer in (0, 1):
        size = f"(length(word) - {longer})"
        kinds += [f"struct({size} as size, false as tail, left(word, {size} div 2) as half, {longer} as longer)",
                  f"struct({size} as size, true as tail, right(word, {size} - {size} div 2) as half, {longer} as longer)"]
    return F.expr(f"array({', '.join(kinds)})")


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has each letter, a row per word.

    There are 32 columns; letters that share one can only lower a distance, never raise it.
    """
    row = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    flat = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    return np.bincount(row * 32 + flat % 32, minlength=32 * len(words)).reshape(-1, 32).astype(np.float32)


def _letters(words: list[str], width: int) -> np.ndarray:
    """Letters of each word in a row, filled with zeros."""
    return np.array([w.encode("latin-1") for w in words], f"S{width}").view(np.uint8).reshape(-1, width)


def one_edit(short: list[str], long: list[str]) -> np.ndarray:
    """Where each two words first differ if one edit leads from one to the other, else -1.

    The second word of each pair has as many letters as the first, or one more.
    """
    sizes = np.fromiter(map(len, long), np.int64, len(long))
    out, by = np.full(len(long), -1), np.argsort(-sizes, kind="stable")
    at = 0
    while at < len(by):
        width = int(sizes[by[at]]) + 1
        part = by[at:at + max(1, CELLS // width)]
        at += len(part)
        a, b = (_letters([words[k] for k in part], width) for words in (short, long))
        differ = a != b
        first = differ.argmax(axis=1)
        shifted = np.append(b[:, 1:], b[:, :1] * 0, axis=1)
        same_tail = ~((a != shifted) & (np.arange(width) >= first[:, None])).any(axis=1)
        equal_size = np.fromiter((len(short[k]) for k in part), np.int64, len(part)) == sizes[part]
        out[part] = np.where(np.where(equal_size, differ.sum(axis=1) == 1, same_tail), first, -1)
    return out


def near_pairs(words: list[str], group: np.ndarray, longer: np.ndarray, tail: np.ndarray,
               side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in one group that are one edit apart; groups stand on end.

    ``side`` is 0 for rows that meet all others of their group, else 1 or 2, which only meet each other.
    """
    counts = letter_counts(words)
    squares = (counts ** 2).sum(axis=1)[:, None]
    one = np.ones_like(squares)
    left, right = np.hstack([2 * counts, -squares, -one]), np.hstack([counts, one, squares])
    ends = np.searchsorted(group, group, "right")
    found = [(np.zeros(0, np.int64),) * 2]
    for a in range(0, len(words), ROWS):
        b = min(a + ROWS, len(words))
        for c in range(a, ends[b - 1], COLUMNS):
            i, j = np.nonzero(left[a:b] @ right[c:min(c + COLUMNS, ends[b - 1])].T >= -2)
            i, j = i + a, j + c
            keep = (i < j) & (group[i] == group[j]) & (longer[i] + longer[j] < 2) & ((side[i] != side[j]) | (side[i] == 0))
            i, j = i[keep], j[keep]
            i, j = np.where(longer[i] > 0, j, i), np.where(longer[i] > 0, i, j)
            short = [words[k] for k in i]
            first = one_edit(short, [words[k] for k in j])
            # A pair that shares both halves is counted with the first one.
            half = np.fromiter((len(w) // 2 for w in short), np.int64, len(short))
            near = (first >= 0) & (~tail[i] | (first < half))
            found.append((i[near], j[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _compare(batches):
    """For each word of a group: near words, and the most frequent of them."""
    for table in whole_groups(batches):
        words, n = table["word"].to_pylist(), table["n"].to_numpy()
        columns = [table[c].to_numpy().astype(np.int64) for c in ("group", "longer", "tail", "side")]
        i, j = near_pairs(words, columns[0], columns[1], columns[2].astype(bool), columns[3])
        if not len(i):
            continue
        best_first = table.select(["n", "word"]).sort_by([("n", "descending"), ("word", "ascending")])
        places = {w: k for k, w in enumerate(best_first["word"].to_pylist())}
        rank = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
        _, row, own = np.unique(rank, return_index=True, return_inverse=True)  # equal words stand in many groups
        a, b = np.concatenate([own[i], own[j]]), np.concatenate([own[j], own[i]])
        by = np.lexsort((b, a))
        a, b = a[by], b[by]
        heads = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
        pick = lambda k: pa.array([words[x] for x in row[k]], pa.string())
        yield pa.RecordBatch.from_arrays(
            [pick(a[heads]), pa.array(np.diff(np.append(heads, len(a)))), pick(b[heads]), pa.array(n[row[b[heads]]])],
            names=["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """For each word with a near one: their number, and the most frequent (ties: the first by code point).

    ``words`` has distinct (word, n). Returns (word, n_near, form, form_n), with several rows for a word.
    """
    placed = words.select("word", "n", F.explode(_halves()).alias("at")).select("word", "n", "at.*")
    group = ["size", "tail", "half"]
    crowded = (placed.groupBy(*group).agg(F.count("*").alias("cuts")).where(f"cuts > {chunk}")
               .withColumn("cuts", F.expr(f"cast(ceil(cuts / {chunk}) as int)")))
    # Words of a crowded half are cut at random; each cut is sent to where it meets each other one.
    cut = placed.join(crowded, group, "left").withColumn("own", F.expr("coalesce(pmod(xxhash64(word), cuts), 0)"))
    sent = cut.withColumn("other", F.explode(F.expr("sequence(0, cast(coalesce(cuts, 1) - 1 as int))")))
    return (sent.select("word", "n", "longer", "tail",
                        F.xxhash64(*group, F.least("own", "other"), F.greatest("own", "other")).alias("group"),
                        F.expr("case when own = other then 0 when own < other then 1 else 2 end").alias("side"))
            .repartition("group").sortWithinPartitions("group")
            .mapInArrow(_compare, "word string, n_near long, form string, form_n long"))


def spelling_variants(found: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, chunk: int = CHUNK) -> DataFrame:
    """Group words by spelling.

    ``found`` has a row with ``word`` for each occurrence (see ``words``). Returns per word of at
    least ``shortest`` letters and ``fewest`` occurrences: ``n`` occurrences; ``n_near``, how many
    words are one inserted, deleted or replaced letter away; ``form`` and ``form_n``, the most
    frequent of these if it is at least twice as frequent as the word, else null; and ``root``,
    where following the forms ends. Null and empty texts have no words, null words don't count,
    and an empty table gives no rows.
    """
    words = stored(found.groupBy("word").agg(F.count("*").alias("n"))
                   .where(f"length(word) >= {shortest} and n >= {fewest}"), "words")
    best = F.struct((-F.col("form_n")).alias("order"), "form")
    near = near_words(words, chunk).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(best).alias("best"))
    has_form = "-best.order >= 2 * n"
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr(f"case when {has_form} then best.form end").alias("form"),
        F.expr(f"case when {has_form} then -best.order end").alias("form_n")), "forms")
    # Each step doubles how far a word has come; forms at least double in frequency, so few steps do.
    ways = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if ways.where("next is not null").isEmpty():
            break
        ways = ways.drop("next")
    return found.join(ways.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
