"""Comparing every text of one table with every text of another by the words they share.

Both tables are dealt into blocks of bounded length, and each pair of blocks is compared in one
task, with an index of one block's words. Pairs of texts exist only as counts in that task; what
leaves it are the rows that the comparison keeps. So memory and disk follow the texts and the
results, however many pairs share a common word.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import tokens

# Executors need the libraries above, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words in a block: of the texts that are looked up one by one, and of those in the index.
ASKED_WORDS, INDEXED_WORDS = 100_000, 2_000_000
# Asked words in a block where smaller blocks would copy the index too often.
MOST_ASKED_WORDS = 1_000_000
# A word is common if at least one in so many texts has it.
COMMON = 16


def joined_tokens(text: Column) -> Column:
    """A text's tokens with single spaces between them."""
    return F.array_join(tokens(text), " ")


def _counted(words: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts, and for each word and text with it: word, text, count."""
    lists = pc.split_pattern(words.combine_chunks(), " ")
    found = lists.flatten().dictionary_encode()
    texts = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    pairs, n = np.unique(found.indices.to_numpy().astype(np.int64) * len(lists) + texts, return_counts=True)
    return found.dictionary, pairs // len(lists), pairs % len(lists), n


def _squares(texts: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(size, np.int64)
    np.add.at(out, texts, n * n)
    return out


@dataclass
class WordIndex:
    """The texts of one block by word: those with word ``w`` stand from ``starts[w]`` to ``starts[w + 1]``.

    ``rows`` has the counts of common words in all texts, from the first time that a word is asked for. Most
    questions have the same common words, and adding up whole rows is much faster than finding their texts.
    """

    starts: np.ndarray
    texts: np.ndarray
    n: np.ndarray
    squares: np.ndarray
    rows: dict[int, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.lengths = np.sqrt(self.squares)

    def dots(self, words: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Each text's sum of products of its word counts and the given ones."""
        out = np.zeros(len(self.squares), np.int64)
        for word, times in zip(words.tolist(), n.tolist()):
            if (row := self.rows.get(word)) is None:
                own = slice(self.starts[word], self.starts[word + 1])
                if (own.stop - own.start) * COMMON < len(out):
                    out[self.texts[own]] += times * self.n[own]
                    continue
                row = self.rows[word] = np.zeros(len(out), np.int64)
                row[self.texts[own]] = self.n[own]
            out += row if times == 1 else times * row
        return out

    def dots_of(self, texts: np.ndarray, words: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The same for some texts only."""
        out = np.zeros(len(texts), np.int64)
        for word, times in zip(words, n):
            own = self.texts[self.starts[word]:self.starts[word + 1]]
            at = np.minimum(np.searchsorted(own, texts), len(own) - 1)
            out += np.where(own[at] == texts, times * self.n[self.starts[word] + at], 0)
        return out


# (index, words, their counts, squared length of the asked text) -> places in the index, dot products
Choice = Callable[[WordIndex, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def _compared(choose: Choice) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        keys, ids, dots, found = [], [], [], []
        indexed = indexed.sort_by("id")
        if len(asked) and len(indexed):
            known, word, text, n = _counted(indexed["words"])
            index = WordIndex(np.searchsorted(word, np.arange(len(known) + 1)), text, n, _squares(text, n, len(indexed)))
            own, word, text, n = _counted(asked["words"])
            squares = _squares(text, n, len(asked))
            word = pc.fill_null(pc.index_in(own, value_set=known), -1).to_numpy()[word]
            kept = np.flatnonzero(word >= 0)
            kept = kept[np.lexsort((word[kept], text[kept]))]
            word, text, n = word[kept], text[kept], n[kept]
            ends = np.searchsorted(text, np.arange(len(asked) + 1))
            # Texts that differ only in words the index doesn't have are looked up once.
            seen: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
            for i in np.flatnonzero(np.diff(ends)):
                part = slice(ends[i], ends[i + 1])
                same = word[part].tobytes() + n[part].tobytes() + squares[i].tobytes()
                if same not in seen:
                    seen[same] = choose(index, word[part], n[part], squares[i])
                places, products = seen[same]
                keys.append(np.full(len(places), i))
                ids.append(places)
                dots.append(products)
            found = [index.squares, squares]
        i, j, dot = (np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (keys, ids, dots))
        lengths = [found[0][j], found[1][i]] if found else [dot, dot]
        return pa.table([asked["key"].take(i), indexed["id"].take(j), pa.array(dot), *map(pa.array, lengths)],
                        names=["key", "id", "dot", "id_squares", "key_squares"])
    return compare


def _n_words(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1)).first()[0] or 0


def block_counts(asked: int, indexed: int) -> tuple[int, int]:
    """Into how many blocks to deal so many words of asked texts and of the index.

    Each block of asked texts gets a copy of the index. Small blocks share the work among more tasks, but
    all copies together should not be much longer than the texts themselves.
    """
    copies = max(-(-asked // MOST_ASKED_WORDS), 1 + asked // max(1, indexed))
    return max(1, min(-(-asked // ASKED_WORDS), copies)), max(1, -(-indexed // INDEXED_WORDS))


def compare_words(asked: DataFrame, indexed: DataFrame, choose: Choice) -> DataFrame:
    """``key, id, dot, id_squares, key_squares`` of the pairs of texts that ``choose`` keeps.

    ``asked`` has the columns ``key`` and ``words`` and ``indexed`` ``id`` and ``words``, each key
    once, the words with single spaces between them. ``choose`` sees one asked text and one block
    of the index at a time, whose texts are in order of ``id``. It gets only words that the block has.
    Both tables are read twice, so what is costly to compute should be checkpointed.
    """
    asked, indexed = asked.where("words != ''"), indexed.where("words != ''")
    n_asked, n_indexed = block_counts(_n_words(asked), _n_words(indexed))

    def blocks(texts: DataFrame, key: str, own: int, others: int, place: Callable[[Column, Column], Column]) -> DataFrame:
        block = F.pmod(F.xxhash64(key), F.lit(own))
        return (texts.withColumn("_own", block).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .select(place(F.col("_own"), F.col("_other")).cast("int").alias("block"), key, "words")
                .repartition(2 * own * others, "block"))

    left = blocks(asked, "key", n_asked, n_indexed, lambda own, other: own * n_indexed + other)
    right = blocks(indexed, "id", n_indexed, n_asked, lambda own, other: other * n_indexed + own)
    kinds = [asked.schema["key"].dataType.simpleString(), indexed.schema["id"].dataType.simpleString()]
    return left.groupBy("block").cogroup(right.groupBy("block")).applyInArrow(
        _compared(choose), f"key {kinds[0]}, id {kinds[1]}, dot long, id_squares long, key_squares long")
