"""Questions that no evaluation case resembles, by similarity of their words.

Two sets of words resemble each other if they share at least half of all their words. Many
questions resemble very many others, so pairs are only counted within tasks: what is written out
are the questions for which some resembling one was found.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import TOKEN_PATTERN
from tessera.functions.shared_words import WordIndex, compare_words

# Executors need the libraries above, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def word_set(text: Column) -> Column:
    """Distinct lower-cased runs of letters or digits in order of code points, joined by spaces; null for none."""
    words = F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0)), F.lower)))
    return F.when(F.size(words) > 0, F.array_join(words, " "))


def _first_resembling(index: WordIndex, words: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One set of the index that shares half or more of all words, if there is any."""
    shared = index.dots(words, n)
    found = np.flatnonzero(3 * shared >= size + index.squares)[:1]
    return found, shared[found]


def resembling(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` whose set ``words`` shares half or more of all words with one of ``right``.

    Both have distinct sets of words, joined by spaces; the result has the column ``words`` only.
    """
    found = compare_words(left.select(F.col("words").alias("key"), "words").checkpoint(),
                          right.select(F.col("words").alias("id"), "words").checkpoint(), _first_resembling)
    return found.select(F.col("key").alias("words")).distinct()


def uncovered_questions(messages: DataFrame, cases: DataFrame) -> DataFrame:
    """Distinct sets of words that users ask for and no evaluation query resembles.

    Returns ``words`` joined by spaces, ``n_asked`` and ``last_asked``. Questions without any
    word are left out. A message that is stored twice counts once.
    """
    asked = (messages.where("role = 'user'").select("msg_id", word_set(F.col("content")).alias("words"), "created_at")
             .where("words is not null").dropDuplicates(["msg_id"])
             .groupBy("words").agg(F.count("*").alias("n_asked"), F.max("created_at").alias("last_asked")))
    known = cases.select(word_set(F.col("inputs.query")).alias("words")).where("words is not null").distinct()
    return (asked.join(resembling(asked.select("words"), known), "words", "left_anti")
            .select("words", "n_asked", "last_asked"))
