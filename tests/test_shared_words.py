"""Comparisons of all texts in small blocks, against plain Python. All texts are made up for the test."""

import random
from collections import Counter
from datetime import date
from fractions import Fraction

import numpy as np
import pytest

from tessera.functions import shared_words
from tessera.operators import coverage, retrieval


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(shared_words, "ASKED_WORDS", 150)
    monkeypatch.setattr(shared_words, "INDEXED_WORDS", 400)


def texts(rng, n):
    """Every text has the word "the", so that every pair shares a word."""
    return [" ".join(["The", *rng.choices("abcdefghij", k=rng.randint(0, 8))]) for _ in range(n)]


def check_search(spark, search, choice):
    rng = random.Random(3)
    asked, docs = [*texts(rng, 60), "?", "unheard of"], [*texts(rng, 150), "!"]
    questions = spark.createDataFrame([(f"q{i}", t) for i, t in enumerate(asked)], "case_key string, query string")
    reports = spark.createDataFrame([(f"d{i:03}", t) for i, t in enumerate(docs)], "doc_id string, indexed_doc string")
    expected = set()
    words = [Counter(t.lower().split()) for t in docs[:-1]] + [Counter()]
    for i, t in enumerate(asked):
        own = Counter(t.lower().replace("?", "").split())
        dots = [sum(n * w[x] for x, n in own.items()) for w in words]
        order = sorted(range(len(docs)), key=lambda j: (-Fraction(dots[j] ** 2, max(1, sum(n * n for n in words[j].values()))), j))
        expected |= {(f"q{i}", rank, f"d{j:03}") for rank, j in enumerate(order[:2], 1)}
    assert {(r.case_key, r["rank"], r.doc_id) for r in search(questions, "case_key", "query", reports).collect()} == expected
    # Of 60 * 150 pairs, few leave the tasks: about the two best reports in each block.
    pairs = shared_words.compare_words(
        questions.select(questions.case_key.alias("key"), shared_words.joined_tokens(questions.query).alias("words")),
        reports.select(reports.doc_id.alias("id"), shared_words.joined_tokens(reports.indexed_doc).alias("words")), choice(2))
    assert 120 <= pairs.count() < 1500


def test_search_keeps_the_best_of_each_block(spark, small_blocks):
    check_search(spark, retrieval.cosine_search, retrieval._best_of_all)


def test_search_of_likely_reports_keeps_the_best_of_each_block(spark, small_blocks):
    check_search(spark, retrieval.approx_cosine_search, retrieval._best_of_likely)


def test_texts_of_a_common_word_are_looked_up_once():
    # "a" is in all of 40 texts, twice in the last, and "b" in the first only.
    index = shared_words.WordIndex(np.array([0, 40, 41]), np.array([*range(40), 0]), np.array([1] * 39 + [2, 3]), np.array([10] + [1] * 38 + [4]))
    first = index.dots(np.array([0, 1]), np.array([1, 2]))
    assert first.tolist() == [7] + [1] * 38 + [2]
    index.texts = np.array([-1] * 40 + [0])
    assert index.dots(np.array([0, 1]), np.array([1, 2])).tolist() == first.tolist()
    assert index.dots(np.array([0]), np.array([3])).tolist() == [3] * 39 + [6]


def test_quality_of_search_sends_no_table_of_all_reports_to_every_executor(spark):
    docs = spark.createDataFrame([("d1", "Acme", date(2024, 1, 1))], "doc_id string, company string, report_date date")
    hits = spark.createDataFrame([("q", 1, "d1")], "case_key string, rank int, doc_id string")
    asked = spark.createDataFrame([("q", "acme?")], "case_key string, query string")
    got = retrieval.search_quality(asked, "case_key", "query", docs, hits)
    assert [tuple(r) for r in got.collect()] == [("q", ["acme"], 1, True)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("strategy=merge") == 2


def test_one_resembling_set_is_kept_in_each_block(spark, small_blocks):
    rng = random.Random(4)
    left, right = ({" ".join(sorted(set(t.lower().split()))) for t in texts(rng, n)} for n in (120, 90))
    left |= {"other words", "of the unheard"}
    frames = [spark.createDataFrame([(t,) for t in sorted(side)], "words string") for side in (left, right)]
    expected = {a for a in left if any(2 * len({*a.split()} & {*b.split()}) >= len({*a.split()} | {*b.split()}) for b in right)}
    assert {r.words for r in coverage.resembling(*frames).collect()} == expected and expected != left
    pairs = shared_words.compare_words(frames[0].selectExpr("words as key", "words"), frames[1].selectExpr("words as id", "words"),
                                       coverage._first_resembling)
    assert pairs.count() <= 3 * len(left)


def test_near_copies_send_no_table_of_reports_to_every_executor(spark):
    copies = [("a", "one two three four five six"), ("b", "one two three four five six"), ("c", "other words stand in this text")]
    found = retrieval.near_duplicates(spark.createDataFrame(copies, "doc_id string, indexed_doc string"))
    assert [tuple(r) for r in found.collect()] == [("a", "b", 1.0)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
