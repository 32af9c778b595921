"""Spelling variants against a comparison of all pairs. All words are made up for the test."""

import random
from collections import Counter

import pytest

from tessera.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("chunk", [4096, 7])
def test_variants_equal_all_pairs(spark, chunk):
    rng = random.Random(4)
    words = {"".join(rng.choices("abéÉ", k=rng.randint(4, 7))) for _ in range(250)}
    words |= {"aabbb", "abbba", "aaaaa", "aaaaaa", "aaaaaaa", "z" * 3000, "z" * 3001}
    found = [w for w in words for _ in range(rng.choice([2, 3, 5, 9, 20, 50]))]
    rng.shuffle(found)
    counts = {w: n for w, n in Counter(found).items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame([(w,) for w in found] + [(None,)] * 5, "word string")
    got = {tuple(r) for r in spelling.spelling_variants(table, chunk=chunk).collect()}
    assert got == {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_words(spark):
    docs = spark.createDataFrame([(1, "ÉTÉ, don't"), (2, None), (3, ""), (None, "12 Ab")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.words(docs).collect()) == ["ab", "don", "t", "ÉtÉ"]
    assert spelling.spelling_variants(spelling.words(docs)).count() == 0
