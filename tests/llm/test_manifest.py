"""The manifest against a plain tree in memory. All rows are made up for the test."""

from collections import defaultdict
from hashlib import sha256

import pytest

from tessera.llm import manifest


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, place):
    for level in levels[:-1]:
        first = place // 3 * 3
        yield "".join(level[first:place]), "".join(level[place + 1:first + 3])
        place //= 3


@pytest.mark.parametrize("levels", [6, 1])
def test_manifest_equals_a_plain_tree(spark, levels):
    sources = ["hot"] * 60 + [None] * 4 + ["é", "z", "Z", ""] + [f"s{i % 7}" for i in range(30)]
    rows = [(i * 3 % 101, s, None if i % 11 == 0 else f"téxt {i}", f"téxt {i}" if i % 2 else "other") for i, s in enumerate(sources)]
    rows += [(None, "hot", "no key", "no key"), (7, "z", "", ""), (7, "z", "", "")]  # no key, and a repeated row
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3]))):
        trees[row[1]].append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: levels_of([leaf(*r[:3]) for r in trees[s]]) for s in order}
    top, expected = levels_of([own[s][-1][0] for s in order]), []
    for place, s in enumerate(order):
        for i, row in enumerate(trees[s]):
            steps = [*siblings(own[s], i), *siblings(top, place)]
            folded = leaf(row[0], row[1], row[3])
            for before, after in steps:
                folded = joined(before, folded, after)
            expected.append((row[0], own[s][0][i], own[s][-1][0], top[-1][0], joined(*(x for step in steps for x in step)),
                             folded, folded == top[-1][0]))
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, now string").selectExpr("*", "1 as place", "2 as digest")
    got = manifest.manifest(table.repartition(5), ["doc_id", "source", "text"], {"text": "now"}, levels=levels).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_versions_share_untouched_nodes():
    root, height = manifest.build([str(i) for i in range(27)], 27, 6)
    new = manifest.replaced(root, height, 13, "changed")
    assert height == 3 and new.digest != root.digest
    assert [a is b for a, b in zip(root.children, new.children)] == [True, False, True]
    assert manifest.climb("changed", manifest.siblings(root, height, 13)) == new.digest


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest.manifest(empty, ["doc_id", "text"]).count() == 0
